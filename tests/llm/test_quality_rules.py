"""Text signals against their definitions, and boilerplate lines on worked cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.llm import quality_rules
from tests.llm import plain

PYTHON = "PythonUDF|Python|Arrow|Pandas"


def test_signals_equal_their_definitions(spark, small_dir):
    stored = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    odd = [(1, "a b c a b c a b c\na b c\na b c\n"), (2, "#*$%&|<>" * 20), (3, "same " * 60), (4, "\x1c   \x85 x\r\ny")]
    for rows in (plain.corpus(1), odd, [tuple(r) for r in stored]):
        got = quality_rules.apply_rules(plain.documents(spark, rows)).select("doc_id", *quality_rules.SIGNALS).collect()
        assert plain.Counter(map(tuple, got)) == plain.Counter((doc, *plain.text_signals(text)) for doc, text in rows)


def _site(spark, n: int, line: str, words: int):
    """Pages of one host that share a line and have as many words of their own."""
    body = lambda i: "\n".join(" ".join(f"w{i}x{j}" for j in range(k, min(k + 10, words))) for k in range(0, words, 10))
    rows = [(i, f"{line}\n{body(i)}", "host") for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_common_lines_go_and_documents_with_enough_left_stay(spark):
    site = _site(spark, 40, "Subscribe to our  weekly letter", 80)
    judged = quality_rules.apply_rules(site)
    assert judged.where("kept").count() == 40
    both = judged.join(site, "doc_id").select(quality_rules.without_common_lines().alias("text"))
    assert both.where(F.col("text").contains("Subscribe")).count() == 0
    assert both.where(F.size(F.split("text", r"\s+")) == 80).count() == 40


def test_depleted_documents_are_rejected(spark):
    notice = " ".join(f"term{i}" for i in range(70))
    assert quality_rules.apply_rules(_site(spark, 40, notice, 20)).where("kept").count() == 0


def test_a_text_that_was_copied_often_is_not_boilerplate(spark):
    text = "\n".join(" ".join(f"line{i}word{j}" for j in range(10)) for i in range(12))
    copies = spark.createDataFrame([(i, text, "host") for i in range(200)], "doc_id long, text string, source string")
    assert quality_rules.apply_rules(copies).where("kept").count() == 200


def test_lines_count_by_documents_however_much_the_pages_share(spark):
    """Each page has 30 lines of the site and 10 of its own, among pages without them."""
    line = lambda name: " ".join(f"{name}word{j}" for j in range(8))
    block = [line(f"menu{k}") for k in range(30)]
    rows = [(i, "\n".join((block if i < 30 else []) + [line(f"page{i}line{k}") for k in range(10)]), "host") for i in range(1000)]
    judged = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert [r.n for r in judged.where("doc_id < 30").select(F.size("common").alias("n")).collect()] == [30] * 30
    assert judged.where("kept").count() == 970


def test_short_menu_lines_hide_no_footer(spark):
    """Every page has the same menu of short lines and the same footer, and 70 words of its own."""
    for menu in (0, 10, 30):
        entries = [f"Menu {k}" for k in range(menu)]
        rows = [
            (i, "\n".join([*entries, " ".join(f"w{i}x{j}" for j in range(70)), "All rights belong to the site owner"]), "host")
            for i in range(200)
        ]
        pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
        judged = quality_rules.apply_rules(pages)
        assert judged.where("kept").where(F.size("common") == menu + 1).count() == 200


def test_near_copies_are_not_boilerplate(spark):
    """Every copy has another word changed."""
    rows = []
    for i in range(300):
        words = [f"term{j}" for j in range(120)]
        words[i * 7 % 120] = f"changed{i}"
        words[i * 31 % 120] = f"other{i}"
        rows.append((i, "\n".join(" ".join(words[k : k + 10]) for k in range(0, 120, 10)), "host"))
    judged = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert judged.where("kept").count() == 300


def test_no_documents(spark):
    assert quality_rules.apply_rules(plain.documents(spark, [])).count() == 0
