"""Benchmark items found word for word, with other values filled in, and not found where values clash."""

from __future__ import annotations

from ledgerline.llm import decontamination
from tests.llm import plain

ITEM = (
    "Alice buys 12 apples for 5 dollars and gives 3 of them to Robert before walking back home. "
    "How many apples does Alice still have when she arrives at the small house near the river?"
)
FILLER = "some words that lead up to the passage and say nothing of interest to anyone at all "


def _found(spark, texts, items=((1, ITEM),)):
    documents = plain.documents(spark, list(enumerate(texts)))
    table = spark.createDataFrame([(*item, "x") for item in items], "item_id long, text string, doc_id string")
    return sorted(((r.doc_id, r.item_id, r.reworded) for r in decontamination.find_items(documents, table).collect()), key=str)


def test_items_are_found_verbatim_and_reworded(spark):
    changed = ITEM.replace("Alice", "Maria").replace("12", "47").replace("5 dollars", "9 euros").replace("Robert", "Peter")
    clash = ITEM.replace("Alice buys", "Maria buys").replace("Robert", "Maria").replace("Alice still", "Peter still")
    texts = [FILLER + ITEM + FILLER, FILLER + changed, FILLER * 3, ITEM.upper(), None, "", ITEM[:60], FILLER + clash]
    found = _found(spark, texts)
    assert [x for x in found if x[0] < 7] == [(0, 1, False), (1, 1, True), (3, 1, False)]


def test_an_item_is_found_behind_a_fragment_with_other_values(spark):
    fragment = " ".join(ITEM.split()[:12]).replace("Alice", "Maria").replace("12", "47").replace("5", "9")
    assert _found(spark, [fragment + " " + FILLER * 3 + ITEM, fragment + " " + ITEM, FILLER + fragment]) == [
        (0, 1, False), (1, 1, False)
    ]


def test_items_with_more_values_than_other_words(spark):
    sums = [(1, "What is 12 times 7 plus 3?"), (2, "List: 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20 21 22 are added")]
    other = "List: " + " ".join(str(n) for n in range(50, 72)) + " are added"
    texts = [FILLER + "What is 15 times 9 plus 4? " + FILLER, FILLER + other, " ".join(map(str, range(100, 400)))]
    assert _found(spark, texts, sums) == [(0, 1, True), (1, 2, True)]


def test_stored_items(spark, small_dir):
    """Every document that holds a whole item is found, and no other document."""
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {(row.doc_id, item.item_id) for row in rows for item in items if item.text and item.text in (row.text or "")}
    got = decontamination.contaminated_documents(spark, small_dir).collect()
    assert want <= {(r.doc_id, r.item_id) for r in got}
    assert {r.doc_id for r in got} == {doc for doc, _ in want}


def test_empty_tables_and_odd_items(spark):
    assert _found(spark, [ITEM], []) == []
    assert _found(spark, [], [(1, ITEM)]) == []
    assert _found(spark, [ITEM], [(1, None), (2, ""), (3, "too short"), (None, ITEM), (5, ITEM), (5, ITEM)]) == [
        (0, 5, False), (0, 5, False), (0, None, False)
    ]
