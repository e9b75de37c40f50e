"""The JVM-side fold gives written-out forms, and equals the one evaluated in Python."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions.text import fold, fold_text
from ledgerline.sources.tables import read_table

TEXT_COLUMNS = {
    "members": ["city", "email", "full_name"],
    "products": ["name", "category"],
    "shop_orders": ["status"],
    "jobs": ["department"],
    "posts": ["hashtags", "content"],
    "bookings": ["status"],
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_fold_matches_on_every_text_value_of_the_tables(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    for table, columns in TEXT_COLUMNS.items():
        df = read_table(spark, folder, table)
        for c in columns:
            for value, folded in df.select(c, fold(c).alias("f")).distinct().collect():
                assert folded == (None if value is None else fold_text(value)), (table, c, value)


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("Hà Nội", "ha noi"),
        ("H\u0061\u0300 N\u006f\u0323\u0302i", "ha noi"),
        ("Straße ŉ ﬁn", "strasse ʼn fin"),
        ("\ud55c\uad6d", "\u1112\u1161\u11ab\u1100\u116e\u11a8"),  # Korean, composed
        ("\u1112\u1161\u11ab\u1100\u116e\u11a8", "\u1112\u1161\u11ab\u1100\u116e\u11a8"),  # and decomposed
        ("\uac00\ud7a3 ß", "\u1100\u1161\u1112\u1175\u11c2 ss"),  # the first and the last syllable
        ("\U00010400\U0001f600\U0001e900", "\U00010428\U0001f600\U0001e922"),  # letters beyond 16 bits have cases too
        ("\u0e01\u0e31\u0e19", "\u0e01\u0e19"),  # marks of combining class 0
        ("\u0915\u0903 1\u20dd", "\u0915 1"),
        ("", ""),
        (None, None),
    ],
)
def test_folded_forms(spark, text, folded):
    row = spark.createDataFrame([(text,)], "w string").select(fold("w").alias("f")).first()
    assert row.f == folded
    assert text is None or fold_text(text) == folded


LETTERS = st.characters(
    whitelist_categories=("Lu", "Ll", "Lt", "Mn", "Nd", "Zs", "Po"),
    max_codepoint=0x04FF,
) | st.sampled_from(list("ĐđƠơƯưẠạẢảẤấẦầẨẩẪẫẬậẮắẰằẲẳẴẵẶặẸẹẺẻẼẽẾếỀềỂểỄễỆệ̣̀́̃̉"))


@settings(max_examples=5, deadline=None, database=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(LETTERS, max_size=40), min_size=1, max_size=200))
def test_fold_matches_on_random_text(spark, words):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
    got = {r.i: r.f for r in df.select("i", fold("w").alias("f")).collect()}
    assert got == {i: fold_text(w) for i, w in enumerate(words)}
