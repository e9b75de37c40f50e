"""Ranked documents are those of scoring every document by the formula."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ledgerline.llm import lexical_search
from tests.llm.plain import corpus, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), word) for word in TERM.findall(text or "")]


def ranking(rows, items, top):
    """(item, rank, id, score) by scoring every document."""
    counts = [Counter(terms(text)) for _, text in rows]
    texts, length = sum(map(bool, counts)), sum(c.total() for c in counts)
    having = Counter(word for c in counts for word in c)
    out = Counter()
    for item, query in items:
        scores = []
        for (doc, _), own in zip(rows, counts, strict=True):
            m = 100 - 25 + (25 * own.total() * texts) // length if length else 0
            score = sum(
                math.floor(1000 * math.log((2 * texts + 2) / (2 * having[word] + 1))) * (10**9 * own[word] // (1000 * own[word] + 12 * m))
                for word in terms(query) if own[word]
            )
            if score:
                scores.append((-score, doc is None, doc or 0))
        out += Counter((item, rank, None if missing else doc, -s) for rank, (s, missing, doc) in enumerate(sorted(scores)[:top], 1))
    return out


def items_table(spark, items):
    """Items in a table whose other columns have names that the operator uses itself."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in items], "item_id long, text string, id string, number string, score string")


def found(spark, rows, items, **options):
    return Counter(tuple(r) for r in lexical_search.ranked(documents(spark, rows), items_table(spark, items), **options).collect())


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_TERMS", 2000)  # several trees from few documents
    monkeypatch.setattr(lexical_search, "BUNDLE", 2)
    rng = random.Random(8)
    rows = corpus(21, 250)
    rows += [(1000 + i, rows[5][1]) for i in range(40)]  # copies, which tie
    words = [word for _, text in rows for word in (text or "").split()]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "unheard-of"), (93, "ONE two, one"), (93, "ONE two, one"), (None, words[0]), (94, rows[5][1])]
    assert found(spark, rows, items, top=6) == ranking(rows, items, 6)
    # The same where the items are handled in groups.
    assert found(spark, rows, items, top=6, item_terms=150) == ranking(rows, items, 6)


def test_long_text(spark):
    """A text of over a megabyte, cut by nothing."""
    rows = [(1, "filler " * 180_000 + "needle"), (2, "needle in short"), (3, "nothing")]
    assert found(spark, rows, [(1, "needle filler")]) == ranking(rows, [(1, "needle filler")], 20)


def test_empty_tables(spark):
    assert not found(spark, [], [(1, "a")])
    assert not found(spark, [(1, "a")], [])
    assert not found(spark, [(1, None), (2, "")], [(1, "a")])


def test_branches_are_left_out(spark):
    """Documents without an item's rare terms aren't scored once better ones are known."""
    import numpy as np

    docs = 4000
    terms_ = np.concatenate([[i % 50, 60 + i % 7, 90] for i in range(docs)])
    tree = lexical_search.Tree(
        np.arange(docs), np.full(docs, 100), np.arange(docs) * 3, np.full(docs, 3), terms_, np.ones(docs * 3, np.int64), 100
    )
    scored = []
    exact = tree._scores
    tree._scores = lambda at, gain: (scored.append(len(at)), exact(at, gain))[1]
    item = lexical_search.Item(0, np.array([3, 90]), np.array([5000, 10]), 5)
    gain = np.zeros(101, np.int64)
    gain[item.terms] = item.weights
    tree.rank(item, gain)
    assert item.ids.tolist() == [3, 53, 103, 153, 203]
    assert sum(scored) < docs / 10
