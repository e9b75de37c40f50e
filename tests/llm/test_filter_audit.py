"""What filters remove in every order equals applying them one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from ledgerline.llm import filter_audit
from tests.llm.plain import SCHEMA, WORD, corpus, documents


def effects(rows, good, toxic):
    """(part, order, step) with its counts, by applying the filters to (number, id, text, part)."""
    first = {}
    for doc, text, _ in rows:
        if doc is not None:
            first[text or ""] = min(first.get(text or "", doc), doc)
    fails = []
    for doc, text, part in rows:
        text = text or ""
        words = WORD.findall(text)
        fails.append((part or "", doc, {name for name, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": doc is not None and first[text] < doc,
        }.items() if failed}))
    out, total = {}, {}
    for part in {p for p, _, _ in fails}:
        own = [(doc, names) for p, doc, names in fails if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(doc, names) for doc, names in left if name in names]
                left = [(doc, names) for doc, names in left if name not in names]
                total[part, name] = total.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in names for _, names in own) - len(gone),
                    sum(names == {name} for _, names in own), sum(doc in good for doc, _ in gone), sum(doc in toxic for doc, _ in gone),
                ]
    return {key: (*counts, total[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def audit(spark, rows, labels):
    table = spark.createDataFrame([(i, t, p, None, 0, *["other"] * 10) for i, t, p in rows], SCHEMA)
    judged = filter_audit.judged(table).withColumn("number", filter_audit.F.monotonically_increasing_id())
    lists = filter_audit.posting_lists(judged, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = filter_audit.order_effects(lists).collect()
    assert len(found) == len({(r.part, r.filter_order, r.step) for r in found})
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found}


def test_equals_applying_the_filters_in_turn(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 4)  # many ranges from few rows
    rows = [(i, t, [None, "", "en", "en", "vi"][n % 5]) for n, (i, t) in enumerate(corpus(11, 150))]
    rows += [(5000 + n, "LOUD WORDS " * (20 + 20 * n), "en") for n in range(4)] + [(6000, "a | b", "vi"), (6001, "a | b", "en")]
    labels = [(i, i % 2, i % 3 % 2) for i in range(120)] + [(4, None, 1), (6, 1, None), (None, 1, 1), (9999, 1, 1)]
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    assert audit(spark, rows, labels) == effects(rows, good, toxic)


def test_without_documents_or_labels(spark):
    assert audit(spark, [], []) == {}
    assert audit(spark, [(1, None, None)], []) == effects([(1, None, None)], set(), set())


def test_every_id_is_found_whichever_list_is_longer():
    import numpy as np

    few, many = np.array([3, 8, 40]), np.arange(0, 30, 2)
    assert filter_audit._among(few, many).tolist() == [False, True, False]
    assert np.flatnonzero(filter_audit._among(many, few)).tolist() == [4]
    assert filter_audit._union(few, many).tolist() == sorted({*few, *many})


def test_documents_helper_is_accepted(spark):
    """Columns of clashing names don't reach the lists."""
    judged = filter_audit.judged(documents(spark, [(1, "x")]))
    assert judged.columns == ["doc", "part", "content", "A", "B", "C", "D"]
