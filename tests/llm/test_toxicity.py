"""The span tagger: exact marginals, held-out accuracy and odd texts."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from ledgerline.llm import toxicity


def test_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(3)
    lengths = np.array([4, 0, 1, 6])
    score, change = rng.normal(size=11), rng.normal(size=(2, 2))
    got, pairs = toxicity.marginals(score, change, lengths, with_pairs=True)
    at, all_pairs = 0, np.zeros((2, 2))
    for n in lengths.tolist():
        own, total, turns = np.zeros(n), 0.0, np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=n):
            weight = math.exp(sum(s * t for s, t in zip(score[at : at + n], tags, strict=True))
                              + sum(change[a, b] for a, b in itertools.pairwise(tags)))
            total += weight
            own += weight * np.array(tags)
            for a, b in itertools.pairwise(tags):
                turns[a, b] += weight
        all_pairs += turns / total
        assert got[at : at + n] == pytest.approx(own / total)
        at += n
    assert pairs == pytest.approx(all_pairs)


def test_held_out_documents_are_told_apart(spark, medium_dir):
    scored = toxicity.toxic_documents(spark, medium_dir)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").select("toxic", "score", "predicted").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    ahead = np.mean([(a > b) + (a == b) / 2 for a in toxic for b in clean])
    assert ahead > 0.85
    assert np.mean([r.toxic == r.predicted for r in rows]) > 0.93


def test_spans_and_odd_texts(spark):
    """Made-up insults: 'zork' marks the toxic documents of this test."""
    plain = ["the weather is fine today", "we read a good book", "trains leave at noon"]
    sample = [(f"{t} you zork {u}", 1) for t in plain for u in plain] * 3 + [(f"{t} and {u}", 0) for t in plain for u in plain] * 3
    model = toxicity.train(spark.createDataFrame(sample, "text string, label int"))
    rows = [(1, "Hello there, Zork!"), (2, None), (3, ""), (None, "a fine day"), (1, "Hello there, Zork!"), (4, "so " * 200_000)]
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, score string")
    got = toxicity.score_documents(documents, model).collect()
    assert sorted(str(row.doc_id) for row in got) == ["1", "1", "2", "3", "4", "None"]
    for row in got:
        assert 0 <= row.score <= 1
        assert (row.score >= 0.5) == (row.doc_id == 1)
        assert [(s.start, s.end) for s in row.spans] == ([(13, 18)] if row.doc_id == 1 else [])
    assert toxicity.score_documents(documents.limit(0), model).count() == 0


def test_training_needs_both_labels(spark):
    for sample in ([], [("text", 0)], [("text", 1)]):
        p, counts = toxicity.train(spark.createDataFrame(sample, "text string, label int")).tag(["some words", ""])
        assert len(p) == 2
        assert counts.tolist() == [2, 0]
