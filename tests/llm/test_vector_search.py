"""The best inner products are those of scoring every vector."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, impacts string, cell int, vector string, score string"


def vectors(spark, rows):
    """Made-up vectors in a table whose other columns have names that the operator uses itself."""
    return spark.createDataFrame([(i, e, "x", 1, "y", "z") for i, e in rows], SCHEMA).repartition(3)


def best(rows, step, top):
    """Every query's best vectors, by scoring all."""
    sound = {}
    for i, e in rows:
        if i is not None and e is not None and all(x is not None and np.isfinite(x) for x in e):
            impacts = [int(np.floor(64 * float(np.float32(x)))) for x in e]
            sound[i] = min(sound.get(i, impacts), impacts)
    out = set()
    for query in (i for i in sound if i % step == 0):
        scores = sorted((-sum(a * b for a, b in zip(sound[query], v)), i) for i, v in sound.items() if i != query)
        out |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:top], 1)}
    return out


def test_equals_scoring_every_vector(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TASK_VECTORS", 150)  # several cells from few rows
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for i in range(900)]
    rows += [(i, rows[7][1]) for i in range(900, 1300)]  # copies of one vector, queries among them
    rows += [(2000, None), (2020, []), (2021, [1.0]), (2040, [0.5] * 20), (2060, [None, 1.0]), (2080, [float("nan")]),
             (2100, [float("inf"), 0.0]), (None, [1.0]), (2120, [900.0] * 12), (2120, [900.0] * 12), (2140, [0.0] * 12), rows[0]]
    rng.shuffle(rows)
    found = vector_search.nearest(vector_search.quantised(vectors(spark, rows)), F.col("vec_id") % 20 == 0, 7, task_queries=30)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == best(rows, 20, 7)


@pytest.mark.parametrize("rows", [[], [(20, [1.0, 2.0])], [(20, [1.0]), (3, [-2.0])]])
def test_few_vectors(spark, rows):
    """None at all, a query without others, and fewer than asked for."""
    found = vector_search.nearest(vector_search.quantised(vectors(spark, rows)), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == best(rows, 20, 20)


def test_scoring_stops_before_the_last_segment(monkeypatch):
    """Once a cell knows good vectors, most of a block is ruled out by its large impacts."""
    rng = np.random.default_rng(5)
    unit = lambda n: (lambda v: np.floor(64 * v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.int64))(rng.normal(size=(n, 64)))
    cell = vector_search.Cell(3)
    queries = unit(4)
    cell.ask(np.arange(4), queries)
    cell.look(np.arange(10, 22), np.repeat(queries, 3, axis=0))
    used = []
    fit = vector_search._fit
    monkeypatch.setattr(vector_search, "_fit", lambda v, width: (used.append(len(v)), fit(v, width))[1])
    cell.look(np.arange(100, 2000), unit(1900))
    scored = sum(n == 1900 for n in used) - 1  # once to bring both sides to one width
    assert 0 < scored < vector_search.SEGMENTS
