"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Training: of labelled documents, a bounded sample is taken.  Words and word
stems that are far more common in toxic documents mark toxic tokens there.
Spark counts them and picks the stretches with marked words, and clean ones from
anywhere in the clean documents.  On a bounded number of stretches, the field
learns to tag tokens from the word, its stems and its neighbours, with one
weight per change of tag.  Scoring: forward-backward gives every token's
probability of being toxic.  The expected number of tokens in toxic spans, their
share of the document and its most toxic token are mapped to a probability for
the document by a logistic regression fitted on the sample.

Null and empty texts have no toxic tokens and get the lowest score.  Repeated
rows get equal scores.  Without any toxic or any clean training document every
score is the share of toxic ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import windows as W
from ledgerline.sources.storage import cut_lineage, remove_made

TRAIN_PER_CLASS = 3000  # the most documents of either label that training reads
MARGIN = 4.0  # how many times as common a toxic word is in toxic documents, besides chance
FEATURES = 1 << 18
SEGMENT = 48  # words of a stretch
TRAIN_STRETCHES = 12_000  # the most stretches that the field learns from
STEMS = (3, 4, 5, 6)  # letters
KEPT_WORDS = 400_000
_SUMMARY = ["inside", "share", "most", "one"]
_EDGES = re.compile(r"^\W+|\W+$")


def _stems(word: str) -> list[str]:
    """A word and its beginnings, told apart by their first letter."""
    return [f"w{word}", *(f"{n}{word[:n]}" for n in STEMS)]


def _bare(word: str) -> str:
    return _EDGES.sub("", word).casefold()


def _features(word: str) -> tuple[list[int], int, int]:
    """Hashed features of a word itself, as the word before, and as the word behind."""
    word = _bare(word)
    own = ["any", *_stems(word)]
    return [zlib.crc32(x.encode()) % FEATURES for x in own], *(zlib.crc32(x.encode()) % FEATURES for x in (f"b{word}", f"a{word}"))


def marginals(
    score: np.ndarray, change: np.ndarray, lengths: np.ndarray, with_pairs: bool = False
) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of tag 1 for every token of consecutive sequences, and with ``with_pairs`` the expected number of each tag pair.

    ``score`` is each token's log-odds of tag 1, ``change`` the 2 x 2 weights of
    one tag followed by another.  All sequences advance together, one token a step.
    """
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(1, steps + 1), side="right")
    begin = np.cumsum(active) - active
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    step = np.arange(len(score)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = begin[step] + np.repeat(rank, lengths) if len(score) else step
    odds = np.empty(len(score))
    odds[place] = np.exp(np.clip(score, -30, 30))
    t = np.exp(change)
    forward, backward = np.empty(len(score)), np.ones(len(score))
    for i in range(steps):
        now = slice(begin[i], begin[i] + active[i])
        if i:
            before = forward[begin[i - 1] : begin[i - 1] + active[i]]
            forward[now] = odds[now] * (t[0, 1] + t[1, 1] * before) / (t[0, 0] + t[1, 0] * before)
        else:
            forward[now] = odds[now]
    for i in range(steps - 2, -1, -1):
        behind = slice(begin[i + 1], begin[i + 1] + active[i + 1])
        x = odds[behind] * backward[behind]
        backward[begin[i] : begin[i] + active[i + 1]] = (t[1, 0] + t[1, 1] * x) / (t[0, 0] + t[0, 1] * x)
    pairs = None
    if with_pairs:
        at = np.flatnonzero(step)
        before, behind = forward[place[at - 1]], (odds * backward)[place[at]]
        joint = np.stack((np.full(len(at), t[0, 0]), t[0, 1] * behind, t[1, 0] * before, t[1, 1] * before * behind))
        pairs = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
    both = forward * backward
    return (both / (1 + both))[place], pairs


@dataclass
class SpanTagger:
    """Weights of the field, and the logistic regression over a document's marginals."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    change: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    curve: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 0.0, -20.0]))
    known: dict[str, int] = field(default_factory=dict)  # words by their row in ``odds``
    odds: np.ndarray = field(default_factory=lambda: np.zeros((0, 3)))

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Every token's probability of being toxic, and the texts' token counts."""
        split = [text.split() for text in texts]
        words = list(chain.from_iterable(split))
        new = list(set(words).difference(self.known))
        if new:
            own, before, behind = (np.array(x) for x in zip(*map(_features, new), strict=True))
            odds = np.column_stack((self.weights[own].sum(axis=1), self.weights[before], self.weights[behind]))
            self.known.update(zip(new, range(len(self.odds), len(self.odds) + len(new)), strict=True))
            self.odds = np.concatenate((self.odds, odds))
        lengths = np.array([len(own) for own in split])
        parts = self.odds[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]
        if len(self.known) > KEPT_WORDS:
            self.known, self.odds = {}, self.odds[:0]
        score = parts[:, 0].copy()
        ends = np.cumsum(lengths)
        inner = np.ones(len(score), dtype=bool)
        inner[(ends - lengths)[lengths > 0]] = False
        at = np.flatnonzero(inner)
        score[at] += parts[at - 1, 1]
        score[at - 1] += parts[at, 2]
        return marginals(score, self.change, lengths)[0], lengths

    def document_scores(self, p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_summary(p, lengths) @ self.curve, -30, 30)))


def _summary(p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: tokens in toxic spans, their share, the largest marginal, and 1."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.bincount(row, np.where(p > 0.5, p, 0), len(lengths))
    most = np.zeros(len(lengths))
    np.maximum.at(most, row, p)
    return np.column_stack((np.log(inside + 0.5), np.log(inside / np.maximum(lengths, 1) + 1e-3), most, np.ones(len(lengths))))


def fit_field(words: list[list[str]], tags: list[list[int]], rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The field's weights, from stretches of words with their tags."""
    lengths = np.array([len(x) for x in words], np.int64)
    gold = np.concatenate([np.array(x, float) for x in tags])
    number: dict[str, int] = {}
    word = np.array([number.setdefault(w, len(number)) for own in words for w in own])
    parts = [_features(w) for w in number]
    own = np.array([x[0] for x in parts], np.int32)
    before, behind = (np.array([x[k] for x in parts], np.int32) for k in (1, 2))
    first = np.zeros(len(gold), dtype=bool)
    first[np.cumsum(lengths) - lengths] = True
    pair = np.flatnonzero(~first)
    real = np.bincount((2 * gold[pair - 1] + gold[pair]).astype(int), minlength=4).reshape(2, 2)
    weights, moved = np.zeros(FEATURES), np.full(FEATURES, 1e-8)
    change, stirred = np.zeros((2, 2)), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        score = weights[own].sum(axis=1)[word]
        score[pair] += weights[before][word[pair - 1]]
        score[pair - 1] += weights[behind][word[pair]]
        p, expected = marginals(score, change, lengths, with_pairs=True)
        off = gold - p
        by_word = [np.bincount(word[a], off[b], len(number)) for a, b in ((slice(None), slice(None)), (pair - 1, pair), (pair, pair - 1))]
        slope = np.bincount(own.ravel(), np.repeat(by_word[0], own.shape[1]), FEATURES) - 0.01 * weights
        slope += np.bincount(before, by_word[1], FEATURES) + np.bincount(behind, by_word[2], FEATURES)
        moved += slope**2
        weights += 0.5 * slope / np.sqrt(moved)
        turn = real - expected - 0.01 * change
        stirred += turn**2
        change += 0.1 * turn / np.sqrt(stirred)
    return weights, change


def fit_curve(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression of labels on document summaries, by Newton steps."""
    fit = np.zeros(x.shape[1])
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        bend = x.T @ (x * (q * (1 - q))[:, None]) + 0.1 * np.eye(len(fit))
        fit += np.linalg.solve(bend, x.T @ (labels - q) - 0.1 * fit)
    return fit


def marked_stems(sample: DataFrame, toxic: int, clean: int) -> set[str]:
    """Stems that far more toxic documents have than clean ones."""

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                own = {stem for word in {_bare(w) for w in text.split()} for stem in _stems(word)}
                yield pa.RecordBatch.from_pydict({"stem": pa.array(own, pa.string()), "label": pa.array([label] * len(own), pa.int32())})

    counted = sample.mapInArrow(stems, "stem string, label int").groupBy("stem").agg(
        F.sum("label").alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")
    )
    marked = counted.where(F.col("toxic") > 4 + MARGIN * (F.col("clean") + 0.5) * toxic / clean)
    return {row.stem for row in marked.select("stem").collect()}


def stretches(sample: DataFrame, marked: set[str], most: int = TRAIN_STRETCHES) -> tuple[list[list[str]], list[list[int]]]:
    """Words and tags of stretches: those with marked words, and one from anywhere in each clean document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic: dict[str, bool] = {}
        for batch in W.slices(batches):
            out = []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                words = text.split()
                for word in words:
                    if word not in toxic:
                        toxic[word] = not marked.isdisjoint(_stems(_bare(word)))
                drawn = zlib.crc32(text.encode()) % max(len(words), 1) // SEGMENT * SEGMENT
                for low in range(0, len(words), SEGMENT):
                    own = words[low : low + SEGMENT]
                    marks = [toxic[w] for w in own]
                    if any(marks) or (not label and low == drawn):
                        out.append((own, [int(label and mark) for mark in marks]))
            if len(toxic) > KEPT_WORDS:
                toxic = {}
            if out:
                words, tags = zip(*out, strict=True)
                yield pa.RecordBatch.from_pydict({
                    "words": pa.array(words, pa.list_(pa.string())), "tags": pa.array(tags, pa.list_(pa.int32())),
                })

    found = sample.mapInArrow(cut, "words array<string>, tags array<int>")
    rows = found.orderBy(F.xxhash64("words", "tags")).limit(most).toArrow()
    return rows.column("words").to_pylist(), rows.column("tags").to_pylist()


def train(sample: DataFrame) -> SpanTagger:
    """Fit a tagger on a sample with columns ``text`` and ``label``."""
    model, made = SpanTagger(), []
    sample = cut_lineage(sample.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")), made)
    size = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    toxic, clean = size[0], size[1]
    words, tags = stretches(sample, marked_stems(sample, toxic, clean)) if toxic and clean else ([], [])
    if words:
        model.weights, model.change = fit_field(words, tags)
        x = summaries(sample, model).toArrow()
        model.curve = fit_curve(np.column_stack([x.column(k).to_numpy() for k in _SUMMARY]), x.column("label").to_numpy())
    else:
        share = toxic / max(toxic + clean, 1)
        model.curve[-1] = np.log((share + 1e-6) / (1 - share + 1e-6))
    remove_made(sample.sparkSession, made)
    return model


def summaries(sample: DataFrame, model: SpanTagger) -> DataFrame:
    """Every document's label and what its score is made of."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            x = _summary(*model.tag(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, x.T.copy())], names=["label", *_SUMMARY])

    return sample.mapInArrow(summarise, "label int, " + ", ".join(f"{k} double" for k in _SUMMARY))


def training_sample(
    documents: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS, doc_id: str = "doc_id", text: str = "text",
    label: str = "toxic",
) -> DataFrame:
    """(text, label) of up to ``per_class`` documents of either label, chosen by a hash of their id."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_doc"), F.col(label).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("_doc"), "_doc").limit(per_class) for k in (0, 1)]
    rows = documents.select(F.col(doc_id).alias("_doc"), F.col(text).cast("string").alias("text"))
    return rows.join(F.broadcast(chosen[0].union(chosen[1])), "_doc").select("text", "label")


def score_documents(documents: DataFrame, model: SpanTagger, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, spans): ``spans`` lists start, end (characters) and probability of toxic stretches."""
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            own = [x or "" for x in batch.column("text").to_pylist()]
            p, counts = model.tag(own)
            row = np.repeat(np.arange(len(own)), counts)
            spans: list[list[dict]] = [[] for _ in own]
            begin = np.cumsum(counts) - counts
            hits = np.flatnonzero(p > 0.5)
            for document in np.unique(row[hits]).tolist():
                places = _word_places(own[document])
                last = None
                for hit in hits[row[hits] == document].tolist():
                    start, end = places[hit - begin[document]]
                    if last == hit - 1:
                        spans[document][-1].update(end=end, probability=max(spans[document][-1]["probability"], p[hit]))
                    else:
                        spans[document].append({"start": start, "end": end, "probability": p[hit]})
                    last = hit
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "score": pa.array(model.document_scores(p, counts)), "spans": pa.array(spans, kind),
            })

    return texts.mapInArrow(score, "doc_id long, score double, spans array<struct<start:long,end:long,probability:double>>")


def _word_places(text: str) -> list[tuple[int, int]]:
    places, at = [], 0
    for word in text.split():
        at = text.index(word, at)
        places.append((at, at + len(word)))
        at += len(word)
    return places


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out of training."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(training_sample(documents, labels.where(~held_out)))
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
