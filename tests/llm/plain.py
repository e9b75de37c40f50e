"""The text operators' results by their definitions, and small corpora that hold the hard cases."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, doc string, key string, start string, "
    "spans string, kept string, common string, token string, piece string, text_hash string, carried string"
)


def corpus(seed: int, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Made-up documents: shared passages, exact and near copies, odd characters, empty and missing texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgé漢", k=rng.randint(1, 8))) for _ in range(400)]

    def prose(k: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", "  ", "\t", " ", "\x0b"]) for _ in range(k))

    passages = [prose(rng.randint(15, 90)) for _ in range(6)]
    texts: list[str | None] = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.4 or not texts:
            texts.append(prose(rng.randint(1, 150)))
        elif kind < 0.7:
            texts.append(prose(rng.randint(0, 60)) + rng.choice(passages) + prose(rng.randint(0, 60)) + rng.choice(passages))
        elif kind < 0.8:
            texts.append(rng.choice(texts))
        else:
            words = (rng.choice(texts) or "x").split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [None, "", " \n", "one", "one two", "One TWO", "ab " * 700, "a" * 3000, "a" * 3000]
    rows = list(enumerate(texts, 1))
    rng.shuffle(rows)
    return rows + [rows[0], (None, texts[3]), (None, None)]


def documents(spark, rows):
    """A documents table whose other columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), *["other"] * 10) for i, t in rows], SCHEMA).repartition(4)


def covered(starts: list[int], size: int) -> set[int]:
    return {at for start in starts for at in range(start, start + size)}


def repeated_bytes(rows, window: int) -> Counter:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every row."""
    data = [(text or "").encode() for _, text in rows]
    counts = Counter(own[i : i + window] for own in data for i in range(len(own) - window + 1))
    out = Counter()
    for (doc, _), own in zip(rows, data, strict=True):
        gone = covered([i for i in range(len(own) - window + 1) if counts[own[i : i + window]] > 1], window)
        kept = bytes(b for i, b in enumerate(own) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        out[doc, len(own), len(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return out


def copied_words(rows, window: int) -> Counter:
    """doc_id, n_words, n_removed and kept_sha256 of every row; a missing id is later than any other."""
    order = [float("inf") if doc is None else doc for doc, _ in rows]
    words = [WORD.findall(text or "") for _, text in rows]
    first: dict[tuple, float] = {}
    for at, own in zip(order, words, strict=True):
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            first[key] = min(at, first.get(key, at))
    out = Counter()
    for (doc, _), at, own in zip(rows, order, words, strict=True):
        gone = covered([i for i in range(len(own) - window + 1) if first[tuple(own[i : i + window])] < at], window)
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        out[doc, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    return out


def shingle_set(text: str | None) -> frozenset:
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(text)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similar_groups(rows) -> Counter:
    """doc_id, n_shingles and component_id of every row."""
    sets = [(doc, shingle_set(text)) for doc, text in rows]
    root = {doc: doc for doc, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    named = [(doc, own) for doc, own in sets if doc is not None and own]
    for i, (a, one) in enumerate(named):
        for b, two in named[:i]:
            if 100 * len(one & two) >= 80 * len(one | two):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return Counter((doc, len(own), find(doc)) for doc, own in sets)


def text_signals(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(triples)
    repeated = len(covered([i for i, t in enumerate(triples) if counts[t] > 1], 3))
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed
