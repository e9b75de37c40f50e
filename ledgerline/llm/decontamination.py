"""Find documents that hold benchmark items, word for word or with other values filled in.

Words are lower-cased and stripped of punctuation.  In a template, numbers,
units and names give way to typed placeholders.  Every run of ``WINDOW`` words
of a document is looked up among the runs of all items, as words and as
templates.  A template match counts only while its slots are consistent: one
value of the item always stands for one value of the document, and different
values stay different.  This is checked within one occurrence of the
item, so other places of the document that resemble it do not matter.  An item
is found when the matched words of an occurrence are at least ``MIN_SHARE`` of
it and ``MIN_SAME`` of them are the same words, so chance fragments do not count.

The items are looked up in blocks of bounded size, each sent to all tasks, with
one pass over the documents per block.

Null and empty texts hold nothing.  Items under ``SHORTEST`` words are too
short to tell and are not looked for; repeated items are reported each.
Repeated documents are reported each.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import windows as W

WINDOW = 10
SHORTEST = 5
MIN_SHARE = 0.5
MIN_SAME = 2
BLOCK_ITEMS = 20_000
KEPT_WORDS = 400_000

NUMBER, UNIT, NAME = 1, 2, 3
_NUMBER = re.compile(r"[+-]?\d[\d.,:/]*(?:st|nd|rd|th)?")
NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred "
    "thousand million half twice".split()
)
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degree degrees kmh mph".split()
)
_SLOTS = np.array([0, *(0x9E3779B97F4A7C15 * k % 2**64 for k in (NUMBER, UNIT, NAME))], dtype=np.uint64)

_CODE = ~np.uint64(3)


def canonical(word: str) -> tuple[str, int]:
    """A word's plain form ('' if it is all punctuation) and the placeholder it gives way to (0: none)."""
    bare = re.sub(r"^\W+|\W+$", "", word)
    plain = bare.casefold()
    if _NUMBER.fullmatch(bare) or plain in NUMBER_WORDS:
        return plain, NUMBER
    if plain in UNITS:
        return plain, UNIT
    return plain, NAME if bare[:1].isupper() and bare[1:].islower() else 0


class WordCodes:
    """64-bit codes of words; the last two bits tell the placeholder."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        """Codes of a text's words, 0 for words that are all punctuation."""
        words = text.split()
        known = self.known
        for word in {word for word in words if word not in known}:
            plain, slot = canonical(word)
            code = int.from_bytes(hashlib.blake2b(plain.encode(), digest_size=8).digest()) & ~3 | slot
            known[word] = code if plain else 0
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if len(known) > KEPT_WORDS:
            self.known = {}
        return codes


def templates(codes: np.ndarray) -> np.ndarray:
    slot = (codes & np.uint64(3)).astype(np.int64)
    return np.where(slot == 0, codes, _SLOTS[slot])


class Items:
    """Windows of a block of benchmark items, by hash."""

    def __init__(self, rows: list[tuple[int, str]]):
        codes = WordCodes()
        self.ids, self.codes, self.bare = [], [], []  # bare: windows of slots alone, by place
        for item, text in rows:
            own = codes(text or "")
            own = own[own != 0]
            if len(own) >= SHORTEST:
                self.ids.append(item)
                self.codes.append(own)
        self.places: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for number, own in enumerate(self.codes):
            size = min(WINDOW, len(own))
            literal = np.convolve((own & np.uint64(3)) == 0, np.ones(size), "valid")
            plain, template = (W.SpanHash(x).every(size).tolist() for x in (own & _CODE, templates(own)))
            self.bare.append(np.flatnonzero(literal < 0.5).tolist())
            for at, hash_ in enumerate(plain):
                self.places[size, hash_].append((number, at))
                if literal[at] > 0.5 and template[at] != hash_:
                    self.places[size, template[at]].append((number, at))
        self.sizes = sorted({size for size, _ in self.places})
        self.seen = {}
        for size in self.sizes:
            self.seen[size] = np.zeros(1 << 22, dtype=bool)
            self.seen[size][[hash_ & 0x3FFFFF for own, hash_ in self.places if own == size]] = True

    def find(self, documents: list[np.ndarray]) -> Iterator[tuple[int, int, float, bool]]:
        """(document, item, matched share, whether values differ) for documents given as word codes."""
        codes = np.concatenate(documents)
        offsets = np.cumsum([0, *map(len, documents)])
        hits = defaultdict(list)
        for size, number, at, start in self._hits(codes):
            document = int(np.searchsorted(offsets, start, side="right")) - 1
            if start + size <= offsets[document + 1]:
                hits[document, number].append((size, at, start))
        for (document, number), windows in hits.items():
            low, high = offsets[document : document + 2].tolist()
            found = [self._consistent(self.codes[number], x, codes) for x in self._occurrences(number, windows, codes, low, high)]
            share, same = max(found)
            if share >= MIN_SHARE:
                yield document, self.ids[number], share, not same

    def _occurrences(
        self, number: int, windows: list[tuple[int, int, int]], codes: np.ndarray, low: int, high: int
    ) -> Iterator[list[tuple[int, int, int]]]:
        """The windows of every place where the item may begin, with those a few added words further on.

        Windows of slots alone are like any list of numbers, so they are not
        looked up but compared where other windows place the item.
        """
        item, size = self.codes[number], windows[0][0]
        begins = defaultdict(list)
        for _, at, start in windows:
            begins[start - at].append(at)
        for begin, places in begins.items():
            for at in set(self.bare[number]).difference(places):
                start = begin + at
                if low <= start <= high - size and (
                    templates(item[at : at + size]) == templates(codes[start : start + size])
                ).all():
                    places.append(at)
        order = sorted(begins)
        for i, begin in enumerate(order):
            near = order[i : bisect_right(order, begin + len(item) // 2)]
            yield [(size, at, other + at) for other in near for at in sorted(begins[other])]

    @staticmethod
    def _consistent(item: np.ndarray, windows: list[tuple[int, int, int]], codes: np.ndarray) -> tuple[float, bool]:
        """Share of an item's words in windows that fill its slots consistently, and whether all values are the same."""
        there: dict[int, int] = {}
        back: dict[int, int] = {}
        matched: set[int] = set()
        same: set[int] = set()
        for size, at, start in windows:
            words = list(zip((item[at : at + size] >> 2).tolist(), (codes[start : start + size] >> 2).tolist(), strict=True))
            pairs = set(words)
            one_to_one = len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs})
            if one_to_one and all(there.get(a, b) == b and back.get(b, a) == a for a, b in pairs):
                there.update(pairs)
                back.update((b, a) for a, b in pairs)
                matched.update(range(at, at + size))
                same.update(at + i for i, (a, b) in enumerate(words) if a == b)
        share = len(matched) / len(item) if len(same) >= MIN_SAME else 0.0
        return share, all(a == b for a, b in there.items())

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(window size, item number, place in the item, place in codes) of every equal hash."""
        for low in range(0, len(codes), W.STRIDE):
            for size in self.sizes:
                part = codes[low : low + W.STRIDE + size - 1]
                if len(part) < size:
                    continue
                found = set()
                for hashes in (W.SpanHash(part & _CODE).every(size), W.SpanHash(templates(part)).every(size)):
                    place = (hashes & np.uint64(0x3FFFFF)).astype(np.int64)
                    likely = np.flatnonzero(self.seen[size][place])
                    for start, hash_ in zip(likely.tolist(), hashes[likely].tolist(), strict=True):
                        found.update((size, number, at, low + start) for number, at in self.places.get((size, hash_), ()))
                yield from sorted(found)


def find_items(
    documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(doc_id, text_hash, item_id, share, reworded) of every item found in a document."""
    texts = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
        F.hash(F.col(text).cast("string")).alias("text_hash"),
    )
    wanted = items.select(F.col(item_id).cast("long"), F.col(item_text).cast("string"))
    blocks = -(-wanted.count() // BLOCK_ITEMS)
    found = [_search(texts, wanted.where(F.pmod(F.xxhash64(*wanted.columns), F.lit(blocks)) == n)) for n in range(blocks)]
    return reduce(DataFrame.unionByName, found or [_search(texts, wanted)])


def _search(texts: DataFrame, block: DataFrame) -> DataFrame:
    rows = [tuple(row) for row in block.toLocalIterator()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, codes = Items(rows), WordCodes()
        for batch in W.slices(batches):
            documents = [codes(text or "") for text in batch.column("text").to_pylist()]
            found = list(items.find([own[own != 0] for own in documents]))
            if found:
                row, item, share, reworded = zip(*found, strict=True)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "text_hash": batch.column("text_hash").take(pa.array(row)),
                    "item_id": pa.array(item, pa.int64()), "share": pa.array(share), "reworded": pa.array(reworded),
                })

    return texts.mapInArrow(search, "doc_id long, text_hash int, item_id long, share double, reworded boolean")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    documents, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_items(documents, items)
