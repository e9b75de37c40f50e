"""Packing and token files: exact round trips against the tokenizer itself."""

from __future__ import annotations

import io
import os
import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import packing, rans, token_files, tokens
from tests.llm import plain

ODD = [
    (900, "  two  spaces   three\n\n\nlines\t tabs \r\n end  "), (901, "a" * 5000), (902, "<|endoftext|> <s> </s> [CLS]"),
    (903, "é é   　 ​ 漢字 🙂🙂 \x00 \x1c"), (904, " "), (905, " x"), (906, "\n"),
]


def expected_ids(name: str, rows, end: int):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [(doc, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]) for doc, text in rows]


def stored(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def crc(ids) -> int:
    return zlib.crc32(array("I", ids).tobytes())


def check_packed(got, rows, size: int):
    want = plain.Counter()
    for doc, ids in expected_ids("word_bpe_49k.json", rows, 1):
        for piece, start in enumerate(range(0, len(ids), size)):
            part = ids[start : start + size]
            want[doc, piece, start, len(part), crc(part)] += 1
    assert plain.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for row in got:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return sequences


def test_pieces_lie_gapless_in_as_few_sequences_as_possible(spark, small_dir):
    rows = stored(spark, small_dir)
    got = packing.packed_documents(spark, small_dir).collect()
    sequences = check_packed(got, rows, 4096)
    assert len(sequences) <= 1 + -(-sum(row.length for row in got) // 4096)


def test_odd_texts_are_packed(spark):
    rows = plain.corpus(4) + ODD
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(plain.documents(spark, rows), path, 100).withColumn("ids_crc32", F.crc32("ids"))
    check_packed(packed.collect(), rows, 100)


def test_packed_rows_in_a_row_are_the_sequences(spark):
    rows = [(i, f"some text number {i} " * (i % 40)) for i in range(60)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences = defaultdict(list)
    got = packing.pack(plain.documents(spark, rows), path, 100).collect()
    for row in got:
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += array("I", row.ids)
    want = dict(expected_ids("word_bpe_49k.json", rows, 1))
    for row in got:
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert ids == want[row.doc_id][row.start : row.start + row.length]


def test_every_capacity_holds(spark):
    lengths = np.random.default_rng(1).integers(1, 60, 400)
    sequence, offset = packing.best_fit(lengths, 100, 4, 3000.0)
    for number in np.unique(sequence):
        own = lengths[sequence == number]
        assert own.sum() <= 100
        assert len(own) <= 4
        assert (own.astype(float) ** 2).sum() <= 3600.0 or len(own) == 1


def test_texts_are_cut_only_where_ids_do_not_change():
    """Random texts of white space, marks and words, all cut into pieces or not."""
    parts = ["a", "b\u00e9", "don't", "  ", " ", "\n", "\u00a0", "\u3000", "\u2003", "\x1c", "\x85", "'s", "\u6f22", ",", ".", "12", "\u0338", "=", "X"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    for name, spaced in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        ids, places = tokens.coder(tokens.definition(path), spaced)(pa.array(texts), 7)
        want = expected_ids(name, enumerate(texts), 7)
        assert [ids[a:b].tolist() for a, b in zip(places, places[1:], strict=False)] == [own for _, own in want]


def test_the_table_of_pieces_stays_small(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_PIECES", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = tokens.PieceCoder(tokens.definition(path), True)
    for low in range(0, 400, 40):
        texts = [f"word{i} again and again {'x' * 90}{i}" for i in range(low, low + 40)]
        ids, places = encode(pa.array(texts), 2)
        want = expected_ids("byte_bpe_50k.json", enumerate(texts), 2)
        assert [ids[a:b].tolist() for a, b in zip(places, places[1:], strict=False)] == [own for _, own in want]
        assert len(encode.known) <= 130


def test_a_known_piece_is_looked_up_once():
    class Counted(dict):
        lookups = 0

        def get(self, *key):
            self.lookups += 1
            return super().get(*key)

        def __contains__(self, key):
            self.lookups += 1
            return super().__contains__(key)

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = tokens.PieceCoder(tokens.definition(path), False)
    texts = pa.array(["one two three", "one two, three"])
    first, _ = encode(texts, 1)
    encode.known = Counted(encode.known)
    again, _ = encode(texts, 1)
    assert again.tolist() == first.tolist()
    assert encode.known.lookups == len(encode.known)


def check_files(got, rows):
    want = expected_ids("byte_bpe_50k.json", rows, 2)
    assert plain.Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == plain.Counter(
        (doc, len(ids), crc(ids)) for doc, ids in want
    )
    start = 0
    ordered = sorted(got, key=lambda r: r.start)
    for row in ordered:
        assert row.start == start
        start += row.n_tokens
    known = [row.doc_id for row in ordered if row.doc_id is not None]
    assert known == sorted(known)


def test_token_files_round_trip(spark, small_dir):
    check_files(token_files.token_file_round_trip(spark, small_dir).collect(), stored(spark, small_dir))


def test_odd_texts_round_trip(spark, out_dir):
    rows = plain.corpus(5) + ODD
    folder = os.path.join(out_dir, "in")
    plain.documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    check_files(token_files.token_file_round_trip(spark, folder).collect(), rows)


def test_no_documents(spark, out_dir):
    plain.documents(spark, []).write.parquet(f"{out_dir}/in/documents.parquet")
    assert token_files.token_file_round_trip(spark, f"{out_dir}/in").count() == 0
    assert packing.packed_documents(spark, f"{out_dir}/in").count() == 0


@pytest.mark.parametrize("ids", [[7], [3] * 10_000, list(range(70_000)), [2**32 - 1, 0, 5] * 3000])
def test_coded_blocks_decode_to_the_same_ids(ids):
    ids = np.array(ids, "<u4")
    table, place = rans.Table.of(ids)
    data = rans.encode(place, table)
    assert (rans.decode(data, len(ids), rans.Table.unpack(table.pack())) == ids).all()


def test_a_changed_byte_fails_the_checksum():
    class Kept(io.BytesIO):
        def close(self):
            self.whole = self.getvalue()

    stream = Kept()
    writer = token_files.TokenFileWriter(stream)
    writer.add(1, array("I", range(50_000)).tobytes())
    writer.close()

    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    good = token_files.TokenFile(File(stream.whole))
    assert [(doc, len(ids)) for doc, ids in good.documents()] == [(1, 200_000)]
    data = bytearray(stream.whole)
    _, at, size, _, _ = good.blocks[0].tolist()
    data[at + size // 2] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        list(token_files.TokenFile(File(bytes(data))).documents())
