"""Web archives: round trips, and salvage of archives damaged on purpose."""

from __future__ import annotations

import gzip
import hashlib
import io

from ledgerline.llm import warc
from tests.llm.plain import Counter


class File(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def check(got, rows):
    data = [(page, (html or "").encode()) for page, html in rows]
    keeper: dict[bytes, int] = {}
    for page, payload in data:
        if page is not None and len(payload) >= 1000:
            keeper[payload] = max(page, keeper.get(payload, page))
    want = Counter()
    for page, payload in data:
        refers = keeper.get(payload)
        refers = None if refers is None or refers == page else refers
        kind = "response" if refers is None else "revisit"
        want[page, len(payload), hashlib.sha1(payload).hexdigest(), kind, refers] += 1
    assert Counter(map(tuple, got)) == want


def test_stored_pages_come_back(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "html").collect()
    check(warc.archive_round_trip(spark, small_dir).collect(), [tuple(row) for row in pages])


def test_odd_pages_come_back(spark, out_dir):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 90
    rows = [(1, big), (2, big), (3, None), (4, ""), (5, "x" * 999), (6, "x" * 999), (7, "x" * 1000), (8, "x" * 1000),
            (8, "x" * 1000), (None, big), (9, "y" * 3_000_000)]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a/{i} b", h, "z", "z") for i, h in rows],
                                  "page_id long, url string, html string, payload string, digest string")
    pages.write.parquet(f"{out_dir}/in/pages.parquet")
    check(warc.archive_round_trip(spark, f"{out_dir}/in").collect(), rows)
    pages.limit(0).write.parquet(f"{out_dir}/none/pages.parquet")
    assert warc.archive_round_trip(spark, f"{out_dir}/none").count() == 0


def _records(n: int) -> list[bytes]:
    payloads = [f"page {i} ".encode() * 200 for i in range(n)]
    return [warc._record(i, f"http://a/{i}", p, len(p), hashlib.sha1(p).hexdigest(), None) for i, p in enumerate(payloads)]


def test_salvage_recovers_what_follows_a_damaged_record():
    for pack in (gzip.compress, bytes):
        members = [pack(r) for r in _records(6)]
        members[1] = members[1][:-60] + b"\x00\xff" + members[1][-58:]  # changed bytes
        members[3] = members[3][: len(members[3]) // 2]  # cut short
        rows = list(warc.salvage(File(b"junk" + b"".join(members) + b"tail")))
        ids = [row["record_id"] for row in rows if row["record_type"] == "response"]
        assert ids == [f"<urn:page:{i}>" for i in (0, 2, 4, 5)]
        gaps = [(row["file_offset"], row["file_length"]) for row in rows if row["record_type"] == "gap"]
        ends = [4 + sum(map(len, members[:i])) for i in range(7)]
        assert gaps == [(0, 4), (ends[1], len(members[1])), (ends[3], len(members[3])), (ends[6], 4)]
        assert sum(row["file_length"] for row in rows) == ends[6] + 4
