"""Web archives: write captures as WARC files, read them back, and salvage damaged ones.

Writing: one response record per page, each a gzip member of its own.  Of
pages with equal payloads of at least ``min_revisit`` bytes the one with the
largest id keeps the payload; the others become revisit records that refer to
it.

Reading checks every record: the member's checksum, the version line, the
declared length and, where the payload is there, its digest.  After a failed
check the salvage reader searches for the next place where a valid record
begins, goes on from there, and reports the bytes between as a quarantined gap.

Null and empty pages have an empty payload.  Repeated rows are all written;
those of an equal id do not refer to each other.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import files
from ledgerline.sources.storage import default_output_dir

MIN_REVISIT = 1000
FILE_BYTES = 64 << 20  # a task begins another file beyond this
READ_BYTES = 1 << 20
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "path string, file_offset long, file_length long, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"
)
_NAMES = [field.split(" ")[0] for field in RECORD_SCHEMA.split(", ")]
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")


def _record(page: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    target = re.sub(r"\s", "%20", url or "about:blank")
    headers = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers[1:1] = [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return b"\r\n".join([VERSION, *(h.encode() for h in headers), b"", block, b"", b""])


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    min_revisit: int = MIN_REVISIT,
) -> DataFrame:
    """Write pages as .warc.gz files; returns (path, n_records) of each."""
    chosen = pages.select(
        F.col(page_id).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
        F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    repeated = (
        chosen.where(F.col("size") >= min_revisit).groupBy("digest")
        .agg(F.max("page").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    refers_to = F.when(F.col("page").isNull() | (F.col("page") < F.col("keeper")), F.col("keeper"))
    planned = (
        chosen.join(repeated, "digest", "left").withColumn("refers_to", refers_to)
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
        .select("page", "url", "payload", "size", "digest", "refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, path, count, held = None, "", 0, 0
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(6)), strict=True):
                page, target, payload, size, digest, keeper = (value.as_py() for value in row)
                if stream is None:
                    path, stream = files.new_file(folder, ".warc.gz")
                pack = zlib.compressobj(4, zlib.DEFLATED, 31)
                member = pack.compress(_record(page, target, payload or b"", size, digest, keeper)) + pack.flush()
                stream.write(member)
                count, held = count + 1, held + len(member)
                if held >= FILE_BYTES:
                    stream.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})
                    stream, count, held = None, 0, 0
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    return files.committed(planned.mapInArrow(write, "path string, n_records long"))


class _Window:
    """Bytes of a file from a position on, read in steps and dropped once passed."""

    def __init__(self, file) -> None:
        self.file, self.size = file, file.size()
        self.low, self.data = 0, b""

    def at(self, place: int, size: int) -> bytes:
        if place < self.low or place + size > self.low + len(self.data):
            self.file.seek(place)
            self.low, self.data = place, self.file.read(max(size, READ_BYTES))
        return self.data[place - self.low : place - self.low + size]


def _member(window: _Window, place: int) -> tuple[bytes, int]:
    """A gzip member's content and size on file."""
    unpack, parts, at = zlib.decompressobj(31), [], place
    while not unpack.eof:
        data = window.at(at, min(READ_BYTES // 4, window.size - at))
        if not data:
            raise ValueError("member is cut short")
        parts.append(unpack.decompress(data))
        if at == place and not parts[0].startswith(b"WARC/"):
            raise ValueError("member holds no record")
        at += len(data)
    return b"".join(parts), at - len(unpack.unused_data) - place


def _headers(text: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", text).decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, mark, value in (x.partition(":") for x in lines) if mark}


def read_record(window: _Window, place: int) -> dict:
    """The record that begins at a place of a plain or compressed archive; ValueError if it is not whole."""
    packed = window.at(place, 3) == b"\x1f\x8b\x08"
    if packed:
        content, length = _member(window, place)
    else:
        size, content = READ_BYTES // 16, b""
        while b"\r\n\r\n" not in content and len(content) < min(size, window.size - place):
            content = window.at(place, min(size, window.size - place))
            size *= 2 if size < READ_BYTES else 1
        length = len(content)
    head, mark, rest = content.partition(b"\r\n\r\n")
    version, _, fields = head.partition(b"\r\n")
    headers = _headers(fields)
    if not mark or not re.fullmatch(rb"WARC/1\.\d", version) or not headers.get("content-length", "").isdigit():
        raise ValueError("no version line and length")
    size = int(headers["content-length"])
    if not packed:
        length = len(head) + 4 + size + 4
        if place + length > window.size:
            raise ValueError("record is cut short")
        rest = window.at(place + len(head) + 4, size + 4)
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("length does not match")
    kind, block = headers.get("warc-type", ""), rest[:size]
    http, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(head)
    name, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if name == "sha1":
        digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
        if kind != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError("payload does not match its digest")
    return {
        "file_length": length, "record_type": kind, "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest or None, "payload": None if kind == "revisit" else payload,
        "payload_bytes": int(http.get("content-length", 0)) if kind == "revisit" else len(payload),
    }


def salvage(file) -> Iterator[dict]:
    """Records of an archive in order, and a row of type ``gap`` for bytes that hold none."""
    window, place = _Window(file), 0
    gap, problem = None, ""
    while place < window.size:
        try:
            record = read_record(window, place)
        except (ValueError, zlib.error) as wrong:
            if gap is None:
                gap, problem = place, str(wrong)
            place = _next_start(window, place + 1)
            continue
        if gap is not None:
            yield {"file_offset": gap, "file_length": place - gap, "record_type": "gap", "problem": problem}
            gap = None
        yield {"file_offset": place, **record}
        place += record["file_length"]
    if gap is not None:
        yield {"file_offset": gap, "file_length": window.size - gap, "record_type": "gap", "problem": problem}


def _next_start(window: _Window, place: int) -> int:
    """The next place where a member or a version line may begin."""
    while place < window.size:
        data = window.at(place, min(READ_BYTES, window.size - place))
        if found := _START.search(data):
            return place + found.start()
        place += max(len(data) - 6, 1) if place + len(data) < window.size else len(data)
    return window.size


def read_archives(archives: DataFrame, count: int) -> DataFrame:
    """All records and gaps of the archives in column ``path``, ``count`` files side by side."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"file_offset": pa.int64(), "file_length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            columns = [pa.array([row.get(n) for row in rows], kinds.get(n, pa.string())) for n in _NAMES]
            return pa.RecordBatch.from_arrays(columns, _NAMES)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with files.open_file(path) as file:
                    for row in salvage(file):
                        rows.append({"path": path, **row})
                        held += len(row.get("payload") or b"") + 500
                        if held > 4 * READ_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return files.one_per_task(archives.select("path"), count).mapInArrow(read, RECORD_SCHEMA)


def _page_of(record_id: str) -> Column:
    """The page id in a record's name."""
    return F.expr(f"try_cast(regexp_extract({record_id}, '<urn:page:(-?[0-9]+)>', 1) AS long)")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and report every record as read back."""
    written = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), default_output_dir(spark, "archives"))
    return read_archives(written, written.count()).select(
        _page_of("record_id").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        _page_of("refers_to").alias("refers_to"),
    )
