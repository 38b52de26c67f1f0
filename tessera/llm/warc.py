"""Writing web pages to WARC archives and reading them back.

Long records are written in segments and put together again when read.  Bodies travel in
chunked transfer framing.  Archives are plain text files to Spark: it splits them at the
version line that starts every record, so a large archive is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices, texts_of
from tessera.session import scratch_path, stored
from tessera.sources.tables import read_table

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
READ = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def chunked(body: bytes, size: int = 1 << 16) -> bytes:
    """The body in chunked transfer framing.

    Chunks end inside any version line that the body holds, so that none is left whole
    and a reader can split the archive at version lines.
    """
    out, start = [], 0
    while start < len(body):
        end = min(start + size, len(body))
        found = body.find(VERSION, start, end + len(VERSION) - 1)
        if found >= 0:
            end = min(end, found + 4)
        out += [b"%x\r\n" % (end - start), body[start:end], b"\r\n"]
        start = end
    return b"".join(out) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The body behind chunked transfer framing."""
    out, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(framed[line + 2 : line + 2 + size])
        at = line + size + 4


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without its final line ends, which the writer of lines adds."""
    named = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + f"{named}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id: int | None, url: str | None, html: str, original: int | None, date: str, segment: int) -> Iterator[bytes]:
    """The records of one page: a revisit of page ``original``, or a response in segments."""
    body = html.encode()
    digest = base32_sha1(body)
    name = lambda page: f"<urn:page:{'' if page is None else page}:{digest}>"
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    fields = {
        "WARC-Type": "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": name(original),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield record(fields, f"{head}Content-Length: {len(body)}\r\n\r\n".encode())
        return
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(body)
    if len(block) <= segment:
        yield record(fields, block)
        return
    yield record(fields | {"WARC-Segment-Number": 1}, block[:segment])
    for number, start in enumerate(range(segment, len(block), segment), 2):
        last = start + segment >= len(block)
        yield record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"{name(page_id)[:-1]}:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": name(page_id), "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if last else None}, block[start : start + segment])


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 0, segment: int = 1 << 15) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives under ``path``.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one with the
    largest id is stored and the others refer to it.  A missing html is an empty payload.
    Rows without an id, and repeated rows of the largest id, are stored themselves.  Blocks
    over ``segment`` bytes continue in further records.  Other columns are ignored.
    """
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    known = known.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    repeated = known.where(F.octet_length("html") >= smallest_revisit).groupBy("sha1").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Once stored, its true size decides how it is joined; pages only move if it is large.
    known = known.join(stored(repeated, "repeated-payloads"), "sha1", "left")
    original = F.when(F.col("page_id") < F.col("original"), F.col("original"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html", 8 << 20):
                rows = zip(part.column("page_id").to_pylist(), part.column("url").to_pylist(), texts_of(part, "html"),
                           part.column("original").to_pylist())
                records = [r for row in rows for r in page_records(*row, date, segment)]
                yield pa.RecordBatch.from_pydict({"record": pa.array(records, pa.binary())})

    records = known.select("page_id", "url", "html", original.alias("original")).mapInArrow(write, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", END.decode()).text(path)


def split_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, by lower-case name, and block of a record without its version line."""
    head, _, rest = data.partition(END)
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, rest[: int(fields.get("content-length", 0))]


def read_block(fields: dict[str, str], block: bytes, with_payload: bool, problem: str | None = None) -> tuple:
    """A row as ``read_archives`` returns it."""
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size, payload = None, None
    if not problem and len(block) < int(fields.get("content-length", 0)) and "warc-segment-number" not in fields:
        problem = "truncated"
    if not problem:
        http, _, body = block.partition(END)
        names = dict(line.lower().split(b": ", 1) for line in http.split(b"\r\n")[1:] if b": " in line)
        if fields.get("warc-type") == "revisit":
            size = int(names.get(b"content-length", 0))
        else:
            payload = unchunked(body) if names.get(b"transfer-encoding") == b"chunked" else body
            size, stated, digest = len(payload), digest, base32_sha1(payload)
            if stated not in (None, digest):
                problem = "payload differs from its digest"
    refers_to = fields.get("warc-refers-to")
    return fields.get("warc-record-id"), fields.get("warc-type"), refers_to, size, digest, payload if with_payload else None, problem


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    text, binary = pa.string(), pa.binary()
    kinds = dict(zip((c.split()[0] for c in READ.split(", ")), (text, text, text, pa.int64(), text, binary, text)))
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``, continuations joined to their origin.

    Columns: record_id, record_type, refers_to, payload_bytes, payload_digest (base32 SHA-1
    of the decoded payload; of a revisit, as stated), payload, and problem, which says why
    a damaged record has no payload or not the stated one.  Archives may be gzip files.
    A payload that holds a whole version line outside chunked framing is truncated there.
    """
    found = spark.read.text(path, lineSep=VERSION.decode()).where("length(value) > 0")
    segmented = F.contains(F.substring_index("value", END.decode(), 1), F.lit("WARC-Segment-Number:"))
    found = found.select(F.col("value").cast("binary").alias("value"), segmented.alias("segmented"))

    def read_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield as_batch([read_block(*split_record(v), with_payload) for v in batch.column("value").to_pylist()])

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("value").to_pylist()
            fields = [split_record(v)[0] for v in values]
            origins = [f.get("warc-segment-origin-id", f.get("warc-record-id")) for f in fields]
            numbers = [int(f["warc-segment-number"]) for f in fields]
            yield pa.RecordBatch.from_arrays([pa.array(origins, pa.string()), pa.array(numbers, pa.int64()), batch.column("value")],
                                             ["origin", "number", "value"])

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for segments in batch.column("segments").to_pylist():
                parts = {s["number"]: split_record(s["value"]) for s in segments}
                fields, total = parts.get(1, ({"warc-record-id": None}, b""))[0], parts[max(parts)][0].get("warc-segment-total-length")
                block = b"".join(parts[n][1] for n in sorted(parts))
                problem = None
                if sorted(parts) != list(range(1, len(parts) + 1)) or total is None:
                    problem = "segments are missing"
                elif len(block) != int(total):
                    problem = "segments differ from their total length"
                # A record that was written twice has every segment twice.
                copies = max(1, sum(s["number"] == 1 for s in segments))
                rows += [read_block(fields, block, with_payload, problem)] * copies
            yield as_batch(rows)

    whole = found.where("not segmented").select("value").mapInArrow(read_whole, READ)
    segments = found.where("segmented").select("value").mapInArrow(read_segments, "origin string, number long, value binary")
    gathered = segments.groupBy("origin").agg(F.sort_array(F.collect_list(F.struct("number", "value"))).alias("segments"))
    return whole.unionByName(gathered.select("segments").mapInArrow(reassemble, READ))


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from archives: payload size and digest, and what a revisit refers to."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    page = lambda name: F.nullif(F.split_part(F.col(name), F.lit(":"), F.lit(3)), F.lit("")).cast("long")
    return read_archives(spark, path, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
