"""Web archives (WARC 1.1, one gzip member per record): writing pages and a splittable reader.

Writing: every task writes one archive. A payload that occurs before is not stored again but as a
revisit record. The list of archives holds those of successful tasks only, so a file that a lost
executor left behind is never read.

Reading: archives are cut into byte ranges. A task looks for the gzip magic from the start of its
range, accepts a place only if it inflates to a WARC header, and then reads record after record. It
owns the records that begin inside its range, so each is read once wherever the cuts fall. Records follow
each other without a gap, so a task also tells whether the bytes after a record are the next one. If not,
the archive is damaged, or a payload holds another archive and the range began inside it. Both raise an
error, and no record is skipped or taken from inside a payload.

Files are opened through ``pyarrow.fs``, which knows local paths, HDFS and object stores.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators.joins import broadcast_if_small
from cinestat.session import materialize, new_output_dir
from cinestat.sources import read_table

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 16 << 20
# Tasks for each core of the cluster; a task reads several ranges if there are more.
TASKS_PER_CORE = 32
READ_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
MAGIC = b"\x1f\x8b\x08"
BLANK = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "path string, bytes bigint"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, http_length bigint, payload binary"


def record(row: dict, date: str) -> bytes:
    """One gzip member for a page: a response, or a revisit if ``refers_to`` names another page."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}".encode() + BLANK
    block = http if revisit else http + row["payload"]
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    url = "".join((row["url"] or "").split()) or name(row["page_id"])[1:-1]
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        **({"WARC-Refers-To": name(row["refers_to"]), "WARC-Profile": REVISIT_PROFILE} if revisit else {}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    text = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in headers.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + BLANK + block + BLANK) + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to archives in ``folder``; list the archives.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the smallest
    ``page_id`` is stored and the others revisit it. NULL html is an empty payload, a NULL ``url``
    is replaced by the record's name, and a page without an id cannot be revisited.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    equal = rows.filter(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest").agg(F.min("page_id").alias("stored_id"), F.count("*").alias("pages"))
    repeated, _ = broadcast_if_small(materialize(equal.filter("pages > 1").select("payload_digest", "stored_id")))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id"))
    records = rows.join(repeated, "payload_digest", "left").withColumn("refers_to", refers_to).drop("stored_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        path = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        store.create_dir(base)
        with store.open_output_stream(f"{base}/{path}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    out.write(record({name: batch.column(name)[i].as_py() for name in batch.schema.names}, date))
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "bytes": [size]})

    return materialize(records.mapInArrow(write, ARCHIVES))


def inflate(file, start: int, header_only: bool = False) -> tuple[bytes, int] | None:
    """The gzip member at ``start`` and where it ends; None if there is none.

    With ``header_only``, stops once enough is known to tell that it is a WARC record.
    """
    unpacker, parts = zlib.decompressobj(31), []
    file.seek(start)
    read = 0
    while not unpacker.eof:
        data = file.read(512 if header_only else READ_BYTES)
        if not data:
            return None
        read += len(data)
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        if header_only and len(b"".join(parts)) >= 5:
            break
    return b"".join(parts), start + read - len(unpacker.unused_data)


def next_record(file, start: int, end: int) -> int | None:
    """The first place in [start, end) where a WARC record begins."""
    while start < end:
        file.seek(start)
        data = file.read(min(READ_BYTES, end - start) + len(MAGIC) - 1)
        at = data.find(MAGIC)
        while at >= 0 and start + at < end:
            found = inflate(file, start + at, header_only=True)
            if found and found[0].startswith(b"WARC/"):
                return start + at
            at = data.find(MAGIC, at + 1)
        start += READ_BYTES
    return None


def records_in(file, start: int, end: int) -> Iterator[bytes]:
    """The records that begin in [start, end)."""
    size = file.size()
    place = next_record(file, start, end) if start else 0
    while place is not None and place < size:
        # Of the first record after the range, the header tells enough.
        found = inflate(file, place, header_only=place >= end)
        if found is None or not found[0].startswith(b"WARC/"):
            raise ValueError(f"no whole record at byte {place}: the archive is damaged there, or byte {start} lies in an archive inside a payload (then read with range_bytes={size})")
        if place >= end:
            return
        yield found[0]
        place = found[1]


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORDS``; ``payload`` is the HTTP body, or the whole block without HTTP."""
    head, _, rest = data.partition(BLANK)
    fields = lambda lines: {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    headers = fields(head.decode("utf-8", "replace").split("\r\n")[1:])
    block, http = rest[: int(headers.get("content-length", len(rest)))], {}
    if block.startswith(b"HTTP/"):
        top, _, block = block.partition(BLANK)
        http = fields(top.decode("latin-1").split("\r\n")[1:])
    length = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    return (*(headers.get(k) for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to", "warc-payload-digest")), length, block)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of ``archives`` (path, bytes) as ``RECORDS``. Empty files hold none; damaged ones raise an error."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = archives.filter("bytes > 0").select("path", starts.alias("start"))
    most_tasks = TASKS_PER_CORE * archives.sparkSession.sparkContext.defaultParallelism
    ranges = ranges.repartition(max(1, min(ranges.count(), most_tasks)))
    names = [field.split(" ")[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n == "http_length" else pa.binary() if n == "payload" else pa.string()) for n in names])
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_file(name) as file:
                    for data in records_in(file, start, start + range_bytes):
                        rows.append(dict(zip(names, parse_record(data))))
                        size += len(data)
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(read, RECORDS)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Archives at ``path`` (a folder or pattern), for ``read_archives``."""
    return spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("bytes"))


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the pages of ``data_dir`` to archives, read them back, and report every record."""
    archives = write_archives(read_table(spark, data_dir, "pages"), folder or new_output_dir(spark, "warc"))
    stored = F.col("record_type") == "response"
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(archives).select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
