"""Web archives of pages: write WARC files with an index, read records back through it.

The index holds, per record, its file, offset, length, URL and payload digest,
so a reader selects records first and then fetches only their bytes, merging
neighbouring ranges into one read. Payloads that repeat are stored once; later
pages get a ``revisit`` record that refers to the first. Archives are ordinary
files: the folder must be one that all workers mount.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources.tables import fresh_output_dir, mounted_path, read_table

#: Payloads below this many bytes are always stored in full.
REVISIT_BYTES = 100
#: Unwanted bytes between two records that one read may span.
GAP_BYTES = 64 << 10
#: Most bytes of one merged read (a longer record is read alone).
READ_BYTES = 8 << 20

INDEX = "file string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, payload binary"
)


def warc_record(page: dict) -> bytes:
    """One record as its own gzip member. ``page`` has the columns that ``write_archives`` adds."""
    payload = page["payload"] if page["refers_to"] is None else b""
    url = " ".join((page["url"] or "urn:none").split())
    fields = [
        ("WARC-Type", "response" if page["refers_to"] is None else "revisit"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['page_id']))}>"),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha256:{page['digest']}"),
        ("X-Page-ID", page["page_id"]),
        ("X-Payload-Length", len(page["payload"])),
        ("X-Refers-To-Page-ID", page["refers_to"]),
        ("Content-Length", len(payload)),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    raw = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(raw) + packer.flush()


def parse_record(data: bytes) -> dict:
    """Fields and payload of one gzip member that ``warc_record`` made.

    Size and digest are those of the payload found; only a revisit, which has
    none, takes them from its fields.
    """
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name]) if name in fields else None
    payload = rest[: number("Content-Length")]
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if fields["WARC-Type"] == "revisit":
        size, digest = number("X-Payload-Length"), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return {
        "page_id": number("X-Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("X-Refers-To-Page-ID"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``); return the index.

    Of equal payloads of at least 100 bytes, the page with the smallest id is
    stored and the others refer to it; repeated rows of that page are stored
    again. A null html is an empty payload, and rows without a ``page_id``
    are stored in full. Each attempt of a task writes a file of its own, and
    the index names only those of attempts that ended well.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    page = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    digests = page.select("page_id", F.length("payload").alias("size"), F.sha2("payload", 256).alias("digest"))
    large = digests.where((F.col("size") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeated = large.join(first.where("n > 1").drop("n"), "digest").where("page_id > refers_to")
    repeated = repeated.select("page_id", "digest", "refers_to").distinct()
    records = page.withColumn("digest", F.sha2("payload", 256)).join(repeated, ["page_id", "digest"], "left")
    target = mounted_path(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(target, exist_ok=True)
        context = TaskContext.get()
        name = f"{target}/pages-{context.partitionId():06d}-{context.taskAttemptId()}.warc.gz"
        offset = 0
        with open(name, "wb") as out:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    data = warc_record(row)
                    out.write(data)
                    kind = "response" if row["refers_to"] is None else "revisit"
                    rows.append((name, offset, len(data), row["page_id"], row["url"], row["digest"], kind))
                    offset += len(data)
                if rows:
                    fields = INDEX.split(", ")
                    kinds = [pa.int64() if f.endswith("long") else pa.string() for f in fields]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in fields])

    index = records.mapInArrow(write, INDEX)
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Records that the rows of ``index`` select, read by merged byte ranges of each file.

    Selecting is filtering the index (by URL, digest, type). Neighbouring
    records are read at once if at most 64 KiB lie between them. The payload
    of a revisit is empty; its size and digest are those of the full one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                (f.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]])
                for f in RECORDS.split(",")
            ]
        )
        for batch in batches:
            for name, start, ranges in merged_ranges(batch.to_pylist()):
                with open(name, "rb") as archive:
                    archive.seek(start)
                    data = archive.read(ranges[-1][1] - start)
                found = [parse_record(data[a - start : b - start]) for a, b in ranges]
                yield pa.RecordBatch.from_pylist(found, schema)

    ranges = index.select("file", "offset", "length")
    ordered = ranges.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, RECORDS)


def merged_ranges(rows: list[dict]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """File, first byte and record ranges of each read, for rows in file and offset order."""
    name, start, ranges = None, 0, []
    for row in rows:
        begin, end = row["offset"], row["offset"] + row["length"]
        if ranges and (
            row["file"] != name or begin - ranges[-1][1] > GAP_BYTES or end - start > READ_BYTES
        ):
            yield name, start, ranges
            ranges = []
        if not ranges:
            name, start = row["file"], begin
        ranges.append((begin, end))
    if ranges:
        yield name, start, ranges


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page of ``pages`` and read all records back through the index."""
    index = write_archives(read_table(spark, tables_dir, "pages"), fresh_output_dir(spark, "archives"))
    return read_records(index).drop("payload", "url")
