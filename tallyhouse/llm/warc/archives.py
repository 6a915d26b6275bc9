"""Read and write directories of WARC files using Spark's built-in file sources.

Archives can therefore be stored on any file system that Spark supports, and its commit protocol
ensures that failed or re-executed tasks leave no partial or duplicate output.
"""

import gzip
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.batches import Batches
from tallyhouse.llm.tables import materialize, sanitized_text
from tallyhouse.llm.warc import records
from tallyhouse.llm.warc.records import RESPONSE, Capture, Record
from tallyhouse.operators.joins import broadcast_if_small, skew_join
from tallyhouse.schemas import COUNT, ID, TEXT, columns, extended
from tallyhouse.sources.files import Location

# A task holds one archive in memory at a time when writing or reading.
ARCHIVE_BYTES = 32 << 20
MAX_BATCH_BYTES = 4 << 20
ARCHIVE_SUFFIX = ".warc.gz"
# Each original capture includes its URL, so the broadcast row limit is lower than for plain keys.
MAX_BROADCAST_ORIGINALS = 100_000

CAPTURE_SCHEMA = columns(
    url=TEXT,
    date=TEXT,
    page_id=ID,
    record_type=TEXT,
    record_id=TEXT,
    refers_to_record=TEXT,
    payload_digest=TEXT,
    payload_bytes=COUNT,
    filename=TEXT,
    offset=COUNT,
    length=COUNT,
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: Column | None = None,
    revisit_from: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to the new directory ``output_dir``.

    Payloads of at least ``revisit_from`` bytes are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. Ties go to the greater URL, then the later
    time. Files roll over at ``archive_bytes``, and a page is never split across files. ``fetched_at``
    is a timestamp column; if it is null or omitted, the capture is dated 1970-01-01.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and null ids sort
    lowest. Duplicate rows are written as identical records. Extra columns are ignored, and empty
    input produces a directory with no archives.
    """
    seconds = (
        lit(0) if fetched_at is None else coalesce(unix_seconds(fetched_at), lit(0))
    )
    capture = struct(
        pages["page_id"].cast("long").alias("page_id"),
        sanitized_text(pages, "url").alias("url"),
        seconds.alias("seconds"),
    )
    payload = sanitized_text(pages, "html").cast("binary")
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))
    # SHA-1 has known collisions, so deduplicate on SHA-256 instead of the WARC payload digest.
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))

    by_content = captures.where(length("payload") >= revisit_from).groupBy("content")
    content_counts = by_content.agg(
        F.max("capture").alias("original"), count("*").alias("copies")
    )
    originals = materialize(content_counts.where("copies > 1").drop("copies"))
    joined = skew_join(
        captures,
        broadcast_if_small(originals, MAX_BROADCAST_ORIGINALS),
        ["content"],
        "left",
    )

    # Spark has no binary file sink. The text sink writes a row's bytes unchanged, followed by a
    # separator, so each row holds one archive minus its trailing zero byte, which lineSep restores.
    archives = joined.drop("content").mapInArrow(
        partial(_pack_archives, archive_bytes), "value binary"
    )
    writer = archives.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\0"
    )
    _rename_archives(pages.sparkSession, output_dir)


def scan_archives(
    spark: SparkSession,
    archive_dir: str,
    convert: Callable[[Iterator[tuple[dict, bytes]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``convert`` to each partition's records, as pairs of ``CAPTURE_SCHEMA`` dict and payload.

    Every response is validated against its digest. A corrupt archive fails the job with an error
    that names the file.
    """

    def iter_captures(batches: Batches) -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            for filename, archive in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                for record in records.read_captures(
                    memoryview(archive.as_buffer()), filename
                ):
                    yield _extract_capture_metadata(record, filename), record.payload

    files = spark.read.format("binaryFile").load(
        archive_dir, pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    archives = files.select("_metadata.file_name", "content")
    return archives.mapInArrow(lambda batches: convert(iter_captures(batches)), schema)


def read_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read every capture as a ``page_id, url, date, html`` row.

    A revisit gets the HTML of the response with the same digest, or null if the directory has none.
    """
    schema = extended(CAPTURE_SCHEMA, html=TEXT)

    def to_batches(captures: Iterator[tuple[dict, bytes]]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for capture, payload in captures:
            rows.append(capture | {"html": payload.decode(errors="replace")})
            batch_bytes += len(payload) + capture["length"]
            if batch_bytes >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    captures_df = materialize(
        scan_archives(spark, archive_dir, to_batches, schema.toDDL())
    )
    is_response = col("record_type") == RESPONSE
    page_cols = ["page_id", "url", "date", "html"]
    responses = captures_df.where(is_response)
    revisits = captures_df.where(~is_response).drop("html")
    revisit_digests = broadcast_if_small(revisits.select("payload_digest").distinct())
    originals = skew_join(responses, revisit_digests, ["payload_digest"], "left_semi")
    payloads = originals.groupBy("payload_digest").agg(F.min("html").alias("html"))
    resolved_revisits = skew_join(revisits, payloads, ["payload_digest"], "left")
    return responses.select(*page_cols).unionByName(
        resolved_revisits.select(*page_cols)
    )


def _pack_archives(archive_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    archive = bytearray()
    for batch in batches:
        rows = zip(
            batch["capture"].to_pylist(),
            batch["original"].to_pylist(),
            batch["payload"],
        )
        for capture_fields, original, payload in rows:
            capture = Capture(**capture_fields)
            original = original and Capture(**original)
            record = records.build_capture_record(capture, payload.as_py(), original)
            archive += (
                record
                if archive
                else records.build_warcinfo_record(capture, record) + record
            )
            if len(archive) >= archive_bytes:
                yield _archive_to_batch(archive)
                archive = bytearray()
    if archive:
        yield _archive_to_batch(archive)


def _archive_to_batch(archive: bytearray) -> pa.RecordBatch:
    """Wrap an archive in a single-row batch, dropping its trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MB. If that byte is nonzero, an empty member is appended first.
    """
    if archive[-1]:
        archive += gzip.compress(b"", mtime=0)
    return pa.record_batch({"value": pa.array([memoryview(archive)[:-1]], pa.binary())})


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    """Rename the part files to end in ``ARCHIVE_SUFFIX`` so that WARC tools recognize them."""

    def rename_file(filename: str) -> None:
        Location(spark, f"{output_dir}/{filename}").rename(
            filename.removesuffix(".txt") + ARCHIVE_SUFFIX
        )

    files = Location(spark, output_dir).files()
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                rename_file,
                (f.name for f in files if f.size and f.name.startswith("part-")),
            )
        )


def _extract_capture_metadata(record: Record, filename: str) -> dict:
    fields = record.fields
    page_id = fields.get("warc-page-id", "")
    record_type = fields["warc-type"]
    return {
        "url": fields.get("warc-target-uri", records.PLACEHOLDER_URL),
        "date": fields.get("warc-date"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "record_type": record_type,
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
        "payload_bytes": len(record.payload) if record_type == RESPONSE else None,
        "filename": filename,
        "offset": record.offset,
        "length": record.length,
    }
