"""Incremental schema validation for every file of a Parquet table.

Spark infers a table's schema from one file and reads columns missing from other files as null. A
ledger file without ``amount`` would silently contribute nothing, so every footer is checked. The
executors group the files by schema fingerprint, and one sample per group is validated through
Spark. A stored manifest of validated files lets later runs skip them.
"""

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    least,
    lit,
    substr,
    substring,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.schemas import COUNT, TEXT, columns
from tallyhouse.session import materialize
from tallyhouse.sources.files import open_in_task, spark_path, read_binary_files
from tallyhouse.sources.parquet import Table, require_schema

# A file is revalidated if any of these changes; ``declared`` is a hash of the declared schema.
CHECKED_FILES = columns(uri=TEXT, size=COUNT, modified_micros=COUNT, declared=COUNT)
# Up to this many files, validating each through Spark is faster than fingerprinting them first.
MAX_DRIVER_CHECK_FILES = 8
# Maximum number of file URIs handled on the driver at once.
FILES_PER_BATCH = 10_000
# A file that PyArrow cannot open is loaded whole to extract its footer, up to this size.
MAX_FETCH_BYTES = 256 << 20

Batches = Iterable[pa.RecordBatch]


def check_new_files(
    spark: SparkSession,
    name: str,
    folder: str,
    declared: StructType,
    passed: Table | None = None,
) -> DataFrame | None:
    """Raise unless every file in ``folder`` matches ``declared``, skipping those in ``passed``.

    Returns the ``CHECKED_FILES`` manifest that replaces ``passed``, or ``None`` if no file was new.
    """
    files_df = _list_files(spark, folder, declared)
    new_files_df = files_df
    if passed is not None and passed.completed_at() is not None:
        new_files_df = files_df.join(passed.read(), CHECKED_FILES.names, "left_anti")
    first_uris = [
        uri for (uri,) in new_files_df.select("uri").take(MAX_DRIVER_CHECK_FILES + 1)
    ]
    validate_file_schemas(
        spark,
        name,
        (
            first_uris
            if len(first_uris) <= MAX_DRIVER_CHECK_FILES
            else _sample_files_by_schema(new_files_df)
        ),
        declared,
    )
    return files_df if first_uris else None


def validate_file_schemas(
    spark: SparkSession, name: str, uris: Iterable[str], declared: StructType
) -> None:
    """Raise unless the schema that Spark infers for each file matches ``declared``."""

    def validate_file(uri: str) -> None:
        require_schema(
            f"{name} in {uri}", spark.read.parquet(spark_path(uri)).schema, declared
        )

    with ThreadPoolExecutor() as pool:
        for uri_batch in _batch_uris(uris):
            list(pool.map(inheritable_thread_target(spark)(validate_file), uri_batch))


def _list_files(spark: SparkSession, folder: str, declared: StructType) -> DataFrame:
    """List file metadata without opening the files. The listing is fixed at call time."""
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files_df.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_size").alias("size"),
        unix_micros("_metadata.file_modification_time").alias("modified_micros"),
        xxhash64(lit(declared.simpleString())).alias("declared"),
    ).coalesce(spark.sparkContext.defaultParallelism)


def _sample_files_by_schema(files_df: DataFrame) -> Iterator[str]:
    """Yield at least one file URI for each distinct file schema in ``files_df``."""
    spark = files_df.sparkSession
    repartitioned_df = files_df.select("uri", "size").repartition(
        spark.sparkContext.defaultParallelism
    )
    fingerprints_df = materialize(
        repartitioned_df.mapInArrow(
            _fingerprint_files, "uri string, size long, kind string"
        )
    )
    yield from _pick_uri_per_schema(fingerprints_df.filter("kind IS NOT NULL"))

    unopened_df = fingerprints_df.filter("kind IS NULL")
    is_small = col("size") <= MAX_FETCH_BYTES
    for uri_batch in _batch_uris(_iter_uris(unopened_df.filter(is_small))):
        footers_df = read_binary_files(spark, uri_batch).select(
            "uri", _extract_footer().alias("footer")
        )
        yield from _pick_uri_per_schema(
            footers_df.mapInArrow(_fingerprint_footers, "uri string, kind string")
        )
    yield from _iter_uris(unopened_df.filter(~is_small))


def _pick_uri_per_schema(fingerprints_df: DataFrame) -> Iterator[str]:
    return _iter_uris(fingerprints_df.groupBy("kind").agg(F.min("uri").alias("uri")))


def _iter_uris(files_df: DataFrame) -> Iterator[str]:
    return (
        uri for (uri,) in files_df.select("uri").hint("rebalance").toLocalIterator()
    )


def _batch_uris(uris: Iterable[str]) -> Iterator[list[str]]:
    uri_iter = iter(uris)
    while uri_batch := list(islice(uri_iter, FILES_PER_BATCH)):
        yield uri_batch


def _extract_footer() -> Column:
    """Extract the Parquet footer along with its trailing 4-byte length and 4-byte magic number."""
    big_endian_length = concat(
        *(substring("content", -offset, 1) for offset in range(5, 9))
    )
    length = least(
        conv(F.hex(big_endian_length), 16, 10).cast("long") + 8, F.length("content")
    )
    return substr("content", -length.cast("int"))


def _fingerprint_files(batches: Batches) -> Iterator[pa.RecordBatch]:
    def try_fingerprint(uri: str) -> str | None:
        try:
            with open_in_task(uri) as source:
                return _get_schema_fingerprint(uri, source)
        except (OSError, pa.ArrowException):
            return None

    for batch in batches:
        fingerprints = map(try_fingerprint, batch["uri"].to_pylist())
        yield batch.append_column("kind", pa.array(fingerprints, pa.string()))


def _fingerprint_footers(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            _get_schema_fingerprint(file["uri"], pa.BufferReader(file["footer"]))
            for file in batch.to_pylist()
        ]
        yield pa.record_batch(
            {"uri": batch["uri"], "kind": pa.array(fingerprints, pa.string())}
        )


def _get_schema_fingerprint(uri: str, source: pa.NativeFile) -> str:
    """Return the schema as a string, or the URI if unparsable so Spark checks the file itself."""
    try:
        return str([(field.name, str(field.type)) for field in pq.read_schema(source)])
    except (OSError, pa.ArrowException):
        return uri
