"""Read tables delivered as a directory of Feather shards."""

import math
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyarrow import feather
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingInputError, SchemaMismatchError
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.sources.files import (
    Location,
    StoredFile,
    create_file_list_df,
    open_in_task,
    read_binary_files,
)

ROWS_PER_BATCH = 65_536
SPLIT_BYTES = 128 << 20
FEATHER_V1_MAGIC = b"FEA1"

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class FeatherShards:
    """Reads the files in ``folder`` whose name contains ``name_part`` as one table.

    Executors open the shards directly and read one record batch at a time; large shards are split
    into batch ranges. If the directory is only accessible through the Hadoop configuration, Spark
    loads each shard whole as a binary file instead, up to 2 GB. Feather V1 has no record batches,
    so it is also read whole. A shard's ``.NAME.crc`` checksum file is ignored.

    Attributes:
        names: Maps declared column names to source column names, where they differ.
        split_bytes: Approximate maximum number of bytes of a shard per task.
    """

    spark: SparkSession
    folder: str
    name_part: str
    names: Mapping[str, str] = field(default_factory=dict)
    split_bytes: int = SPLIT_BYTES

    def converted(
        self, schema: StructType, optional: Collection[str] = ()
    ) -> DataFrame:
        """Convert the shards to ``schema``, filling missing ``optional`` columns with nulls.

        The job fails if a shard is an empty file, lacks a required column or has a value that
        cannot be cast losslessly.
        """
        decoder = _ShardDecoder(to_arrow_schema(schema), self.names, optional)
        shards = self._shards()
        counts_df = create_file_list_df(self.spark, shards).mapInArrow(
            _count_shard_batches, "uri string, n long"
        )
        batch_counts = dict(counts_df.where("n IS NOT NULL").collect())
        direct_shards = [shard for shard in shards if shard.uri in batch_counts]
        fallback_shards = [shard for shard in shards if shard.uri not in batch_counts]
        if empty_uris := [shard.uri for shard in fallback_shards if not shard.size]:
            raise SchemaMismatchError(
                f"the shard {empty_uris[0]} does not fit: it is empty"
            )

        dfs = []
        if direct_shards:
            dfs.append(
                self._splits(direct_shards, batch_counts).mapInArrow(
                    decoder.of_splits, schema
                )
            )
        if fallback_shards:
            binary_df = read_binary_files(
                self.spark, [shard.uri for shard in fallback_shards]
            )
            dfs.append(binary_df.mapInArrow(decoder.of_contents, schema))
        return union_by_name(*dfs)

    def _shards(self) -> list[StoredFile]:
        files = Location(self.spark, self.folder).files()
        checksum_names = {f".{file.name}.crc" for file in files}
        shards = [
            f
            for f in files
            if self.name_part in f.name and f.name not in checksum_names
        ]
        if not shards:
            raise MissingInputError(
                f"no file in {self.folder} has {self.name_part!r} in its name"
            )
        return shards

    def _splits(
        self, shards: Sequence[StoredFile], batches: Mapping[str, int]
    ) -> DataFrame:
        """Return one partition per split, each covering a shard's batch range ``[first, end)``."""
        splits = []
        for _, uri, size in shards:
            num_splits = max(min(math.ceil(size / self.split_bytes), batches[uri]), 1)
            for first, end in pairwise(
                batches[uri] * i // num_splits for i in range(num_splits + 1)
            ):
                splits.append(
                    {"task": len(splits), "uri": uri, "first": first, "end": end}
                )
        splits_df = self.spark.createDataFrame(pa.Table.from_pylist(splits))
        return splits_df.repartitionById(len(splits), splits_df["task"].cast("int"))


def read_feather_shards(
    spark: SparkSession, folder: str, name_part: str, schema: StructType
) -> DataFrame:
    """Read shards whose column names already match ``schema``."""
    return FeatherShards(spark, folder, name_part).converted(schema)


@dataclass(frozen=True)
class _ShardDecoder:
    declared: pa.Schema
    names: Mapping[str, str]
    optional: Collection[str]

    def of_splits(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_in_task(split["uri"]) as source:
                yield from self._decoded(
                    split["uri"], source, slice(split["first"], split["end"])
                )

    def of_contents(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(batch["uri"].to_pylist(), batch["content"]):
                yield from self._decoded(
                    uri, pa.BufferReader(content.as_buffer()), slice(None)
                )

    def _decoded(
        self, uri: str, source: pa.NativeFile, batch_range: slice
    ) -> Iterator[pa.RecordBatch]:
        source_names = {self.names.get(name, name) for name in self.declared.names}
        try:
            for table in _read_batches(source, batch_range, source_names):
                columns = [
                    self._column(table, target_field) for target_field in self.declared
                ]
                yield from pa.table(columns, schema=self.declared).to_batches(
                    ROWS_PER_BATCH
                )
        except (KeyError, pa.ArrowException) as error:
            raise ValueError(f"the shard {uri} does not fit: {error}") from error

    def _column(
        self, table: pa.Table, target_field: pa.Field
    ) -> pa.ChunkedArray | pa.Array:
        source_name = self.names.get(target_field.name, target_field.name)
        is_missing_optional = (
            source_name not in table.column_names and target_field.name in self.optional
        )
        if is_missing_optional or table[source_name].null_count == len(table):
            return pa.nulls(len(table), target_field.type)
        try:
            return _cast_lossless(table[source_name], target_field.type)
        except pa.ArrowException as error:
            raise pa.ArrowInvalid(f"{source_name}: {error}") from error


def _cast_lossless(
    values: pa.ChunkedArray, target_type: pa.DataType
) -> pa.ChunkedArray:
    """Cast losslessly or raise. Arrow's safe cast rounds amounts and drops times and time zones."""
    if pa.types.is_dictionary(values.type):
        values = values.cast(values.type.value_type)
    source_type = values.type
    if source_type in (target_type, pa.string(), pa.large_string()):
        return values.cast(target_type)
    if getattr(source_type, "tz", None) or pa.types.is_temporal(
        source_type
    ) != pa.types.is_temporal(target_type):
        raise pa.ArrowInvalid(f"{source_type} cannot be read as {target_type}")
    if pa.types.is_decimal(target_type):
        # Cast via string to use a float's shortest decimal representation, so 0.1 is exactly 0.1.
        return values.cast(pa.string()).cast(target_type)
    converted = values.cast(target_type)
    if not converted.cast(source_type).equals(values):
        raise pa.ArrowInvalid(f"{target_type} cannot hold a value exactly")
    return converted


def _count_shard_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [
            _read_batch_count(shard["uri"], shard["size"])
            for shard in batch.to_pylist()
        ]
        yield pa.record_batch({"uri": batch["uri"], "n": pa.array(counts, pa.int64())})


def _read_batch_count(uri: str, expected_size: int) -> int | None:
    """Return the batch count, or ``None`` if the file won't open or isn't the one Hadoop listed."""
    try:
        source = open_in_task(uri)
    except (OSError, pa.ArrowException):
        return None
    with source:
        if source.size() != expected_size:
            return None
        try:
            return (
                1
                if _is_feather_v1(source)
                else pa.ipc.open_file(source).num_record_batches
            )
        except pa.ArrowException as error:
            raise ValueError(f"the shard {uri} does not fit: {error}") from error


def _is_feather_v1(source: pa.NativeFile) -> bool:
    return source.read(len(FEATHER_V1_MAGIC)) == FEATHER_V1_MAGIC


def _read_batches(
    source: pa.NativeFile, batch_range: slice, column_names: Collection[str]
) -> Iterator[pa.Table]:
    """Yield the batches in ``batch_range``, reading and decompressing only ``column_names``."""
    if _is_feather_v1(source):
        yield feather.read_table(source, use_threads=False)
        return
    field_indices = [
        i
        for i, name in enumerate(pa.ipc.open_file(source).schema.names)
        if name in column_names
    ]
    reader = pa.ipc.open_file(
        source, options=pa.ipc.IpcReadOptions(included_fields=field_indices)
    )
    # Yield an empty table first so the columns are validated even if the shard has no rows.
    yield reader.schema.empty_table()
    for batch_index in range(reader.num_record_batches)[batch_range]:
        yield pa.Table.from_batches([reader.get_batch(batch_index)])
