"""Helpers for document tables and for materializing intermediate results between operator steps."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallyhouse.session import new_scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark supports."""
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as compressed Parquet to a new directory and read it back, so it is computed once.

    ``path`` defaults to a location in the shared scratch directory. The table survives executor
    loss, so the upstream shuffle files are released immediately.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def sanitized_text(df: DataFrame, column: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(df[column].cast("string")), lit(""))


def doc_key(docs: DataFrame) -> Column:
    """Build a document key that tolerates null or reused ids. Only duplicate rows share a key."""
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("text_hash"))


def hint_shuffle_join(keys_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join between documents and a narrow DataFrame that grows with the corpus.

    It is never broadcast, however small its estimated size, and the texts are streamed without a sort.
    """
    return keys_df.hint("shuffle_hash")


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing ``text`` and updating ``n_chars`` if present."""
    docs = df.select(inline(array(col("row").withField("text", text))))
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
