"""Read and write RFC 4180 CSV files so that every value round-trips losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, format_string, isnull, struct, to_json
from pyspark.sql.types import StructField, StructType

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.schemas import TEXT
from tallyhouse.sources.files import Location

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CORRUPT_RECORD_COLUMN = "_malformed"


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV files with a header. The default row limit fits in a spreadsheet."""
    Location(df.sparkSession, path).require_replaceable()
    df.write.options(
        **CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=rows_per_file,
    ).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` by header name, ignoring any others.

    A missing column raises immediately. A malformed row, or a file whose header differs from
    the others, fails the job that reads it.
    """
    # An unquoted empty field is null. A nullValue that never occurs keeps "" as an empty string.
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "nullValue": "\0",
        "enforceSchema": False,
    }
    header = spark.read.options(**options).csv(path).columns
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise SchemaMismatchError(
            f"{path}: the header lacks {', '.join(missing_columns)}"
        )

    fields = [
        schema[name] if name in schema.names else StructField(name, TEXT)
        for name in header
    ]
    df = spark.read.options(
        **options, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    ).csv(path, StructType([*fields, StructField(CORRUPT_RECORD_COLUMN, TEXT)]))
    # Spark checks a row's field count only if it parses every column, so the message uses them all.
    row_json = to_json(struct(*(f"`{name.replace('`', '``')}`" for name in header)))
    error_message = format_string(
        "malformed CSV row %s, read as %s", CORRUPT_RECORD_COLUMN, row_json
    )
    return df.filter(
        assert_true(isnull(CORRUPT_RECORD_COLUMN), error_message).isNull()
    ).select(*schema.names)
