"""Test helpers for building tables from tuples and comparing results regardless of row order."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import INPUT_SCHEMAS


def at(text):
    """Parse a timestamp in 2020, e.g. ``at("03-09 12:00")``."""
    return datetime.fromisoformat(f"2020-{text}")


def parse_date(text):
    """Parse a date in 2020, e.g. ``parse_date("03-09")``."""
    return date.fromisoformat(f"2020-{text}")


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples. Decimal values may be given as integers or strings."""

    def coerce_value(field, value):
        return (
            Decimal(value)
            if value is not None and pa.types.is_decimal(field.type)
            else value
        )

    arrow_schema = to_arrow_schema(schema)
    records = [
        {
            field.name: coerce_value(field, value)
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(directory, tables):
    """Write each input table to one Parquet file. Tables not in ``tables`` are written empty."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            f"{directory}/{name}.parquet",
        )
    return str(directory)


def run_duckdb_sql(directory, sql):
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows, *columns):
    """Convert a DataFrame or Arrow table to a list of tuples, optionally selecting columns."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in zip(*column_values)
    ]


def bag(rows, *columns):
    """Return ``to_tuples`` as a multiset, for order-insensitive comparisons that count duplicates."""
    return Counter(to_tuples(rows, *columns))


def assert_df_equal(rows, expected):
    """Assert that a DataFrame has the same columns, types and rows as an Arrow table."""
    actual = rows.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    actual, expected = bag(actual), bag(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


def _get_column_types(table):
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]
