"""Test Feather, CSV and JDBC I/O: lossless round trips and clear errors on schema mismatches."""

import uuid
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import feather
from pyspark.errors import PySparkException
from tallyhouse.errors import MissingInputError, SchemaMismatchError
from tallyhouse.schemas import (
    ACCOUNT_LOG,
    BETS,
    DATE,
    FLAG,
    MONEY,
    PRODUCTS,
    TIME,
    columns,
)
from tallyhouse.sources.delimited import read_csv, write_csv
from tallyhouse.sources.feather import FeatherShards, read_feather_shards
from tests.support.spark import make_hadoop_only_uri
from tests.support.tables import (
    create_arrow_table,
    at,
    bag,
    create_df,
    parse_date,
    to_tuples,
)


@pytest.fixture(params=["mounted", "through Hadoop"])
def address(request, spark, tmp_path):
    """Return the temp directory as a local path or as a Hadoop URI that only Spark can open."""
    return (
        str(tmp_path)
        if request.param == "mounted"
        else make_hadoop_only_uri(spark, tmp_path)
    )


def test_splits_large_shard_across_partitions(spark, messy, tmp_path):
    log_table = create_arrow_table(ACCOUNT_LOG, messy["account_log"])
    feather.write_feather(log_table, tmp_path / "log", chunksize=20)
    split_bytes = (tmp_path / "log").stat().st_size // 5 + 1
    df = FeatherShards(spark, str(tmp_path), "log", split_bytes=split_bytes).converted(
        ACCOUNT_LOG
    )
    partition_sizes = bag(df.selectExpr("spark_partition_id()")).values()
    assert len(partition_sizes) == 5
    assert max(partition_sizes) <= len(log_table) / 5 + 40
    assert to_tuples(df) == to_tuples(log_table)


def test_prunes_columns_not_in_schema(spark, tmp_path, address):
    shard = pa.table(
        {"Name": ["Alpha"], "product_id": [1], "remark": ["unused " * 100]}
    )
    path = tmp_path / "products"
    zstd_magic = b"\x28\xb5\x2f\xfd"
    feather.write_feather(shard, path, "zstd")
    # Deliberately corrupt the last column so that it cannot be decompressed.
    before, _, after = path.read_bytes().rpartition(zstd_magic)
    path.write_bytes(before + bytes(len(zstd_magic)) + after)
    with pytest.raises(OSError, match="ZSTD"):
        feather.read_table(path)

    shards = FeatherShards(spark, address, "products", {"product_name": "Name"})
    assert to_tuples(shards.converted(PRODUCTS)) == [(1, "Alpha")]


def test_error_names_invalid_hidden_shard_on_any_filesystem(spark, tmp_path, address):
    feather.write_feather(pa.table({"product_id": [1]}), tmp_path / "_products")
    with pytest.raises(PySparkException, match="_products does not fit"):
        read_feather_shards(spark, address, "products", PRODUCTS).collect()
    (tmp_path / "unwritten").touch()
    with pytest.raises(
        (PySparkException, SchemaMismatchError), match="unwritten does not fit"
    ):
        read_feather_shards(spark, address, "unwritten", PRODUCTS)


@pytest.mark.parametrize(
    "declared, exact, expected, inexact",
    [
        (MONEY, [0.1], Decimal("0.1"), [0.00001]),
        (MONEY, [7], 7, [10**14]),
        (DATE, [at("03-01")], parse_date("03-01"), [at("03-01 00:00:01")]),
        (
            TIME,
            ["2020-03-08 02:30"],
            at("03-08 02:30"),
            pa.array([1], pa.timestamp("ns")),
        ),
        (
            TIME,
            [parse_date("03-01")],
            at("03-01"),
            pa.array([0], pa.timestamp("us", "UTC")),
        ),
        (FLAG, [1], True, [2]),
    ],
)
def test_shard_conversion_allows_only_lossless_casts(
    spark, tmp_path, declared, exact, expected, inexact
):
    def read_column(name):
        shards = FeatherShards(spark, str(tmp_path), "shard", {"ours": name})
        return to_tuples(shards.converted(columns(ours=declared)))

    feather.write_feather(
        pa.table({"Exact": exact, "Inexact": inexact}), tmp_path / "shard"
    )
    assert read_column("Exact") == [(expected,)]
    with pytest.raises(PySparkException, match="does not fit: Inexact"):
        read_column("Inexact")


def test_casts_float_ids_in_feather_v1_files(spark, tmp_path):
    shard = pa.table({"product_id": [1.0, None], "product_name": ["Alpha", ""]})
    feather.write_feather(shard, tmp_path / "products[1].ft", version=1)
    df = read_feather_shards(spark, str(tmp_path), "products[1]", PRODUCTS)
    assert to_tuples(df) == [(1, "Alpha"), (None, "")]


@pytest.mark.parametrize(
    "shard",
    [{"product_id": [1]}, {"product_id": [1.5], "product_name": ["Alpha"]}, None],
    ids=["missing column", "lossy type", "not Feather"],
)
def test_error_names_invalid_shard(spark, tmp_path, shard):
    path = tmp_path / "products_7.ft"
    if shard is None:
        path.write_text("corrupt content, made up for the test")
    else:
        feather.write_feather(pa.table(shard), path)
    with pytest.raises(PySparkException, match="products_7.ft does not fit"):
        read_feather_shards(spark, str(tmp_path), "products", PRODUCTS).collect()


def test_raises_on_missing_or_empty_shard_files(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no file"):
        read_feather_shards(spark, str(tmp_path), "products", PRODUCTS)
    (tmp_path / "products_0.ft").touch()
    with pytest.raises(PySparkException, match="products_0.ft does not fit"):
        read_feather_shards(spark, str(tmp_path), "products", PRODUCTS).collect()


def test_csv_round_trip_preserves_values(spark, messy, tmp_path):
    texts = ["", " ", '""', "\\N", "null", "back\\", "#hash", "a\rb", "雲" * 5000]
    rows = messy["bets"] + [
        (0, text, text, None, None, None, None, at("03-01")) for text in texts
    ]
    write_csv(create_df(spark, BETS, rows), str(tmp_path / "bets"), rows_per_file=200)
    assert bag(read_csv(spark, str(tmp_path / "bets"), BETS)) == Counter(rows)


# Deliberately malformed rows.
@pytest.mark.parametrize("row", ["seven,Alpha,x", "7,Alpha", "7,Alpha,x,surplus"])
def test_raises_on_malformed_csv_row(spark, tmp_path, row):
    (tmp_path / "products.csv").write_text(
        f"product_id,product_name,note\n1,Fine,x\n{row}\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="malformed CSV row"):
        read_csv(spark, str(tmp_path), PRODUCTS).select("product_name").collect()


def test_raises_on_missing_csv_column(spark, tmp_path):
    (tmp_path / "products.csv").write_text("product_id,name\n1,Alpha\n")
    with pytest.raises(SchemaMismatchError, match="lacks product_name"):
        read_csv(spark, str(tmp_path), PRODUCTS)
