"""Deterministic stratified sampling of wallets to re-read from the providers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright, xxhash64

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.schemas import WALLET_KEY_COLUMNS
from tallyhouse.session import materialize

STRATUM_COLUMNS = ["product_id", "band"]
# Number of leading hash bits used as the bucket id.
BUCKET_BITS = 12


def draw_stratified_sample(
    balances: DataFrame, seed: int, one_in: int = 100
) -> DataFrame:
    """Sample exactly one in ``one_in`` wallets, rounded up, per product and balance sign.

    Each wallet key is hashed with the seed (``ticket``), and the lowest hashes are selected. Most
    wallets are empty, so the strata can be heavily skewed. A histogram of the hashes gives each
    bucket a quota, and only buckets with a positive quota are ranked, each in its own window.
    """
    band = expr("""CASE
            WHEN closing < 0 THEN 'negative'
            WHEN closing = 0 THEN 'zero'
            WHEN closing > 0 THEN 'positive'
            ELSE 'unknown'
        END""")
    key_hash = xxhash64(lit(seed).cast("long"), *WALLET_KEY_COLUMNS)
    wallets = balances.withColumns(
        {
            "band": band,
            "ticket": key_hash,
            "bucket": shiftright(key_hash, 64 - BUCKET_BITS),
        }
    )
    stratum_window = Window.partitionBy(*STRATUM_COLUMNS)
    stratum_size = F.sum("count").over(stratum_window)
    preceding_count = F.sum("count").over(stratum_window.orderBy("bucket")) - col(
        "count"
    )
    quotas = (
        wallets.groupBy(*STRATUM_COLUMNS, "bucket")
        .count()
        .withColumns({"stratum_size": stratum_size, "ahead": preceding_count})
        .withColumn(
            "quota", expr(f"(stratum_size + {one_in - 1}) DIV {one_in} - ahead")
        )
        .filter("quota > 0")
    )
    bucket_window = Window.partitionBy(*STRATUM_COLUMNS, "bucket").orderBy(
        "ticket", "member_id"
    )
    return (
        wallets.join(
            broadcast_if_small(materialize(quotas)), [*STRATUM_COLUMNS, "bucket"]
        )
        .withColumn("place", row_number().over(bucket_window))
        .filter("place <= quota")
        .select(*WALLET_KEY_COLUMNS, "band", "closing", "stratum_size")
    )
