"""Mergeable quantile sketches, stored as ``bucket, count`` rows.

Buckets grow geometrically, as in Masson et al., "DDSketch" (2019), so every quantile is accurate
to a fixed relative error and a sketch has a bounded number of rows. Merging sums the counts, so
the result is independent of partitioning and row order and is unaffected by task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, log, when

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values are clamped to this range, which keeps a sketch under 2,800 buckets.
SMALLEST, LARGEST = 1e-12, 1e12


def build_sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a quantile sketch of the non-negative ``value`` for each key. Nulls are ignored."""
    clamped = least(greatest(value, lit(SMALLEST)), lit(LARGEST))
    bucket = ceil(log(clamped) / math.log(BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(value.isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across sources or batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def bucket_value() -> Column:
    """Return the representative value of each bucket."""
    return F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") * 2 / (BUCKET_GROWTH_FACTOR + 1)


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with its ``count`` and a column for each named quantile (0 to 1)."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    quantile_cols = [
        F.min(when(col("share") >= quantile, bucket_value())).alias(name)
        for name, quantile in quantiles.items()
    ]
    cdf_df = sketches.withColumn("share", cdf)
    return cdf_df.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
