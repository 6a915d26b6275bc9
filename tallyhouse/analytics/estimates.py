"""Single-pass approximate aggregations over bets. Only fixed-size sketches are shuffled."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
)

from tallyhouse.operators.catalog import Catalog

# 2**14 registers give a distinct count with a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# A frequent-items sketch with k counters has a count error of at most 3.5 / k of the total rows.
FREQUENT_ITEMS_ERROR = 3.5
# Pre-merge sketches into this many groups so that no single task has to merge them all.
NUM_MERGE_GROUPS = 256


def estimate_active_players(
    bets: DataFrame, catalog: Catalog, days: int = 7
) -> DataFrame:
    """Estimate each wallet product's distinct players per day and over the trailing ``days``."""
    # Hash the names because the HLL sketch ignores empty strings.
    player_sketch = hll_sketch_agg(xxhash64("player_name"), HLL_BITS)
    daily_sketches = (
        bets.dropna(subset=["player_name", "payout_time"])
        .join(catalog.wallet_of_game, "game_type")
        .groupBy(to_date("payout_time").alias("day"), "product_id")
        .agg(count("*").alias("bets"), player_sketch.alias("players"))
    )
    is_same_day = expr("day = activity_date")
    return (
        daily_sketches.withColumn(
            "activity_date", explode(sequence("day", date_add("day", days - 1)))
        )
        .groupBy("activity_date", "product_id")
        .agg(
            F.max(when(is_same_day, col("bets"))).alias("bet_count"),
            F.max(when(is_same_day, hll_sketch_estimate("players"))).alias(
                "players_day"
            ),
            hll_sketch_estimate(hll_union_agg("players")).alias("players_week"),
        )
        .filter("bet_count IS NOT NULL")
    )


def estimate_bet_quantiles(bets: DataFrame) -> DataFrame:
    """Estimate the p50 and p99 stake and the p01 and p99 net amount per game type."""
    return (
        bets.dropna(subset=["game_type", "stake", "net_amount"])
        .groupBy("game_type")
        .agg(
            count("*").alias("bet_count"),
            percentile_approx("stake", [0.5, 0.99], QUANTILE_ACCURACY).alias("stake"),
            percentile_approx("net_amount", [0.01, 0.99], QUANTILE_ACCURACY).alias(
                "net"
            ),
        )
        .selectExpr(
            "game_type",
            "bet_count",
            "stake[0] AS stake_p50",
            "stake[1] AS stake_p99",
            "net[0] AS net_p01",
            "net[1] AS net_p99",
        )
    )


def find_heavy_hitters(bets: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every player with at least ``min_share`` of all bets, and none with under half of that.

    The estimation error is below ``0.25 * min_share``, and the threshold is ``0.75 * min_share``.
    """
    threshold = 0.75 * min_share
    num_counters = math.ceil(FREQUENT_ITEMS_ERROR / (0.25 * min_share))
    max_candidates = math.ceil(1 / (0.5 * min_share))
    partial_sketches = (
        bets.filter("player_name IS NOT NULL")
        .select(
            "player_name",
            (spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(player_name, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("bets"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("bets").alias("total_bets"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    candidates = merged_sketch.select(
        top_k.alias("player_name", "estimated_bets"), "total_bets"
    )
    return candidates.filter(col("estimated_bets") >= threshold * col("total_bets"))
