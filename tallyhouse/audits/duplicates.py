"""Detect bets that may have been paid more than once and build a statement for the provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, posexplode, xxhash64

from tallyhouse.functions.clock import shift_hours
from tallyhouse.functions.money import total
from tallyhouse.operators.activity import with_member_id
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import semi_join_filter, skew_join
from tallyhouse.session import materialize

PAYOUT_KEY = ["player_name", "game_type", "payout_time"]
WAGER_KEY = ["player_name", "game_type", "stake", "net_amount"]


def find_duplicate_payouts(bets: DataFrame, members: DataFrame) -> DataFrame:
    """Return the timestamps at which a member received multiple payouts for one game type.

    Counting distinct ids needs an extra shuffle, so it is done only for the few duplicated keys.
    """
    paid_bets = bets.dropna(subset=PAYOUT_KEY)
    aggregates = count("*").alias("bet_count"), total("net_amount").alias("net_total")
    duplicates = materialize(
        paid_bets.groupBy(*PAYOUT_KEY).agg(*aggregates).filter("bet_count > 1")
    )
    candidates = paid_bets.transform(semi_join_filter(duplicates.select(*PAYOUT_KEY)))
    id_counts = candidates.groupBy(*PAYOUT_KEY).agg(
        count_distinct("bet_id").alias("distinct_ids")
    )
    return with_member_id(duplicates.join(id_counts, PAYOUT_KEY), members).select(
        "member_id",
        "game_type",
        "payout_time",
        "bet_count",
        "distinct_ids",
        "net_total",
    )


def find_duplicate_bet_clusters(bets: DataFrame) -> DataFrame:
    """Cluster bet ids linked, directly or transitively, by the same wager and bet or payout time.

    Nearly all bets are unique, and a first pass over 8-byte hashes filters those out cheaply.
    The rest are compared exactly, and each id is linked only to the smallest id of its group, so
    the number of edges stays linear in the number of duplicates.
    """
    match_keys = [*WAGER_KEY, "time_kind", "time"]
    exploded_times = posexplode(array("bet_time", "payout_time")).alias(
        "time_kind", "time"
    )
    bet_events = (
        bets.dropna(subset=WAGER_KEY)
        .select("bet_id", *WAGER_KEY, exploded_times)
        .filter("time IS NOT NULL")
        .withColumn("fingerprint", xxhash64(*match_keys))
    )
    duplicate_hashes = materialize(
        _find_keys_with_multiple_ids(bet_events, ["fingerprint"]).select("fingerprint")
    )
    candidates = materialize(bet_events.transform(semi_join_filter(duplicate_hashes)))
    edges = skew_join(
        candidates, _find_keys_with_multiple_ids(candidates, match_keys), match_keys
    )
    clusters = connected_components(
        edges.selectExpr("bet_id AS node", "first_id AS neighbour")
    )
    return clusters.toDF("bet_id", "cluster_id", "cluster_size")


def build_provider_statement(
    bets: DataFrame, members: DataFrame, offset_hours: int
) -> DataFrame:
    """Return members' bets in the provider's time zone, with net totals per player and game type.

    The totals are aggregated and joined back; a window would sort all rows of a high-volume player
    in a single task.
    """
    keys = ["player_name", "game_type"]
    bets = bets.dropna(subset=keys)
    totals = bets.groupBy(*keys).agg(total("net_amount").alias("net_total"))
    return skew_join(bets, with_member_id(totals, members), keys).select(
        "bet_id",
        "member_id",
        *keys,
        shift_hours("bet_time", -offset_hours).alias("bet_time_utc"),
        shift_hours("payout_time", -offset_hours).alias("payout_time_utc"),
        "stake",
        "net_amount",
        "net_total",
    )


def _find_keys_with_multiple_ids(bets: DataFrame, keys: list[str]) -> DataFrame:
    id_bounds = F.min("bet_id").alias("first_id"), F.max("bet_id").alias("last_id")
    return bets.groupBy(*keys).agg(*id_bounds).filter("first_id < last_id")
