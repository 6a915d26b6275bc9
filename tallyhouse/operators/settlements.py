"""Deduplicate bets that were delivered or settled more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from tallyhouse.operators.grouping import last_per_key
from tallyhouse.operators.joins import broadcast_if_small

# Keep the latest settlement; the other columns break ties independently of arrival order.
SETTLEMENT_ORDER = [
    "payout_time",
    "loaded_at",
    "net_amount",
    "stake",
    "bet_time",
    "game_type",
    "player_name",
]
# A row above the stored maximum of any of these columns is a new bet or a later settlement.
CHANGE_DETECTION_COLUMNS = ["bet_id", SETTLEMENT_ORDER[0]]


def get_latest_settlements(bets: DataFrame) -> DataFrame:
    """Return the full row of the latest settlement for each ``bet_id``."""
    return last_per_key(bets, ["bet_id"], SETTLEMENT_ORDER)


def get_new_or_updated_settlements(
    incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the ``incoming`` bets that are new or supersede their version in ``existing``.

    IDs tend to increase over time, so filtering on the minimum incoming ID lets the scan skip most
    of ``existing``. For a small batch, only the existing rows with matching IDs are shuffled.
    """
    version = struct(*SETTLEMENT_ORDER)
    in_id_range = col("bet_id") >= incoming.agg(F.min("bet_id")).scalar()
    incoming_ids = broadcast_if_small(incoming.select("bet_id"))
    matched_bets = existing.filter(in_id_range).join(
        incoming_ids, "bet_id", "left_semi"
    )
    existing_versions = matched_bets.select("bet_id", version.alias("held"))
    joined = get_latest_settlements(incoming).join(existing_versions, "bet_id", "left")
    return joined.filter(isnull("held") | (version > col("held"))).drop("held")
