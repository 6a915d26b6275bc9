"""Audits of the central wallet's ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.labels import (
    ADJUSTMENT_LABEL,
    CASH_LABELS,
    classify_cash_kind,
    transfer_wallet_key,
)
from tallyhouse.functions.money import cast_to_total, total
from tallyhouse.functions.text import lower_case
from tallyhouse.operators.activity import with_member_name
from tallyhouse.operators.catalog import Catalog
from tallyhouse.operators.joins import semi_join_filter
from tallyhouse.operators.ordered import accumulate, previous_non_null
from tallyhouse.session import materialize

ENTRY_ORDER = ["added_at", "entry_id"]
CHAIN_COLUMNS = ["entry_id", "member_id", "added_at", "old_balance", "new_balance"]
VALID_STATUS = "ok"


def with_previous_entry(entries: DataFrame) -> DataFrame:
    """Deduplicate timestamped entries and add the member's ``previous`` entry, or null if none."""
    previous = previous_non_null(struct(*ENTRY_ORDER, "new_balance"))
    dated_entries = entries.filter("added_at IS NOT NULL")
    linked_entries = accumulate(
        dated_entries, ["member_id"], ENTRY_ORDER, previous=previous
    )
    # Duplicates are adjacent after sorting, so removing them needs no extra shuffle.
    return linked_entries.filter("NOT previous.entry_id <=> entry_id")


def find_broken_links(linked_entries: DataFrame) -> DataFrame:
    """Return entries whose old balance is not the ``previous`` new balance. Nulls never match."""
    balance_matches = expr("(old_balance = previous.new_balance) IS TRUE")
    return linked_entries.filter(isnotnull("previous") & ~balance_matches).select(
        "entry_id",
        "member_id",
        "added_at",
        col("previous.entry_id").alias("previous_entry_id"),
        col("previous.new_balance").alias("expected_balance"),
        "old_balance",
        cast_to_total(expr("old_balance - previous.new_balance")).alias(
            "missing_amount"
        ),
    )


def ledger_gaps(ledger: DataFrame) -> DataFrame:
    """Return the discontinuities in each member's balance, which indicate missing entries."""
    return find_broken_links(with_previous_entry(ledger.select(*CHAIN_COLUMNS)))


def find_ledger_gaps_for_members(members: DataFrame, ledger: DataFrame) -> DataFrame:
    """Run ``ledger_gaps`` for the given ``members`` only, scanning the ledger once."""
    member_entries = ledger.select(*CHAIN_COLUMNS).transform(
        semi_join_filter(members.select("member_id"))
    )
    return ledger_gaps(materialize(member_entries))


def classify_entries(ledger: DataFrame) -> DataFrame:
    """Deduplicate entries, adding the first failed check as ``status`` and a ``copies`` count."""
    status = expr(f"""CASE
            WHEN added_at IS NULL THEN 'no_time'
            WHEN entry_type IS NULL OR trim(entry_type) = '' THEN 'no_label'
            WHEN amount IS NULL OR old_balance IS NULL OR new_balance IS NULL THEN 'no_money'
            WHEN old_balance + amount != new_balance THEN 'unbalanced'
            ELSE '{VALID_STATUS}'
        END""")
    entries = ledger.groupBy(*ledger.columns).agg(count("*").alias("copies"))
    return entries.select(*ledger.columns, status.alias("status"), "copies")


def get_manual_adjustments(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Return staff adjustments, each with the cash kind that the gap report counts it as."""
    cash_kind = coalesce(
        classify_cash_kind(lit(ADJUSTMENT_LABEL.lower()), col("amount")), lit("none")
    )
    adjustments = ledger.filter(col("entry_type") == ADJUSTMENT_LABEL)
    return with_member_name(adjustments, members).select(
        "entry_id",
        "member_id",
        "member_name",
        "added_at",
        "amount",
        "old_balance",
        "new_balance",
        cash_kind.alias("counted_as"),
    )


def summarize_labels(ledger: DataFrame, catalog: Catalog) -> DataFrame:
    """Summarize each label's volume and how the jobs treat it, to surface ignored amounts."""
    metrics = {
        "row_count": count("*"),
        "member_count": count_distinct("member_id"),
        "amount_total": total("amount"),
        "first_seen": F.min("added_at"),
        "last_seen": F.max("added_at"),
    }
    treatment = (
        when(isnotnull("product_id"), "transfer")
        .when(isnotnull("wallet_key"), "unknown_wallet")
        .when(lower_case("entry_type").isin(*CASH_LABELS), "cash")
        .otherwise("ignored")
    )
    return (
        ledger.filter("entry_type IS NOT NULL")
        .groupBy("entry_type")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("wallet_key", transfer_wallet_key(col("entry_type")))
        .join(catalog.product_of_key, "wallet_key", "left")
        .select("entry_type", treatment.alias("treatment"), *metrics)
    )
