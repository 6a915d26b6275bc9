"""Identify causes and propose corrections for wallets that are negative after a rebuild.

The search runs one pass per evidence level, strongest first. After each pass the corrections are
applied, balances are recomputed, and only wallets that are still negative continue, so weaker
evidence is never used where stronger evidence suffices. Each pass exhausts its evidence level and
corrections never produce new evidence, so nothing explainable remains after the last pass.

``documented``
    The inputs prove the amount: a refund missing from the closing balance, a bet double-counted at
    the capture time, a duplicate bet or transfer, or one that was skipped because of a misspelt
    name, game type or label.
``inferred``
    Money left the member's central wallet without a ledger entry, most likely a missing transfer.
``presumed``
    The deficit is written off because of a known source issue: the product pays unrecorded prizes,
    or the captured balance was zero or less, as happens when a provider fails to respond.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.audits.ledger import find_ledger_gaps_for_members
from tallyhouse.audits.negatives import WORST_FIRST_ORDER
from tallyhouse.functions.labels import transfer_wallet_key
from tallyhouse.functions.money import cast_to_total, coalesce_zero, total
from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.activity import (
    with_member_id,
    with_member_name,
    join_wallet_readings,
)
from tallyhouse.operators.balances import rebuilt_balance_columns
from tallyhouse.operators.catalog import Catalog
from tallyhouse.operators.deltas import is_open_at_capture, gross_payout
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.joins import broadcast_if_small, skew_join
from tallyhouse.operators.settlements import SETTLEMENT_ORDER
from tallyhouse.operators.wallets import apply_top_ups
from tallyhouse.plans.rebuild import Rebuild
from tallyhouse.schemas import ID, TIME, TOTAL, WALLET_KEY_COLUMNS, columns
from tallyhouse.session import materialize

EVIDENCE_LEVELS = ("documented", "inferred", "presumed")
ALLOCATION_SCHEMA = columns(product_id=ID, captured_at=TIME, add_amount=TOTAL)


def propose_corrections(rebuild: Rebuild) -> DataFrame:
    """Return one row per negative wallet and cause, with the amount to add to its starting balance.

    ``rebuilt_closing`` is the closing balance before any correction and ``corrected_closing``
    is the balance after all of them. A wallet that stays negative also gets a row with the cause
    ``unexplained`` and a null amount.
    """
    original_columns = {"reading": col("balance"), "rebuilt_closing": col("closing")}
    cases = (
        _recompute_balances(rebuild.terms())
        .filter("closing < 0")
        .withColumns(original_columns)
    )
    proposals = []
    for evidence, propose in zip(
        EVIDENCE_LEVELS,
        (
            _propose_documented_corrections,
            _propose_inferred_corrections,
            _propose_presumed_corrections,
        ),
    ):
        cases = materialize(cases)
        corrections = materialize(propose(rebuild, cases.filter("closing < 0")))
        proposals.append(corrections.withColumn("evidence", lit(evidence)))
        cases = _recompute_balances(apply_top_ups(cases, corrections))
    unexplained = cases.filter("closing < 0").selectExpr(
        *WALLET_KEY_COLUMNS, "'unexplained' AS cause", "'none' AS evidence"
    )
    return (
        union_by_name(*proposals, unexplained)
        .join(cases, WALLET_KEY_COLUMNS)
        .select(
            *WALLET_KEY_COLUMNS,
            "evidence",
            "cause",
            cast_to_total(col("add_amount")).alias("add_amount"),
            "rebuilt_closing",
            col("closing").alias("corrected_closing"),
        )
    )


def _recompute_balances(cases: DataFrame) -> DataFrame:
    """Recompute ``closing`` from the existing bet and transfer totals.

    Corrections change only the starting balance, so those totals remain valid.
    """
    return cases.withColumn("closing", rebuilt_balance_columns()["closing"])


def _propose_documented_corrections(rebuild: Rebuild, cases: DataFrame) -> DataFrame:
    """Propose all proven corrections for a wallet, of either sign, if their sum is positive."""
    calculation_errors = cases.selectExpr(
        *WALLET_KEY_COLUMNS,
        """stack(2, 'refund_not_carried', refund, 'capture_bet_counted_twice', -counted_twice)
            AS (cause, add_amount)""",
    )
    readings = cases.select(*WALLET_KEY_COLUMNS, "captured_at", "balance")
    wallets = broadcast_if_small(
        materialize(with_member_name(readings, rebuild.inputs["members"]))
    )
    errors = union_by_name(
        calculation_errors,
        _find_bet_errors(rebuild, wallets),
        _find_transfer_errors(rebuild, wallets),
    )
    # Window partitions stay small: each wallet has one row per cause.
    net_correction = F.sum("add_amount").over(Window.partitionBy(*WALLET_KEY_COLUMNS))
    return (
        errors.filter("add_amount != 0")
        .withColumn("net", net_correction)
        .filter("net > 0")
        .drop("net")
    )


def _find_bet_errors(rebuild: Rebuild, wallets: DataFrame) -> DataFrame:
    """Find duplicate or skipped bets, matching ``wallets`` by normalized name and game type."""
    catalog = rebuild.inputs.catalog
    bets = (
        _with_normalized_product_match(
            rebuild.period_bets(), "game_type", catalog.game_map, catalog
        )
        .join(catalog.wallet_of_game, "game_type", "left")
        .withColumn("game_known", isnotnull("product_id"))
        .withColumn("product_id", coalesce("product_id", "meant_product"))
        .withColumn("tidy_name", normalize_text("player_name"))
    )
    wallet_owners = wallets.select(
        normalize_text("member_name").alias("tidy_name"),
        "product_id",
        col("member_id").alias("owner_id"),
        "captured_at",
    )
    effect = when(expr("bet_time > captured_at"), col("net_amount"))
    matched_bets = skew_join(bets, wallet_owners, ["tidy_name", "product_id"])
    wallet_bets = (
        with_member_id(matched_bets, rebuild.inputs["members"], "left")
        .filter("member_id IS NULL OR member_id = owner_id")
        .withColumns(
            {
                "counted": expr("game_known AND member_id IS NOT NULL"),
                "member_id": col("owner_id"),
                "effect": effect.when(is_open_at_capture(), gross_payout()),
            }
        )
    )
    return _compute_miscount_adjustments(
        wallet_bets, "bet_id", struct(*SETTLEMENT_ORDER), "repeated_bet", "misspelt_bet"
    )


def _find_transfer_errors(rebuild: Rebuild, wallets: DataFrame) -> DataFrame:
    """Find duplicate or skipped transfers, matching ``wallets`` by normalized label.

    A transfer that names a product sharing another's wallet is attributed to the shared wallet.
    """
    catalog = rebuild.inputs.catalog
    ledger = rebuild.ledger()
    normalized_ledger = ledger.withColumn(
        "label", normalize_text("entry_type")
    ).withColumn("wallet_key", transfer_wallet_key(col("label")))
    transfers = (
        _with_normalized_product_match(
            normalized_ledger, "wallet_key", catalog.live_products, catalog
        )
        .withColumn("wallet_key", transfer_wallet_key(col("entry_type")))
        .join(catalog.product_of_key, "wallet_key", "left")
        .withColumns(
            {
                "counted": expr("(product_id = wallet_product_id) IS TRUE"),
                "product_id": coalesce("wallet_product_id", "meant_product"),
                "effect": -col("amount"),
            }
        )
    )
    wallet_transfers = join_wallet_readings(transfers, wallets).filter(
        "added_at >= captured_at"
    )
    causes = "repeated_transfer", "mislabelled_transfer"
    return _compute_miscount_adjustments(
        wallet_transfers, "entry_id", col("loaded_at"), *causes
    )


def _with_normalized_product_match(
    df: DataFrame, key_column: str, reference: DataFrame, catalog: Catalog
) -> DataFrame:
    """Inner join to ``reference`` on ``key_column``, ignoring case and surrounding whitespace.

    The product id of the matched wallet is added as ``meant_product``.
    """
    grouped = reference.groupBy(normalize_text(key_column).alias("spelling"))
    product_lookup = grouped.agg(F.min("wallet_product_id").alias("meant_product"))
    return df.withColumn("spelling", normalize_text(key_column)).join(
        catalog.as_lookup(product_lookup), "spelling"
    )


def _compute_miscount_adjustments(
    df: DataFrame,
    id_column: str,
    version: Column,
    counted_cause: str,
    skipped_cause: str,
) -> DataFrame:
    """Compute the adjustments that make each event count exactly once, in its latest ``version``."""
    expected_effect = coalesce_zero(max_by("effect", version))
    events = df.groupBy(*WALLET_KEY_COLUMNS, id_column).agg(
        when(bool_or("counted"), counted_cause).otherwise(skipped_cause).alias("cause"),
        (expected_effect - total("effect", col("counted"))).alias("error"),
    )
    miscounted = events.filter("error != 0")
    return miscounted.groupBy(*WALLET_KEY_COLUMNS, "cause").agg(
        total("error").alias("add_amount")
    )


def _propose_inferred_corrections(rebuild: Rebuild, cases: DataFrame) -> DataFrame:
    """Allocate the amount missing from a member's ledger to their wallets, most negative first.

    Each allocation is capped by the wallet's deficit and by the amount lost since its capture time.
    """
    gaps = find_ledger_gaps_for_members(
        cases, rebuild.inputs.ledger(end=rebuild.cutoff)
    )
    claims = (
        skew_join(gaps, cases.select(*WORST_FIRST_ORDER, "captured_at"), ["member_id"])
        .filter("added_at >= captured_at")
        .groupBy(*WORST_FIRST_ORDER, "captured_at")
        .agg((-total("missing_amount")).alias("lost"))
        .filter("lost > 0")
    )
    # The collected arrays stay small: a member has one wallet per product.
    claim = struct("closing", "product_id", "captured_at", "lost")
    member_claims = claims.groupBy("member_id").agg(
        sort_array(collect_list(claim)).alias("claims")
    )
    allocations = member_claims.select(
        "member_id", inline(_allocate_claims(col("claims")))
    )
    return allocations.filter("add_amount > 0").selectExpr(
        *WALLET_KEY_COLUMNS, "'lost_transfer' AS cause", "add_amount"
    )


def _allocate_claims(claims: Column) -> Column:
    """Allocate amounts to one member's claims in order, without crediting any amount twice.

    All wallets captured at or after a given time share the amount lost since then, so their
    combined allocation is capped at the largest of their claims.
    """

    def allocate_claim(allocations: Column, claim: Column) -> Column:
        def remaining_since(earlier_claim: Column) -> Column:
            def is_at_or_after(other: Column) -> Column:
                return other["captured_at"] >= earlier_claim["captured_at"]

            cap = array_max(F.filter(claims, is_at_or_after)["lost"])
            allocated_amounts = F.filter(allocations, is_at_or_after)["add_amount"]
            return aggregate(
                allocated_amounts, cap, lambda acc, x: cast_to_total(acc - x)
            )

        earlier_claims = F.filter(
            claims, lambda other: other["captured_at"] <= claim["captured_at"]
        )
        available = array_min(transform(earlier_claims, remaining_since))
        amount = least(-claim["closing"], claim["lost"], available)
        allocation = struct(claim["product_id"], claim["captured_at"], amount)
        return array_append(allocations, allocation.cast(ALLOCATION_SCHEMA))

    return aggregate(claims, array().cast(ArrayType(ALLOCATION_SCHEMA)), allocate_claim)


def _propose_presumed_corrections(rebuild: Rebuild, cases: DataFrame) -> DataFrame:
    """Write off the remaining deficit if the product is exempt or the reading is unreliable."""
    cause = """CASE
        WHEN audit_exempt THEN 'unrecorded_prize'
        WHEN reading <= 0 AND NOT seeded THEN 'false_reading'
    END AS cause"""
    return (
        cases.join(rebuild.inputs.catalog.exempt_products, "product_id", "left")
        .selectExpr(*WALLET_KEY_COLUMNS, cause, "-closing AS add_amount")
        .filter("cause IS NOT NULL")
    )
