"""Schemas of the input tables and of the tables that the jobs write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
RANK = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 4)
TOTAL = DecimalType(28, 4)

# Composite key of a wallet, which holds one member's funds for one product.
WALLET_KEY_COLUMNS = ["member_id", "product_id"]


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extended(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + columns(**types).fields)


MEMBERS = columns(member_id=ID, member_name=TEXT, reg_date=DATE)
PRODUCTS = columns(product_id=ID, product_name=TEXT)
PRODUCT_RULES = columns(
    product_id=ID,
    is_retired=FLAG,
    keep_case=FLAG,
    legacy_key=TEXT,
    shares_with=ID,
    takes_refunds=FLAG,
    audit_exempt=FLAG,
)
GAME_ALIASES = columns(wallet_key=TEXT, game_types=ArrayType(TEXT))
WALLET_SNAPSHOT = columns(
    wallet_id=ID,
    member_id=ID,
    product_id=ID,
    captured_at=TIME,
    updated_at=TIME,
    balance=MONEY,
)
BALANCE_CORRECTIONS = columns(
    correction_id=ID,
    member_id=ID,
    product_id=ID,
    set_to=MONEY,
    add_amount=MONEY,
    reason=TEXT,
)
ACCOUNT_LOG = columns(
    entry_id=ID,
    member_id=ID,
    added_at=TIME,
    entry_type=TEXT,
    amount=MONEY,
    old_balance=MONEY,
    new_balance=MONEY,
    loaded_at=TIME,
)
BETS = columns(
    bet_id=ID,
    player_name=TEXT,
    game_type=TEXT,
    bet_time=TIME,
    payout_time=TIME,
    stake=MONEY,
    net_amount=MONEY,
    loaded_at=TIME,
)
SPORT_FEED = columns(
    bet_id=ID,
    player_name=TEXT,
    bet_time=TIME,
    payout_time=TIME,
    stake=MONEY,
    net_amount=MONEY,
    is_settled=FLAG,
)
DAILY_SUMMARY = columns(
    summary_date=DATE,
    member_id=ID,
    game_type=TEXT,
    house_revenue=MONEY,
    house_revenue_by_bet=MONEY,
    loaded_at=TIME,
)
CARRIED_BALANCES = columns(
    member_id=ID, product_id=ID, captured_at=TIME, closing=MONEY, as_of=TIME
)

INPUT_SCHEMAS = {
    "members": MEMBERS,
    "products": PRODUCTS,
    "product_rules": PRODUCT_RULES,
    "game_aliases": GAME_ALIASES,
    "wallet_snapshot": WALLET_SNAPSHOT,
    "balance_corrections": BALANCE_CORRECTIONS,
    "account_log": ACCOUNT_LOG,
    "bets": BETS,
    "sport_feed": SPORT_FEED,
    "daily_summary": DAILY_SUMMARY,
    "carried_balances": CARRIED_BALANCES,
}

READINGS = columns(
    wallet_id=ID,
    member_id=ID,
    product_id=ID,
    captured_at=TIME,
    updated_at=TIME,
    balance=TOTAL,
)
SNAPSHOT = columns(
    snapshot_date=DATE,
    member_id=ID,
    product_id=ID,
    wallet_key=TEXT,
    captured_at=TIME,
    opening=TOTAL,
    change_total=TOTAL,
    closing=TOTAL,
    as_of=TIME,
)
GAP_REPORT = columns(
    report_date=DATE,
    member_id=ID,
    member_name=TEXT,
    deposit=TOTAL,
    withdrawal=TOTAL,
    bonus=TOTAL,
    wallet_total=TOTAL,
    house_win=TOTAL,
    central_opening=TOTAL,
    net_deposit=TOTAL,
    gap=TOTAL,
)
CENTRAL_OPENINGS = columns(balance_date=DATE, member_id=ID, central_opening=MONEY)
FUNDS_STATEMENT = columns(
    statement_date=DATE,
    member_id=ID,
    opening_funds=TOTAL,
    closing_funds=TOTAL,
    net_deposit=TOTAL,
    bonus=TOTAL,
    house_win=TOTAL,
    unexplained=TOTAL,
)
BALANCE_PERIODS = columns(
    member_id=ID, product_id=ID, valid_from=DATE, valid_to=DATE, closing=TOTAL
)
ADJUSTMENTS = columns(
    snapshot_date=DATE,
    member_id=ID,
    product_id=ID,
    status=TEXT,
    captured_at=TIME,
    balance=TOTAL,
    daily_closing=TOTAL,
    adjustment=TOTAL,
    closing=TOTAL,
)
FIRST_CLOSINGS = columns(snapshot_date=DATE, member_id=ID, first_closing=TOTAL)
REPLAY = columns(
    activity_date=DATE,
    member_id=ID,
    product_id=ID,
    step_no=COUNT,
    kind=TEXT,
    event_id=ID,
    event_time=TIME,
    effect=TOTAL,
    running_change=TOTAL,
    implied_balance=TOTAL,
    day_difference=TOTAL,
)
WATCHLISTS = columns(
    snapshot_date=DATE,
    list_name=TEXT,
    member_id=ID,
    product_id=ID,
    worst_rank=COUNT,
    wallet_key=TEXT,
    opening=TOTAL,
    change_total=TOTAL,
    closing=TOTAL,
    qualifying_count=COUNT,
)
BET_EXTRACT = columns(
    bet_id=ID,
    member_id=ID,
    player_name=TEXT,
    game_type=TEXT,
    bet_time_utc=TIME,
    payout_time_utc=TIME,
    stake=MONEY,
    net_amount=MONEY,
    net_total=TOTAL,
)
MONTHLY_LOG = extended(ACCOUNT_LOG, log_month=TEXT)
