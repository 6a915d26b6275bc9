"""Classification of ledger entries by label and amount sign."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import left, right, when

# Transfer labels are "main to <wallet key>" and "<wallet key> to main".
TRANSFER_IN_PREFIX = "main to "
TRANSFER_OUT_SUFFIX = " to main"

# The platform's cash labels, lowercased. The "batchadjuest" typo is in the source data.
DEPOSIT_LABELS = ("thirdpayment", "payment-adjustment", "payment to deposit")
WITHDRAWAL_LABELS = ("payment-withdrawal", "payment-adjustment")
BONUS_LABELS = ("affiliatewallettrans", "payment-batchadjuest")
CASH_LABELS = DEPOSIT_LABELS + WITHDRAWAL_LABELS + BONUS_LABELS

# The label for manual adjustments by staff, exactly as the back office writes it.
ADJUSTMENT_LABEL = "Payment-Adjustment"

CASH_KINDS = ("deposit", "withdrawal", "bonus")


def transfer_direction(label: Column) -> Column:
    """Return ``in`` for transfers to a product wallet, ``out`` for transfers from it, else null."""
    return when(label.startswith(TRANSFER_IN_PREFIX), "in").when(
        label.endswith(TRANSFER_OUT_SUFFIX), "out"
    )


def transfer_wallet_key(label: Column) -> Column:
    """Extract the wallet key verbatim from a transfer label. Other labels return null."""
    length = F.length(label)
    return when(
        label.startswith(TRANSFER_IN_PREFIX),
        right(label, length - len(TRANSFER_IN_PREFIX)),
    ).when(
        label.endswith(TRANSFER_OUT_SUFFIX),
        left(label, length - len(TRANSFER_OUT_SUFFIX)),
    )


def classify_cash_kind(lower_label: Column, amount: Column) -> Column:
    """Return one of ``CASH_KINDS``, or null. Reversed deposits and withdrawals return null."""
    return (
        when(lower_label.isin(*DEPOSIT_LABELS) & (amount > 0), "deposit")
        .when(lower_label.isin(*WITHDRAWAL_LABELS) & (amount < 0), "withdrawal")
        .when(lower_label.isin(*BONUS_LABELS), "bonus")
    )
