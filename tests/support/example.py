"""Synthetic test dataset with four members, small enough to reconcile by hand.

Only ``ann`` appears in the wallet snapshot. ``bob`` registers during the rebuild period and ``cy``
on the day after it. ``dee`` is a long-standing member who is missing from the snapshot.
"""

from datetime import date

from tests.support.tables import at, parse_date

ANN, BOB, CY, DEE = 1, 2, 3, 4
ALPHA, SPORT, ESPORT = 1, 5, 6
CAPTURE_TIME = at("02-22 12:00")
ON_TIME_LOADED_AT = at("03-08 01:00")

EXAMPLE_TABLES = {
    "members": [
        (ANN, "ann", date(2019, 12, 1)),
        (BOB, "bob", parse_date("02-24")),
        (CY, "cy", parse_date("03-07")),
        (DEE, "dee", date(2019, 12, 1)),
    ],
    "products": [(ALPHA, "Alpha"), (SPORT, "Sport"), (ESPORT, "ESport")],
    "product_rules": [
        (SPORT, False, False, None, None, True, False),
        (ESPORT, False, False, None, SPORT, False, False),
    ],
    "wallet_snapshot": [
        (11, ANN, ALPHA, CAPTURE_TIME, CAPTURE_TIME, 90),
        (15, ANN, SPORT, CAPTURE_TIME, CAPTURE_TIME, 50),
        (16, ANN, ESPORT, CAPTURE_TIME, CAPTURE_TIME, 50),
    ],
    "balance_corrections": [(1, ANN, ALPHA, None, 10, "misread")],
    "bets": [
        # Settled before the capture time.
        (
            1,
            "ann",
            "Alpha",
            at("02-22 10:00"),
            at("02-22 11:00"),
            10,
            10,
            ON_TIME_LOADED_AT,
        ),
        # Open at the capture time; loses half its stake.
        (
            2,
            "ann",
            "Alpha",
            at("02-22 11:00"),
            at("02-22 13:00"),
            20,
            -10,
            ON_TIME_LOADED_AT,
        ),
        # Placed exactly at the capture time.
        (3, "ann", "Alpha", CAPTURE_TIME, at("02-22 13:00"), 10, 5, ON_TIME_LOADED_AT),
        # Placed from the shared wallet.
        (
            4,
            "ann",
            "ESport",
            at("02-23 09:00"),
            at("02-23 10:00"),
            30,
            -30,
            ON_TIME_LOADED_AT,
        ),
        # Paid out exactly at the cutoff, so it belongs to the daily step.
        (
            5,
            "ann",
            "Alpha",
            at("03-06 23:00"),
            at("03-07 00:00"),
            200,
            -200,
            ON_TIME_LOADED_AT,
        ),
        # Has no matching tracked wallet.
        (
            6,
            "dee",
            "Alpha",
            at("03-07 08:00"),
            at("03-07 09:00"),
            7,
            7,
            ON_TIME_LOADED_AT,
        ),
    ],
    # A void bet that is open at the capture time only after its time offset is applied.
    "sport_feed": [(7, "ANN", at("02-22 03:00"), at("02-22 06:00"), 25, 0, True)],
    "daily_summary": [
        (parse_date("02-22"), ANN, "Alpha", -5, -5, ON_TIME_LOADED_AT),
        (parse_date("02-23"), ANN, "ESport", 30, 30, ON_TIME_LOADED_AT),
        (parse_date("03-07"), ANN, "Alpha", 200, 0, ON_TIME_LOADED_AT),
        (parse_date("03-07"), DEE, "Alpha", -7, -7, ON_TIME_LOADED_AT),
        (parse_date("03-09"), ANN, "Alpha", -4, -4, at("03-10 02:00")),
        # Late-arriving row that misses the next morning's daily run.
        (parse_date("03-09"), ANN, "Sport", 3, 3, at("03-11 02:00")),
        (parse_date("03-11"), BOB, "Alpha", 50, 50, at("03-12 02:00")),
    ],
    "account_log": [
        (1, ANN, at("02-22 09:00"), "main to alpha", -100, 600, 500, ON_TIME_LOADED_AT),
        (2, ANN, at("02-24 09:00"), "main to alpha", -40, 500, 460, ON_TIME_LOADED_AT),
        (3, BOB, at("02-25 09:00"), "main to alpha", -60, 100, 40, ON_TIME_LOADED_AT),
        (4, BOB, at("02-26 09:00"), "alpha to main", 15, 40, 55, ON_TIME_LOADED_AT),
        (5, ANN, at("03-06 23:00"), "sport to main", 10, 460, 470, ON_TIME_LOADED_AT),
        # Balance gap: opens 20 below the previous entry's closing balance.
        (
            6,
            ANN,
            at("03-07 01:00"),
            "Payment-Withdrawal",
            -300,
            450,
            150,
            ON_TIME_LOADED_AT,
        ),
        (7, CY, at("03-07 10:00"), "ThirdPayment", 80, 0, 80, ON_TIME_LOADED_AT),
        (8, CY, at("03-07 11:00"), "main to sport", -30, 80, 50, ON_TIME_LOADED_AT),
        (
            9,
            CY,
            at("03-07 12:00"),
            "Payment-BatchAdjuest",
            5,
            50,
            55,
            ON_TIME_LOADED_AT,
        ),
    ],
    "carried_balances": [
        (ANN, ALPHA, CAPTURE_TIME, -30, at("03-08 23:59:59")),
        (ANN, SPORT, CAPTURE_TIME, 10, at("03-08 23:59:59")),
        (BOB, ALPHA, at("02-15 00:00"), 45, at("03-08 23:59:59")),
    ],
}
