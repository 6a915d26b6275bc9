"""Small, randomly generated test tables with far more data quality issues than real data.

Values are sampled from short lists so that ties, duplicates and boundary values are common.
The data is skewed: one member accounts for a third of all activity.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.tables import at, parse_date

PRODUCTS = [
    (1, "Alpha"),
    (2, "ALPHA"),
    (3, "Émber"),
    (4, "Gone"),
    (5, "Sport"),
    (6, "ESport"),
    (7, "QX"),
    (8, "Renamed"),
    (9, "Mute"),
    (10, "Chained"),
    (11, ' Odd, "one" '),
]
PRODUCT_RULES = [
    (3, False, False, None, None, True, True),
    (4, True, False, None, None, False, False),
    (5, False, False, None, None, True, False),
    (6, False, False, None, 5, False, False),
    (7, False, True, None, None, False, False),
    (8, False, True, "old to main", None, False, False),
    (10, False, False, None, 6, False, False),
    (98, False, False, None, 1, False, False),
]
GAME_ALIASES = [
    ("alpha", ["Reels", "Reels", None, "QX"]),
    ("gone", ["Relic"]),
    ("mute", []),
    ("old to main", ["Reels", "Dice"]),
    ("nobody", ["Bingo"]),
]
GAME_TYPES = ["Reels"] * 5 + ["Sport", "ESport", "Émber"] * 2
GAME_TYPES += [
    "QX",
    "Dice",
    "Chained",
    "Relic",
    "reels",
    "",
    ' Odd, "one" ',
    "two\r\nlines\n",
]
PRODUCT_IDS = [1] * 4 + [5, 3] * 2 + [2, 4, 6, 7, 8, 10, 11, 98, 99]
WALLET_KEYS = ["alpha"] * 4 + ["sport", "émber"] * 2
WALLET_KEYS += ["esport", "QX", "qx", "gone", "old to main", "chained", "alpha ", ""]
OTHER_LABELS = [
    "ThirdPayment",
    "THIRDPAYMENT",
    "Payment to Deposit",
    "Payment-Withdrawal",
    "payment-withdrawal",
    "Payment-Adjustment",
    "Payment-BatchAdjuest",
    "AffiliateWalletTrans",
    "ThirdPayment ",
    "Main to alpha",
    "main to main",
    "",
    "  ",
    "\t",
]
BOUNDARY_TIMESTAMPS = [
    datetime(2019, 12, 31, 23, 30),
    *map(
        at,
        ["02-01", "02-15", "02-18", "02-20", "02-23", "02-26 12:00", "03-02", "03-06"],
    ),
    *map(
        at,
        [
            "03-07",
            "03-08 02:30",
            "03-09",
            "03-09 12:00",
            "03-10",
            "03-12 12:00",
            "03-16",
        ],
    ),
]
OFFSETS = [timedelta(0)] * 4 + [
    sign * step
    for sign in (1, -1)
    for step in (timedelta(microseconds=1), timedelta(minutes=30), timedelta(hours=8))
]
OFFSETS += [timedelta(minutes=minutes) for minutes in (-50, 10, 61)]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0", "5", "5", "20", "-5", "-20", "0.0001", "-77.7777")
]
BALANCES = [Decimal(text) for text in ("0", "5", "10", "25")]
DAYS = [
    "02-14",
    "02-15",
    "02-20",
    "02-26",
    "03-06",
    "03-07",
    "03-08",
    "03-09",
    "03-09",
    "03-10",
]
DAYS += ["03-11", "03-12", "03-14", "03-15", "03-16"]
MEMBER_IDS = range(1, 25)


def generate_messy_tables(seed):
    """Generate all input tables as lists of tuples, deterministically for a given seed."""
    return _MessyDataGenerator(seed).tables()


class _MessyDataGenerator(random.Random):
    def tables(self):
        # The last two IDs have no member record, and only the first half has wallet snapshots.
        members = [(i, self.name_of(i), self.registration(i)) for i in MEMBER_IDS[:-2]]
        carried_keys = {(self.member(16), self.choice(PRODUCT_IDS)) for _ in range(120)}
        return {
            "members": members,
            "products": PRODUCTS,
            "product_rules": PRODUCT_RULES,
            "game_aliases": GAME_ALIASES,
            "wallet_snapshot": self.with_copies([self.reading() for _ in range(300)]),
            "balance_corrections": [
                self.correction(i) for i in self.sample(range(99), 60)
            ],
            "account_log": self.with_copies([self.entry(i) for i in range(1500)]),
            "bets": self.with_copies(
                bets := [self.bet() for _ in range(2000)], reload=True
            ),
            "sport_feed": self.with_copies([self.feed_row(bet) for bet in bets[:900]]),
            "daily_summary": self.with_copies([self.summary_row() for _ in range(700)]),
            "carried_balances": [
                (*wallet_key, self.time(), self.amount(), at("03-08 23:59:59"))
                for wallet_key in sorted(carried_keys)
            ],
        }

    def maybe(self, value, null_rate=0.05):
        return None if self.random() < null_rate else value

    def with_copies(self, rows, reload=False):
        duplicates = self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        if reload:
            duplicates += [
                (*row[:-1], self.load_time()) for row in self.choices(rows, k=50)
            ]
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def member(self, num_members=len(MEMBER_IDS)):
        return 1 if self.random() < 1 / 3 else self.choice(MEMBER_IDS[:num_members])

    @staticmethod
    def name_of(member_id):
        return {2: "zoë", 3: 'a,"b"', 4: "Upper", 5: ""}.get(member_id, f"m{member_id}")

    def registration(self, member_id):
        return self.maybe(
            parse_date(self.choice(DAYS)) if member_id > 8 else date(2019, 5, 1)
        )

    def player(self):
        name = self.name_of(self.member())
        return self.maybe(self.choice([name] * 12 + [name.upper(), f" {name}"]))

    def time(self):
        return self.maybe(self.choice(BOUNDARY_TIMESTAMPS) + self.choice(OFFSETS))

    def load_time(self):
        return at(
            self.choice(
                ["03-01", "03-07", "03-10", "03-10 06:00", "03-11 06:00", "03-20"]
            )
        )

    def amount(self):
        return self.maybe(self.choice(AMOUNTS))

    def reading(self):
        wallet_key = self.member(12), self.choice(PRODUCT_IDS)
        captured_at = self.choice(
            BOUNDARY_TIMESTAMPS[4:7] * 8 + BOUNDARY_TIMESTAMPS[9:10]
        ) + self.choice(OFFSETS)
        return (
            self.randrange(400),
            *wallet_key,
            self.maybe(captured_at),
            self.time(),
            self.amount(),
        )

    def correction(self, correction_id):
        wallet_key = self.member(14), self.choice(PRODUCT_IDS)
        return (
            correction_id,
            *wallet_key,
            self.maybe(self.amount(), 0.6),
            self.amount(),
            "made up",
        )

    def entry(self, entry_id):
        key = self.choice(WALLET_KEYS)
        label = self.choice(
            [f"main to {key}", f"{key} to main", *self.choices(OTHER_LABELS, k=2)]
        )
        old_balance, new_balance = (self.maybe(self.choice(BALANCES)) for _ in range(2))
        leading_fields = entry_id, self.member(), self.time(), self.maybe(label)
        return (
            *leading_fields,
            self.amount(),
            old_balance,
            new_balance,
            self.load_time(),
        )

    def bet(self):
        placed_at = self.time()
        paid_at = (
            placed_at + self.choice(OFFSETS)
            if placed_at and self.random() < 0.6
            else self.time()
        )
        leading_fields = (
            self.randrange(4000),
            self.player(),
            self.maybe(self.choice(GAME_TYPES)),
        )
        return (
            *leading_fields,
            placed_at,
            paid_at,
            self.amount(),
            self.amount(),
            self.load_time(),
        )

    def feed_row(self, bet):
        bet_id, player, _, *timestamps, stake, net, _ = bet
        placed_at, paid_at = (ts and ts - timedelta(hours=8) for ts in timestamps)
        net = self.choice([net, net, Decimal(0), self.amount()])
        is_settled = self.maybe(self.random() < 0.9)
        return (
            bet_id,
            player and player.upper(),
            placed_at,
            paid_at,
            stake,
            net,
            is_settled,
        )

    def summary_row(self):
        leading_fields = (
            parse_date(self.choice(DAYS)),
            self.maybe(self.member()),
            self.maybe(self.choice(GAME_TYPES)),
        )
        return *leading_fields, self.amount(), self.amount(), self.load_time()
