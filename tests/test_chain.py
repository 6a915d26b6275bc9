"""Test balance-chain ordering of the ledger against a sequential reference implementation."""

import random
from collections import defaultdict
from datetime import timedelta
from unittest.mock import patch

import pytest

from tallyhouse import Inputs
from tallyhouse.audits import chain
from tallyhouse.audits.chain import MAX_GUESSES, order_by_balance_chain
from tallyhouse.queries.audits import ledger_chain_order
from tallyhouse.schemas import ACCOUNT_LOG
from tests.support.spark import configured
from tests.support.tables import at, create_df, to_tuples

START = at("03-01")


def reference_chain_order(log):
    entries_by_member = defaultdict(set)
    for entry_id, member, time, _, _, old, new, _ in log:
        if time is not None:
            entries_by_member[member].add((time, entry_id, old, new))
    ordered_rows = []
    for member, entries in entries_by_member.items():
        sorted_entries = sorted(entries)
        remaining, balance = list(sorted_entries), None
        for step, default_entry in enumerate(sorted_entries, 1):
            candidates = [entry for entry in remaining if entry[0] == remaining[0][0]]
            matches = [
                entry
                for entry in candidates
                if balance is not None and entry[2] == balance
            ]
            selected = (matches or candidates)[0]
            remaining.remove(selected)
            time, entry_id, _, balance = selected
            is_gap = step > 1 and not matches
            ordered_rows.append(
                (entry_id, member, time, step, is_gap, selected != default_entry)
            )
    return sorted(ordered_rows)


def entry(entry_id, offset_seconds, old, new):
    return (
        entry_id,
        1,
        START + timedelta(seconds=offset_seconds),
        "made up",
        0,
        old,
        new,
        START,
    )


def generate_random_ledger(num_timestamps, num_entries):
    rng = random.Random(num_timestamps)
    balances = [0, 1, 2, 3, 4, None]
    return [
        entry(i, rng.randrange(num_timestamps), *rng.choices(balances, k=2))
        for i in range(num_entries)
    ]


def make_swapped_pairs():
    """Build pairs that chain in either order, so the first balance determines every pair's order."""
    pairs = [(entry(2 * i, i, 0, 1), entry(2 * i + 1, i, 1, 0)) for i in range(1, 60)]
    return [entry(0, 0, 5, 1), *(row for pair in pairs for row in pair)]


LEDGERS = {
    "empty": [],
    "no ties": [entry(i, i, i, i + 1 + i % 2) for i in range(30)],
    "one instant": generate_random_ledger(1, 400),
    "nothing but ties": generate_random_ledger(40, 400),
    "ties and single entries": generate_random_ledger(250, 400),
    "a choice that carries through every block": make_swapped_pairs(),
}


@pytest.mark.parametrize("shape", LEDGERS)
def test_single_member_across_blocks_matches_reference(spark, many_partitions, shape):
    result_df = order_by_balance_chain(create_df(spark, ACCOUNT_LOG, LEDGERS[shape]))
    assert sorted(to_tuples(result_df)) == reference_chain_order(LEDGERS[shape])


@pytest.mark.parametrize(
    "shape", ["a choice that carries through every block", "nothing but ties"]
)
def test_uses_two_passes_regardless_of_block_count(spark, many_partitions, shape):
    log_df = create_df(spark, ACCOUNT_LOG, LEDGERS[shape])
    patcher = patch.object(
        type(log_df), "mapInArrow", autospec=True, side_effect=type(log_df).mapInArrow
    )
    with configured(
        spark, {"spark.sql.shuffle.partitions": "64"}
    ), patcher as map_in_arrow_spy:
        assert sorted(
            to_tuples(order_by_balance_chain(log_df))
        ) == reference_chain_order(LEDGERS[shape])
    assert map_in_arrow_spy.call_count == 2


def test_limits_starting_balances_for_large_ties_at_block_boundaries(
    spark, many_partitions, monkeypatch
):
    rng = random.Random(1)
    outcome_count = spark.sparkContext.accumulator(0)
    original_outcomes = chain._outcomes
    log = [entry(i, i % 4, *rng.choices(range(150), k=2)) for i in range(1200)]

    def count_outcomes(starts, batches):
        for batch in original_outcomes(starts, batches):
            outcome_count.add(len(batch))
            yield batch

    monkeypatch.setattr(chain, "_outcomes", count_outcomes)
    assert sorted(
        to_tuples(order_by_balance_chain(create_df(spark, ACCOUNT_LOG, log)))
    ) == reference_chain_order(log)
    assert 0 < outcome_count.value <= 3 * (MAX_GUESSES + 3)


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_full_ledger_matches_reference(spark, many_partitions, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = to_tuples(Inputs(spark, data_dir)["account_log"])
    assert sorted(
        to_tuples(ledger_chain_order(spark, data_dir))
    ) == reference_chain_order(log)
