"""Recover the order of ledger entries with equal timestamps by chaining their balances.

A tie group is a member's entries with the same timestamp. Within a group, the next entry is the one
with the smallest id whose old balance matches the current balance. If none matches, it is the one
with the smallest remaining id.

Untied entries keep their position and are processed entirely in the JVM. Tied entries are reordered
in Python, in blocks that distribute one member's ledger across many tasks. A block that continues
from ties in the previous block does not know its starting balance. A speculative first pass
therefore computes each block's ending balance for a few candidate starting balances, and the results
are propagated from block to block. If a block's actual starting balance was not a candidate, the
block is retried with only that balance. A final pass reorders each block from its resolved starting
balance. Only the entries of a single tie group must be held together, as arrays, because each
choice within the group depends on all earlier ones.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Set
from functools import partial
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lag, lead, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.audits.ledger import CHAIN_COLUMNS, ENTRY_ORDER
from tallyhouse.operators.grouping import top_n_per_group
from tallyhouse.operators.ordered import (
    BLOCK_COLUMN,
    Sequences,
    previous_non_null,
    running_row_number,
)
from tallyhouse.schemas import MONEY
from tallyhouse.session import materialize

TIE_GROUPS_PER_BATCH = 2_000
# Maximum number of candidate starting balances to evaluate speculatively per block.
MAX_GUESSES = 8
# Sentinel for a null balance, which never matches. It lies outside the range of the MONEY type.
UNKNOWN_BALANCE = -(10**MONEY.precision)
# ``place``: position in id order; ``step_no``: position in chain order; ``incoming``: prior balance.
ENTRY_FIELDS = "block member_id added_at entry_id old_balance new_balance place step_no incoming".split()
ENTRY_DTYPE = np.dtype([(name, np.int64) for name in ENTRY_FIELDS])

Batches = Iterable[pa.RecordBatch]


def order_by_balance_chain(ledger: DataFrame) -> DataFrame:
    """Number each member's timestamped entries in chain order, flagging gaps and moved entries."""
    entries = materialize(_order_by_time_and_id(ledger))
    tied = entries.where("tied").select(*ENTRY_FIELDS)
    schema = tied.schema.toNullable()
    reorder_fn = partial(
        _reorder_partition, to_arrow_schema(schema), _resolve_boundary_balances(tied)
    )
    reordered = materialize(_partition_by_block(tied).mapInArrow(reorder_fn, schema))

    incoming_balances = reordered.selectExpr(
        "member_id", "step_no + 1 AS step_no", "new_balance AS handed"
    )
    untied = (
        entries.where("NOT tied")
        .join(incoming_balances, ["member_id", "step_no"], "left")
        .withColumn("incoming", coalesce("handed", "incoming"))
    )
    return reordered.unionByName(untied.select(*ENTRY_FIELDS)).selectExpr(
        "entry_id",
        "member_id",
        "added_at",
        "step_no",
        f"step_no > 1 AND (old_balance != incoming OR incoming = {UNKNOWN_BALANCE}) AS is_gap",
        "step_no != place AS moved",
    )


def _order_by_time_and_id(ledger: DataFrame) -> DataFrame:
    """Number entries by timestamp and id, adding the previous entry's balance as ``incoming``."""
    # Integers are much cheaper than decimals to serialize to Python and to look up there.
    scaled_balances = {
        name: coalesce((col(name) * 10**MONEY.scale).cast("long"), lit(UNKNOWN_BALANCE))
        for name in ("old_balance", "new_balance")
    }
    entries = (
        ledger.where("added_at IS NOT NULL")
        .select(*CHAIN_COLUMNS)
        .withColumns(scaled_balances)
        .distinct()
    )
    member_ledgers = Sequences.split(
        entries, ["member_id"], ENTRY_ORDER, cut_on=["added_at"]
    ).accumulate(
        place=running_row_number(), previous=previous_non_null(col("new_balance"))
    )
    adjacent_times = [
        window_fn("added_at").over(member_ledgers.within_block)
        for window_fn in (lag, lead)
    ]
    return member_ledgers.rows.withColumns(
        {
            "block": col(BLOCK_COLUMN).cast("long"),
            "step_no": col("place"),
            "incoming": coalesce("previous", lit(UNKNOWN_BALANCE)),
            "tied": col("added_at").isin(*adjacent_times).eqNullSafe(True),
        }
    ).select(*ENTRY_FIELDS, "tied")


def _partition_by_block(tied: DataFrame) -> DataFrame:
    return tied.repartition("block").sortWithinPartitions("block", "member_id", "place")


def _resolve_boundary_balances(tied: DataFrame) -> dict[int, int]:
    """Return the starting balance of each block whose first tie directly follows another's last."""
    position = struct("member_id", "place", "added_at")
    # Small enough to collect: one row per block, i.e. per partition.
    block_bounds = tied.groupBy("block").agg(
        F.min(position).alias("head"), F.max(position).alias("tail")
    )
    follower = {
        left.block: right.block
        for left, right in pairwise(sorted(block_bounds.collect()))
        if (left.tail.member_id, left.tail.place + 1) == right.head[:2]
    }
    if not follower:
        return {}

    adjacent_blocks = pa.table(
        {"block": list(follower), "follower": list(follower.values())}
    )
    last_tie_groups = block_bounds.join(
        tied.sparkSession.createDataFrame(adjacent_blocks), "block"
    ).select("tail.member_id", "tail.added_at", "follower")
    boundary_entries = tied.join(broadcast(last_tie_groups), ["member_id", "added_at"])
    candidates = boundary_entries.groupBy("follower", "new_balance").agg(
        (-F.max("place")).alias("recency")
    )
    top_candidates = top_n_per_group(
        candidates, ["follower"], ["recency"], MAX_GUESSES, "guess"
    )
    pending_starts = {block: set() for block in follower}
    for block, balance in top_candidates.select("follower", "new_balance").collect():
        if block in pending_starts:
            pending_starts[block] |= {UNKNOWN_BALANCE, balance}

    end_balances = {}
    while pending_starts:
        blocks = _partition_by_block(tied.where(col("block").isin(*pending_starts)))
        outcomes = blocks.mapInArrow(
            partial(_outcomes, pending_starts), "block long, start long, end long"
        )
        end_balances |= {
            (block, start): end for block, start, end in outcomes.collect()
        }
        start_balances, pending_starts = _propagate_balances(follower, end_balances)
    return start_balances


def _propagate_balances(
    follower: Mapping[int, int], end_balances: Mapping[tuple[int, int | None], int]
) -> tuple[dict[int, int], dict[int, set[int]]]:
    """Return each block's starting balance, and the starting balances not yet evaluated.

    An unevaluated start falls back to the result for ``UNKNOWN_BALANCE``, which is usually correct.
    """
    start_balances, pending_starts = {}, {}
    for block in sorted(follower):
        start = None if (block, None) in end_balances else start_balances[block]
        if (block, start) not in end_balances:
            pending_starts[block], start = {start}, UNKNOWN_BALANCE
        start_balances[follower[block]] = end_balances[block, start]
    return start_balances, pending_starts


def _outcomes(starts: Mapping[int, Set[int]], batches: Batches) -> Batches:
    """Yield each block's ending balance per start in ``starts``; start is null if it's irrelevant."""
    for block, tie_groups in groupby(
        _iter_tie_groups(batches), lambda tie_group: tie_group["block"][0]
    ):
        balance_by_start, next_position = {
            start: start for start in starts[block]
        }, None
        for tie_group in tie_groups:
            if not balance_by_start or next_position not in (
                None,
                _get_position_key(tie_group),
            ):
                balance_by_start = {None: int(tie_group["incoming"][0])}
            new_balances = tie_group["new_balance"]
            transitions = {
                current: int(new_balances[_find_chain_order(tie_group, current)[-1]])
                for current in set(balance_by_start.values())
            }
            balance_by_start = {
                start: transitions[current]
                for start, current in balance_by_start.items()
            }
            next_position = _get_position_key(tie_group, after=len(tie_group))
        start_array, end_array = (
            pa.array(values, pa.int64()) for values in zip(*balance_by_start.items())
        )
        yield pa.record_batch(
            {
                "block": [block] * len(start_array),
                "start": start_array,
                "end": end_array,
            }
        )


def _reorder_partition(
    schema: pa.Schema, handed: Mapping[int, int], batches: Batches
) -> Batches:
    reordered_groups = _reorder_tie_groups(_iter_tie_groups(batches), handed)
    while tie_groups := list(islice(reordered_groups, TIE_GROUPS_PER_BATCH)):
        rows = np.concatenate(tie_groups)
        yield pa.record_batch({name: rows[name] for name in ENTRY_FIELDS}).cast(schema)


def _reorder_tie_groups(
    tie_groups: Iterable[np.ndarray], handed: Mapping[int, int]
) -> Iterator[np.ndarray]:
    """Reorder each tie group, starting from the previous group's ending balance if adjacent."""
    for block, block_groups in groupby(
        tie_groups, lambda tie_group: tie_group["block"][0]
    ):
        balance, next_position = handed.get(block), None
        for tie_group in block_groups:
            if balance is None or next_position not in (
                None,
                _get_position_key(tie_group),
            ):
                balance = int(tie_group["incoming"][0])
            reordered = tie_group[_find_chain_order(tie_group, balance)]
            reordered["step_no"] = tie_group["place"]
            reordered["incoming"] = np.append(balance, reordered["new_balance"][:-1])
            yield reordered
            balance = int(reordered["new_balance"][-1])
            next_position = _get_position_key(tie_group, after=len(tie_group))


def _get_position_key(tie_group: np.ndarray, after: int = 0) -> tuple[int, int]:
    return tie_group["member_id"][0], tie_group["place"][0] + after


def _iter_tie_groups(batches: Batches) -> Iterator[np.ndarray]:
    """Yield one array per tie group from sorted batches, merging groups that span batches."""
    group_keys = ["block", "member_id", "added_at"]

    def iter_chunks() -> Iterator[np.ndarray]:
        for batch in filter(len, batches):
            columns = [batch[name].cast(pa.int64()) for name in ENTRY_FIELDS]
            rows = np.column_stack(columns).view(ENTRY_DTYPE).ravel()
            boundaries = np.flatnonzero(rows[group_keys][1:] != rows[group_keys][:-1])
            yield from np.split(rows, boundaries + 1)

    for _, group in groupby(
        iter_chunks(), lambda chunk: chunk[0].item()[: len(group_keys)]
    ):
        chunks = list(group)
        yield np.concatenate(chunks) if chunks[1:] else chunks[0]


def _find_chain_order(tie_group: np.ndarray, balance: int) -> array:
    """Return the indices that put a tie group in chain order. The input must be sorted by id."""
    order_by_old = np.argsort(tie_group["old_balance"], kind="stable")
    sorted_indices = memoryview(order_by_old)
    sorted_old = memoryview(tie_group["old_balance"][order_by_old])
    old_balances = memoryview(tie_group["old_balance"])
    new_balances = memoryview(tie_group["new_balance"])
    size, first_unvisited = len(tie_group), 0
    # For each run of equal old balances, ``visited_counts`` holds its count at the run's first index.
    order = array("q")
    visited = bytearray(size)
    visited_counts = array("q", [0]) * (size + 1)
    for _ in range(size):
        run_start = bisect_left(sorted_old, balance)
        candidate = run_start + visited_counts[run_start]
        if (
            balance == UNKNOWN_BALANCE
            or candidate == size
            or sorted_old[candidate] != balance
        ):
            # Fall back to the smallest unvisited id, which is also next in its old-balance run.
            first_unvisited = visited.index(0, first_unvisited)
            run_start = bisect_left(sorted_old, old_balances[first_unvisited])
        entry_index = sorted_indices[run_start + visited_counts[run_start]]
        visited_counts[run_start] += 1
        visited[entry_index] = 1
        order.append(entry_index)
        balance = new_balances[entry_index]
    return order
