"""Build an index of captures ordered by URL key and timestamp, using an external merge sort.

1. Each task that reads archives sorts its captures into *runs* of CDXJ lines, which are materialized.
2. A small sample of the lines determines the range boundaries for *shards* of roughly equal size.
3. Every run is split at those boundaries, and each shard's slices are merged with a loser tree.

Each line ends with its record's file and offset, so lines are unique and a boundary can fall within
one URL's history. No task holds more than one shard, even for heavily skewed URLs. The state of a
history that spans a boundary is carried forward from the last line of each shard.
"""

import json
import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.batches import Batches
from tallyhouse.llm.tables import materialize
from tallyhouse.llm.warc.archives import CAPTURE_SCHEMA, scan_archives
from tallyhouse.llm.warc.records import RESPONSE, url_key
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.joins import broadcast_if_small, skew_join
from tallyhouse.schemas import COUNT, FLAG, TEXT, extended

CAPTURES_PER_RUN = 100_000
CAPTURES_PER_SHARD = 250_000
SAMPLES_PER_SHARD = 16
ROWS_PER_BATCH = 4096

MERGED_SCHEMA = extended(
    CAPTURE_SCHEMA,
    shard=COUNT,
    place=COUNT,
    url_key=TEXT,
    timestamp=TEXT,
    capture_no=COUNT,
    previous_digest=TEXT,
    ends_shard=FLAG,
)


def capture_runs(
    spark: SparkSession, archive_dir: str, run_captures: int = CAPTURES_PER_RUN
) -> DataFrame:
    """Read a directory of archives into materialized, sorted runs of at most ``run_captures`` lines.

    Runs from several directories can be unioned and merged into one index.
    """

    def sort_runs(captures: Iterator[tuple[dict, bytes]]) -> Iterator[pa.RecordBatch]:
        lines = (_format_index_line(capture) for capture, _ in captures)
        while run := sorted(islice(lines, run_captures)):
            yield pa.record_batch({"line": run})

    return materialize(scan_archives(spark, archive_dir, sort_runs, "line string"))


def capture_histories(
    runs: DataFrame, shard_captures: int = CAPTURES_PER_SHARD
) -> DataFrame:
    """Merge runs into one row per capture, globally ordered by ``shard`` and then ``place``.

    This matches ordering by ``url_key`` and ``timestamp``, with ties broken by the rest of the index
    line. In addition to the ``CAPTURE_SCHEMA`` columns, each row has ``capture_no``, its 1-based row
    number within its URL key, and ``changed``, which is true for the key's first capture and
    whenever the payload differs from the previous capture.
    """
    slices = runs.mapInArrow(
        partial(_slice_runs_by_shard, _borders(runs, shard_captures)),
        "shard long, lines array<string>",
    )
    partitioned = slices.repartition("shard").sortWithinPartitions("shard")
    merged = materialize(partitioned.mapInArrow(_merge_shards, MERGED_SCHEMA))

    running_count = F.sum("capture_no").over(
        Window.partitionBy("url_key").orderBy("shard")
    )
    carryover = merged.where("ends_shard").select(
        (col("shard") + 1).alias("shard"),
        "url_key",
        running_count.alias("earlier"),
        col("payload_digest").alias("handed"),
    )
    with_carryover = merged.join(
        broadcast_if_small(materialize(carryover)), ["shard", "url_key"], "left"
    )
    return with_carryover.selectExpr(
        "shard",
        "place",
        "url_key",
        "timestamp",
        "capture_no + coalesce(earlier, 0) AS capture_no",
        "NOT coalesce(previous_digest, handed) <=> payload_digest AS changed",
        *CAPTURE_SCHEMA.names,
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join each revisit to its response to fill ``payload_bytes`` and ``refers_to`` (its page id).

    Both are null if the response is not in ``captures``.
    """
    is_response = col("record_type") == RESPONSE
    originals = (
        captures.where(is_response)
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    revisits = captures.where(~is_response).drop("payload_bytes")
    resolved = skew_join(revisits, originals, ["refers_to_record"], "left")
    return union_by_name(captures.where(is_response), resolved)


def merge_runs(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """K-way merge sorted runs using a loser tree (Knuth, TAOCP 5.4.1).

    Each internal node stores the run that lost its comparison. When the winning run advances, its
    next line is compared only with the losers on the path to the root: one comparison per level.
    """
    iterators = [iter(run) for run in runs] or [iter(())]
    num_runs = len(iterators)
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(left: int, right: int) -> bool:
        return heads[left] is not None and (
            heads[right] is None or heads[left] < heads[right]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in reversed(range(1, num_runs)):
        pair = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = pair if precedes(*pair) else reversed(pair)

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _format_index_line(capture: dict) -> str:
    timestamp = re.sub(r"\D", "", capture["date"] or "")[:14].ljust(14, "0")
    return f"{url_key(capture['url'])} {timestamp} {json.dumps(capture, separators=(',', ':'))}"


def _borders(runs: DataFrame, shard_captures: int) -> list[str]:
    """Return the inclusive upper bound of every shard but the last. Sampling only affects balance."""
    num_lines = runs.count()
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(num_lines / shard_captures), parallelism)
    sample_modulus = max(num_lines // (num_shards * SAMPLES_PER_SHARD), 1)
    sample = (
        runs.where(pmod(xxhash64("line"), lit(sample_modulus)) == 0)
        .toArrow()["line"]
        .sort()
    )
    indices = (
        {len(sample) * shard // num_shards for shard in range(1, num_shards)}
        if len(sample)
        else ()
    )
    return sorted({sample[idx].as_py() for idx in indices})


def _slice_runs_by_shard(
    borders: Sequence[str], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Split lines into sorted slices at shard boundaries and wherever a new run breaks the order."""
    for batch in filter(len, batches):
        lines = batch["line"].to_pylist()
        shards = [bisect_left(borders, line) for line in lines]
        adjacent_pairs = enumerate(pairwise(zip(shards, lines)), 1)
        starts = [
            0,
            *(
                i
                for i, (prev, curr) in adjacent_pairs
                if curr[0] != prev[0] or curr < prev
            ),
        ]
        slices = pa.ListArray.from_arrays([*starts, len(lines)], batch["line"])
        yield pa.record_batch(
            {"shard": [shards[start] for start in starts], "lines": slices}
        )


def _merge_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
    slices = (
        pair
        for batch in batches
        for pair in zip(batch["shard"].to_pylist(), batch["lines"])
    )
    for shard, shard_slices in groupby(slices, itemgetter(0)):
        runs = [lines.as_py() for _, lines in shard_slices]
        captures = _number_captures(shard, merge_runs(runs), sum(map(len, runs)))
        while rows := list(islice(captures, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(MERGED_SCHEMA))


def _number_captures(
    shard: int, lines: Iterator[str], shard_size: int
) -> Iterator[dict]:
    entries = ((position, *line.split(" ", 2)) for position, line in enumerate(lines))
    for key, history in groupby(entries, itemgetter(1)):
        previous_digest = None
        for capture_no, (position, _, timestamp, capture_json) in enumerate(history, 1):
            capture = json.loads(capture_json)
            yield capture | {
                "shard": shard,
                "place": position,
                "url_key": key,
                "timestamp": timestamp,
                "capture_no": capture_no,
                "previous_digest": previous_digest,
                "ends_shard": position == shard_size - 1,
            }
            previous_digest = capture["payload_digest"]
