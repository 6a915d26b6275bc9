"""Convert logged conversations with tool use into canonical JSON transcripts.

Logs list results in arrival order and calls in the order they were written. In a transcript, each
call follows the calls it depends on, and each result directly follows its call. Calls and results
are matched with a hash join on the call id, so no step holds a whole conversation in memory. See
``messages`` for the formats.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    format_string,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.llm.batches import Batches, split_batches
from tallyhouse.llm.messages import (
    Schema,
    parse_message_entries,
    check_schema_supported,
)
from tallyhouse.llm.tables import hint_shuffle_join, materialize, sanitized_text
from tallyhouse.operators.joins import broadcast_if_small, skew_join
from tallyhouse.operators.ordered import (
    accumulate,
    previous_non_null,
    running_sum,
    running_row_number,
)
from tallyhouse.schemas import RANK, TEXT, columns

MAX_BATCH_BYTES = 1 << 20
ENTRY_SCHEMA = columns(
    step=RANK,
    kind=TEXT,
    body=TEXT,
    call_id=TEXT,
    needs=ArrayType(TEXT),
    problems=ArrayType(TEXT),
)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Match tool calls to their results and order the entries of each conversation.

    ``messages`` has ``conv_id, turn, role, text``; ``tools`` maps each tool to its argument schema.

    Returns one row per entry: ``conv_id``, a zero-based ``position``, the ``exchange`` that a call
    shares with its results, ``kind``, the JSON ``body`` and its ``problems``. Call ids may be
    reused: a result matches the nearest preceding call with its id, or else the first later one.

    Invalid entries are flagged, never dropped. In addition to message-level problems, calls can be
    flagged ``unanswered``, ``duplicate_id`` (the previous call with that id has no result yet) or
    ``unresolved_reference`` (a reference matches no call in an earlier message), and results
    ``orphan_result`` or ``duplicate_result``. An unsupported schema raises ``ValueError``.

    Rows are deduplicated and null text is treated as empty. Rows with a null ``conv_id`` form one
    conversation, null turns sort last, and ties within a turn are broken by role and text hash.
    Text is never truncated, extra columns are ignored, and empty input returns no rows.
    """
    for schema in tools.values():
        check_schema_supported(schema)
    entries_df = materialize(_parse_entries(messages, tools))
    is_call = col("kind") == "call"
    key_cols = ["conv_id", "call_id"]
    call_counts_df = accumulate(
        entries_df.where("kind != 'prose'"),
        key_cols,
        ["place"],
        calls=running_sum(is_call.cast("int")),
        after_call=previous_non_null(is_call),
    )

    def build_join_key(occurrence: Column) -> Column:
        return struct(*key_cols, occurrence.cast("long").alias("use")).alias("link")

    tool_entries_df = materialize(
        call_counts_df.select("*", build_join_key(greatest("calls", lit(1))))
    )
    earliest_aggs = (
        expr(f"min(IF(kind = '{k}', place, NULL)) AS {k}") for k in ("call", "result")
    )
    links_df = materialize(tool_entries_df.groupBy("link").agg(*earliest_aggs))

    references_df = entries_df.select(
        "conv_id", "place", explode("needs").alias("call_id")
    )
    entry_key = struct("conv_id", "place").alias("entry")
    unresolved_df = materialize(
        skew_join(
            references_df.select("*", build_join_key(lit(1))),
            links_df,
            ["link"],
            "left",
        )
        .where("call IS NULL OR call > place")
        .select(entry_key, lit("unresolved_reference").alias("unresolved"))
        .distinct()
    )

    joined_df = skew_join(
        tool_entries_df.select("*", entry_key),
        hint_shuffle_join(links_df),
        ["link"],
        "left",
    )
    linked_df = joined_df.join(
        broadcast_if_small(unresolved_df), "entry", "left"
    ).selectExpr(
        "conv_id",
        "coalesce(call, place) AS follows",
        "place",
        "kind",
        "body",
        """array_compact(problems || array(unresolved, CASE
            WHEN kind = 'call' AND after_call THEN 'duplicate_id'
            WHEN kind = 'call' AND result IS NULL THEN 'unanswered'
            WHEN kind = 'result' AND call IS NULL THEN 'orphan_result'
            WHEN kind = 'result' AND place != result THEN 'duplicate_result'
        END)) AS problems""",
    )
    prose_df = entries_df.where("kind = 'prose'").withColumn("follows", col("place"))
    numbered_df = accumulate(
        materialize(linked_df).unionByName(prose_df.select(*linked_df.columns)),
        ["conv_id"],
        ["follows", "kind", "place"],
        n=running_row_number(),
        heads=running_sum(expr("int(follows = place)")),
    )
    index_exprs = "bigint(n - 1) AS position", "heads - 1 AS exchange"
    return numbered_df.selectExpr("conv_id", *index_exprs, "kind", "body", "problems")


def build_transcripts(
    linked_df: DataFrame, max_exchanges: int | None = None
) -> DataFrame:
    """Serialize linked entries as ``conv_id, part, n_entries, n_calls, problems, json``.

    By default each conversation must fit in a single row. With ``max_exchanges``, longer
    conversations are split into parts, and a call always stays in the same part as its results.
    """
    part = expr(f"exchange DIV {max_exchanges}" if max_exchanges else "0L").alias(
        "part"
    )
    sorted_bodies = sort_array(collect_list(struct("position", "body")))["body"]
    problems = sort_array(array_distinct(flatten(collect_set("problems"))))
    return linked_df.groupBy("conv_id", part).agg(
        count("*").alias("n_entries"),
        count_if(col("kind") == "call").alias("n_calls"),
        problems.alias("problems"),
        format_string('{"messages":[%s]}', array_join(sorted_bodies, ",")).alias(
            "json"
        ),
    )


def _parse_entries(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Parse messages into entries, each with a ``place`` sort key that preserves log order."""

    def parse_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            role_text_pairs = zip(batch["role"].to_pylist(), batch["text"].to_pylist())
            records = [
                {"row": row_index, "step": step, **vars(entry)}
                for row_index, (role, text) in enumerate(role_text_pairs)
                for step, entry in enumerate(parse_message_entries(role, text, tools))
            ]
            metadata = batch.drop_columns("text").take(
                [entry["row"] for entry in records]
            )
            parsed = pa.RecordBatch.from_pylist(records, to_arrow_schema(ENTRY_SCHEMA))
            yield pa.record_batch(
                metadata.columns + parsed.columns,
                metadata.column_names + ENTRY_SCHEMA.names,
            )

    text = sanitized_text(messages)
    role = col("role").cast("string")
    deduplicated_df = messages.select(
        "conv_id", "turn", role, text.alias("text")
    ).distinct()
    hashed_df = deduplicated_df.withColumn("text_hash", xxhash64("text"))
    entries_df = hashed_df.mapInArrow(
        parse_batches, StructType([*hashed_df.drop("text").schema, *ENTRY_SCHEMA])
    )
    sort_cols = ["turn", "role", "text_hash", "step"]
    sort_key = struct(isnull("turn").alias("undated"), *sort_cols)
    return entries_df.withColumn("place", sort_key).drop(*sort_cols)
