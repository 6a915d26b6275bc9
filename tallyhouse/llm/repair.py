"""Repair conversation logs with minimum-cost edits so that user and assistant turns alternate.

Conversations are processed in *parts* of bounded size, and almost all fit in a single part. Spark
detects defects and applies the edits; Python receives one character per turn and runs the search in
``edits``. The text of single-part conversations is shuffled once.

Longer conversations are numbered in blocks and split into multiple parts. For each part, the
cheapest route is computed between every pair of states. These routes are composed by tree
reduction, and the best overall route determines each part's start and end states. The result is
identical to a single search over all turns.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    call_function,
    col,
    collect_list,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    octet_length,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType

from tallyhouse.llm import edits
from tallyhouse.llm.batches import Batches
from tallyhouse.llm.tables import materialize, sanitized_text
from tallyhouse.operators.joins import broadcast_if_small, skew_join
from tallyhouse.operators.ordered import (
    accumulate,
    previous_non_null,
    running_sum,
    running_row_number,
)
from tallyhouse.schemas import COUNT, RANK, TEXT, columns

WHITESPACE = " \t\n\v\f\r"
SENTENCE_ENDS = [".", "!", "?"]
DEFECT_TYPES = ["blank", "duplicate", "truncated"]
METRIC_COLUMNS = ["gaps", *DEFECT_TYPES, "illegal", "cost"]
TURN_ORDER = ["turn", "role", "text", "copy"]

PLAN_SCHEMA = columns(
    cost=COUNT, audit=TEXT, picks=ArrayType(columns(number=RANK, role=TEXT))
)
ROUTES_SCHEMA = ArrayType(columns(cost=COUNT, states=ArrayType(RANK)))


@dataclass(frozen=True)
class ConversationRepair:
    """Repairs rows of ``conv_id, turn, role, text``. The attributes do not affect the edits.

    Attributes:
        part_turns: Maximum number of turns per part.
        part_bytes: Maximum bytes of text per part, excluding its first turn.
        fan_in: Maximum number of segments whose routes are composed in one reduction step.
    """

    part_turns: int = 512
    part_bytes: int = 8 << 20
    fan_in: int = 256

    def repair(self, turns: DataFrame) -> DataFrame:
        """Repair the conversations and return one row per part.

        The output has ``conv_id, part, is_whole``, the ``METRIC_COLUMNS`` and ``audit, messages``.

        Only a turn's first matching defect is counted: ``blank``, ``duplicate`` (same role and text
        as an earlier turn), or ``truncated`` (no sentence-ending punctuation). ``gaps`` counts
        skipped turn numbers and ``illegal`` counts invalid role transitions. Keeping a turn costs
        0, changing its role 1, deleting it 2, and inserting an empty turn 5. Blank and duplicate
        turns are always deleted, and keeping a truncated turn costs an extra 5. Cost ties are
        broken by the smallest ``audit``. Inserted turns have a null turn number in ``messages``.

        Roles are classified by first letter, and a null role or text becomes a single space. Rows
        with a null ``conv_id`` form one conversation, and null turn numbers sort first. Rows with
        the same turn number are ordered by role and text, so a repeated row counts as a duplicate.
        Long text is never truncated, extra columns are ignored, and empty input returns no rows.
        """
        rows = turns.select(
            struct("conv_id").alias("conv"),
            turns["turn"].cast("long"),
            *(_text_or_space(turns, name) for name in ("role", "text")),
        )
        last_part = self._part_of(F.sum(self._weight())).alias("last_part")
        long_convs = materialize(
            rows.groupBy("conv").agg(last_part).where("last_part > 0")
        )
        if long_convs.isEmpty():
            return _apply_edits(_build_single_parts(rows))

        long_convs = broadcast_if_small(long_convs)
        single_parts = _build_single_parts(
            skew_join(rows, long_convs, ["conv"], "left_anti")
        )
        parts = materialize(self._cut_parts(skew_join(rows, long_convs, ["conv"])))
        routes = _compute_routes("marks", expr("part = last_part")).alias("routes")
        boundary_states = materialize(
            self._borders(parts.select("conv", "part", routes))
        )
        split_parts = parts.join(boundary_states, ["conv", "part"]).withColumn(
            "is_whole", lit(False)
        )
        return _apply_edits(single_parts).unionByName(_apply_edits(split_parts))

    def _weight(self) -> Column:
        """Return a turn's byte size, with a minimum so the byte limit also caps the turn count."""
        min_weight = -(-self.part_bytes // self.part_turns)
        return greatest(octet_length("text"), lit(min_weight))

    def _part_of(self, cumulative_weight: Column) -> Column:
        return call_function("div", cumulative_weight - 1, lit(self.part_bytes))

    def _cut_parts(self, rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn("digest", sha2("text", 256))
        numbered = accumulate(
            hashed, ["conv", "role", "digest"], ["turn"], copy=running_row_number()
        )
        with_offsets = accumulate(
            materialize(numbered.drop("digest")),
            ["conv"],
            TURN_ORDER,
            so_far=running_sum(self._weight()),
            before=previous_non_null(struct("turn", "role")),
        )
        keys = "conv", "last_part", self._part_of(col("so_far")).alias("part")
        return _collect_turns(with_offsets, *keys, before=min_by("before", "so_far"))

    def _borders(self, stretches: DataFrame) -> DataFrame:
        """Return the best route's ``entry, leave`` states for each ``conv, part, routes`` row."""
        children = sort_array(collect_list(struct("part", "routes"))).alias("own")
        parent_part = expr(f"part DIV {self.fan_in}").alias("wider")
        groups = materialize(
            stretches.groupBy("conv", parent_part)
            .agg(children)
            .select(
                "conv",
                col("wider").alias("part"),
                col("own.part").alias("members"),
                _chain_routes("own.routes").alias("routes"),
            )
        )
        if groups.where("part > 0").isEmpty():
            resolved = groups.withColumns(_default_boundary_states())
        else:
            resolved = groups.join(self._borders(groups), ["conv", "part"])
        best_route = "filter(routes, r -> r.states[0] = entry AND element_at(r.states, -1) = leave)[0]"
        return resolved.selectExpr(
            "conv",
            f"{best_route}.states AS states",
            "posexplode(members) AS (place, part)",
        ).selectExpr(
            "conv", "part", "states[place] AS entry", "states[place + 1] AS leave"
        )


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Return each conversation's ``METRIC_COLUMNS``, full ``audit`` and ``repaired_sha256``.

    The digest is computed over the ``role:text`` lines. SHA-256 cannot be parallelized, so the
    parts of a long conversation are streamed through a single task, one part at a time.
    """
    lines = expr("transform(messages, m -> concat(m.role, ':', m.text))")
    transcripts = parts.withColumn("transcript", array_join(lines, "\n").cast("binary"))
    report_cols = ["conv_id", *METRIC_COLUMNS, "audit"]
    digest = sha2("transcript", 256).alias("repaired_sha256")
    single_part_reports = transcripts.where("is_whole").select(*report_cols, digest)
    schema = single_part_reports.schema.toNullable()

    def merge_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(n, 1).to_pylist()[0]
            for batch in batches
            for n in range(len(batch))
        )
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [_merge_part_reports(conv_id, conv_parts)], to_arrow_schema(schema)
            )

    split_parts = transcripts.where("NOT is_whole").select(
        *report_cols, "part", "transcript"
    )
    sorted_parts = split_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part_reports.unionByName(sorted_parts.mapInArrow(merge_parts, schema))


def _merge_part_reports(conv_id: object, parts: Iterator[dict]) -> dict:
    totals, audits, digest, separator = (
        dict.fromkeys(METRIC_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        totals = {name: totals[name] + part[name] for name in METRIC_COLUMNS}
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"])
            separator = b"\n"
    audit_fields = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
    return {"conv_id": conv_id, **totals, **audit_fields}


def _text_or_space(turns: DataFrame, name: str) -> Column:
    return (
        when(turns[name].isNull(), " ")
        .otherwise(sanitized_text(turns, name))
        .alias(name)
    )


def _default_boundary_states() -> dict[str, Column]:
    return {"entry": lit(edits.START), "leave": lit(edits.END_STATE)}


def _build_single_parts(rows: DataFrame) -> DataFrame:
    occurrence = row_number().over(
        Window.partitionBy("conv", "role", "text").orderBy("turn")
    )
    numbered = rows.repartition("conv").withColumn("copy", occurrence)
    parts = _collect_turns(
        numbered, "conv", before=lit(None).cast("struct<turn long, role string>")
    )
    single_part_cols = {"part": lit(0).cast("long"), "is_whole": lit(True)}
    return parts.withColumns(single_part_cols | _default_boundary_states())


def _collect_turns(rows: DataFrame, *keys: Column | str, before: Column) -> DataFrame:
    """Collect each part's sorted ``turns``, their ``marks``, and the turn ``before`` the part."""
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    defect = (
        when(last_char == "", "blank")
        .when(col("copy") > 1, "duplicate")
        .when(~last_char.isin(SENTENCE_ENDS), "truncated")
    )
    role_code = expr("IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x')")
    mark = (
        when(isnull("fault"), role_code)
        .when(col("fault") == "truncated", upper(role_code))
        .otherwise(edits.UNWANTED)
    )
    turns = sort_array(collect_list(struct(*TURN_ORDER, "fault", mark.alias("mark"))))
    grouped = rows.withColumn("fault", defect).groupBy(*keys)
    parts = grouped.agg(turns.alias("turns"), before.alias("before"))
    return parts.withColumn("marks", array_join("turns.mark", ""))


def _apply_edits(parts: DataFrame) -> DataFrame:
    def lag_sql(field: str) -> str:
        return f"IF(i = 0, before.{field}, turns[i - 1].{field})"

    def sum_sql(term: str) -> str:
        return f"aggregate(transform(turns, (t, i) -> coalesce({term}, 0)), 0L, (a, b) -> a + b)"

    role_transition = f"concat(left({lag_sql('role')}, 1), left(t.role, 1))"
    metric_exprs = {
        "gaps": f"greatest(try_subtract(t.turn, {lag_sql('turn')}) - 1, 0)",
        **{defect: f"int(t.fault = '{defect}')" for defect in DEFECT_TYPES},
        "illegal": f"int({role_transition} NOT IN ('su', 'ua', 'au'))",
    }
    return parts.withColumn(
        "plan", _compute_edit_plans("marks", "entry", "leave")
    ).selectExpr(
        "conv.conv_id",
        "part",
        "is_whole",
        *(f"{sum_sql(term)} AS {name}" for name, term in metric_exprs.items()),
        "plan.cost",
        "plan.audit",
        """transform(plan.picks, pick -> named_struct(
            'turn', turns[pick.number].turn,
            'role', coalesce(pick.role, turns[pick.number].role),
            'text', coalesce(turns[pick.number].text, ''))) AS messages""",
    )


@arrow_udf(PLAN_SCHEMA)
def _compute_edit_plans(marks: pa.Array, entry: pa.Array, leave: pa.Array) -> pa.Array:
    @cache
    def compute_plan(marks: str, entry: int, leave: int) -> tuple:
        cost, audit = edits.find_min_cost_edits(marks, entry, leave)
        return cost, audit, list(edits.apply_edits(marks, audit, entry))

    plans = map(compute_plan, marks.to_pylist(), entry.to_pylist(), leave.to_pylist())
    return pa.array(plans, to_arrow_type(PLAN_SCHEMA))


@arrow_udf(ROUTES_SCHEMA)
def _compute_routes(marks: pa.Array, is_last: pa.Array) -> pa.Array:
    routes = map(cache(edits.routes_through), marks.to_pylist(), is_last.to_pylist())
    return pa.array(routes, to_arrow_type(ROUTES_SCHEMA))


@arrow_udf(ROUTES_SCHEMA)
def _chain_routes(stretches: pa.Array) -> pa.Array:
    def compose_group(group: pa.Scalar) -> list[edits.Route]:
        return edits.compose_routes(
            [edits.Route(**r) for r in routes] for routes in group.as_py()
        )

    return pa.array(map(compose_group, stretches), to_arrow_type(ROUTES_SCHEMA))
