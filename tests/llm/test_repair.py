"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pyarrow as pa
import pytest

from tallyhouse.llm import edits
from tallyhouse.llm.repair import ConversationRepair, build_repair_report
from tests.llm.corpus import table
from tests.support.spark import get_physical_plan
from tests.support.tables import bag, to_tuples

CONFLICTING_COLUMNS = (
    "conv part copy fault marks turns plan digest before entry".split()
)
TURN_FIELDS = {"conv_id": pa.int64(), "turn": pa.int64()} | dict.fromkeys(
    ["role", "text", *CONFLICTING_COLUMNS], pa.string()
)
SOUND = re.compile("(s?(ua)+)?")
ON_THE_WAY = re.compile("s?(ua)*u?")
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
EDGE_CASE_ROWS = [
    (None, None, None, None),
    (None, 3, "user", "No conversation?"),
    (900, None, "user", "No turn."),
    (900, None, "assistant", "Nor here. \t\n"),
    *[(901, 0, "user", "Tied and repeated.")] * 2,
    (901, 0, "assistant", "x" * 1_000_000 + "!"),
    (902, -5, "user", "\N{NO-BREAK SPACE}"),
    (902, 10**12, "admin", "\U0001f600?"),
]


def create_turns_df(spark, rows):
    return table(spark, TURN_FIELDS, rows)


def search_min_cost_edits(turns, defects):
    """Try every edit on every turn, keeping only the cheapest of the prefixes that end in the same state."""

    def encode_roles(messages):
        return "".join(role[:1] or "?" for role, _ in messages)

    def prune(candidates):
        viable = sorted(
            c for c in candidates if ON_THE_WAY.fullmatch(encode_roles(c[2]))
        )
        return list({encode_roles(c[2][-1:]): c for c in reversed(viable)}.values())

    def expand_with_inserts(candidates):
        for role in ("user", "assistant") * 2:
            candidates = prune(
                candidates
                + [(c + 5, a + "I", [*m, (role, "")]) for c, a, m in candidates]
            )
        return candidates

    candidates = expand_with_inserts([(0, "", [])])
    for (role, text), defect in zip(turns, defects):
        edit_ops = [(2, "D", [])]
        if defect not in ("blank", "duplicate"):
            penalty = 5 * (defect == "truncated")
            edit_ops += [(penalty, "K", [(role, text)])]
            edit_ops += [
                (1 + penalty, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        expanded = [
            (c + cost, a + edit, m + new)
            for c, a, m in candidates
            for cost, edit, new in edit_ops
        ]
        candidates = expand_with_inserts(expanded)
    return min(
        candidate
        for candidate in candidates
        if SOUND.fullmatch(encode_roles(candidate[2]))
    )


def reference_repair_report(rows, conv_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, *fields in rows:
        filled_fields = [" " if value is None else value for value in fields]
        conversations[conv_id].append((turn is not None, turn or 0, *filled_fields))
    report = Counter()
    for conv_id, conv_rows in conversations.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        defects = []
        for index, (role, text) in enumerate(turns):
            last_char = text.strip(" \t\n\v\f\r")[-1:]
            checks = (
                not last_char,
                (role, text) in turns[:index],
                last_char not in ".!?",
                True,
            )
            defects.append(
                ["blank", "duplicate", "truncated", None][checks.index(True)]
            )
        turn_numbers = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, messages = search_min_cost_edits(turns, defects)
        digest = sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
        defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
        report[
            (
                conv_id,
                n_gaps,
                *defect_counts,
                n_invalid_transitions,
                cost,
                audit,
                digest,
            )
        ] += 1
    return report


def generate_random_rows(conv_id, n_turns):
    rng = random.Random(conv_id)

    def random_text():
        base = f"Turn {rng.randrange(4 * n_turns)}"
        return rng.choice(
            [f"{base}.", f"{base}!", f"{base}? ", f"{base}.", base, "", " \n", None]
        )

    return [
        (conv_id, rng.randrange(2 * n_turns), rng.choice(ROLES), random_text())
        for _ in range(n_turns)
    ]


def test_min_cost_edits_match_brute_force_on_all_short_conversations():
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}
    for codes in (
        "".join(p) for size in range(5) for p in product("suaxUA-", repeat=size)
    ):
        turns = [(roles[code.lower()], "") for code in codes]
        defects = [
            "blank" if c == "-" else "truncated" if c.isupper() else None for c in codes
        ]
        assert (
            edits.find_min_cost_edits(codes)
            == search_min_cost_edits(turns, defects)[:2]
        )


def test_composed_segments_match_single_search():
    rng = random.Random(1)
    for _ in range(100):
        segments = [
            "".join(rng.choices("uuaasxUA-", k=rng.randint(1, 4))) for _ in range(6)
        ]
        routes = [
            edits.routes_through(codes, n == 5) for n, codes in enumerate(segments)
        ]
        (best,) = (
            r for r in edits.compose_routes(routes) if r.states[0] == edits.START
        )
        segment_edits = [
            edits.find_min_cost_edits(s, *states)
            for s, states in zip(segments, pairwise(best.states))
        ]
        audit = "".join(audit for _, audit in segment_edits)
        assert (best.cost, audit) == edits.find_min_cost_edits("".join(segments))


@pytest.mark.parametrize(
    "repair",
    [ConversationRepair(), ConversationRepair(part_turns=4, part_bytes=400, fan_in=6)],
    ids=["whole", "in parts"],
)
def test_report_matches_reference(spark, repair):
    rows = [row for n in range(60) for row in generate_random_rows(n, 1 + n % 12)]
    rows += generate_random_rows(100, 200) + EDGE_CASE_ROWS
    random.Random(1).shuffle(rows)
    assert bag(
        build_repair_report(repair.repair(create_turns_df(spark, rows)))
    ) == reference_repair_report(rows)


def test_returns_repaired_messages(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hello!"),
        ("user", "Hello!"),
        ("user", "Good morning."),
        ("user", "What is"),
    ]
    parts_df = ConversationRepair().repair(
        create_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    (part,) = parts_df.collect()
    assert (part.cost, part.audit, part.is_whole) == (5, "KKDRD", True)
    assert part.messages == [
        (0, *turns[0]),
        (1, *turns[1]),
        (3, "assistant", "Good morning."),
    ]
    assert get_physical_plan(parts_df).count("Exchange") == 1


def test_skewed_conversation_is_repaired_in_bounded_parts(spark):
    turns_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id < 10000, -1, id DIV 4) AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "IF(id IN (2, 9000), 'Again.', id || '.') AS text",
    )
    parts_df = (
        ConversationRepair().repair(turns_df).filter("conv_id = -1").orderBy("part")
    )
    audits = [audit for (audit,) in to_tuples(parts_df.select("audit"))]
    assert max(map(len, audits)) <= 512
    assert "".join(audits) == "K" * 8999 + "DD" + "K" * 999


def test_empty_input_returns_no_rows(spark):
    assert (
        build_repair_report(
            ConversationRepair().repair(create_turns_df(spark, []))
        ).count()
        == 0
    )
