"""Tests for benchmark decontamination of synthetic documents."""

import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.decontamination import Decontaminator
from tests.llm.corpus import (
    benchmark,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import bag

PASSAGE = " ".join(f"w{n}" for n in range(13))
BENCHMARK_ITEMS = [
    (10, PASSAGE + " w13 w14"),
    (2, "before " + PASSAGE),
    (2, "before " + PASSAGE),
    (3, "Très SHORT, item"),
    (4, "la " * 20),
    (5, None),
    (6, "?!"),
    (None, "nameless"),
]
ROWS = [
    (1, f"Intro: {PASSAGE.upper().replace(' ', '_')}. Outro"),
    (2, PASSAGE + " x" * 247),
    (3, PASSAGE + " x" * 248),
    (4, PASSAGE.removesuffix(" w12")),
    (5, "très short item; TRÈS short item; nameless"),
    (6, "la " * 1000 + "nameless x " * 400),
]


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_contamination(text):
    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        ngram_size = min(13, len(item))
        ngrams = (
            {item[n : n + ngram_size] for n in range(len(item) - ngram_size + 1)}
            if item
            else ()
        )
        for n in (
            n for n in range(len(tokens)) if tokens[n : n + ngram_size] in ngrams
        ):
            matched_positions.update(range(n, n + ngram_size))
            matched_ids.add(item_id)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        tokens
    )
    return (
        len(tokens),
        len(matched_positions),
        tuple(sorted(matched_ids - {None})),
        is_contaminated,
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1000])
def test_report_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)
    fragments = [
        PASSAGE,
        "w13",
        "w14",
        "before",
        "la " * 7,
        "très short",
        "item",
        generate_text(1, 30),
    ]
    random_rows = [(100 + n, " ".join(rng.choices(fragments, k=8))) for n in range(100)]
    rows = ROWS + ROWS[:1] + random_rows + make_edge_case_rows()
    decontaminator = Decontaminator(
        benchmark(spark, BENCHMARK_ITEMS), broadcast_bytes=broadcast_bytes
    )
    report_df = decontaminator.report(
        create_documents_df(spark, rows, clashing=True)
    ).drop("spans")
    assert bag(report_df) == Counter(
        (row[0], *reference_contamination(row[1])) for row in rows
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs_df = create_documents_df(spark, ROWS + make_edge_case_rows(), clashing=True)
    clean_df = Decontaminator(benchmark(spark, BENCHMARK_ITEMS)).drop_documents(docs_df)
    assert bag(clean_df) == bag(
        create_documents_df(spark, ROWS[2:4] + make_edge_case_rows(), clashing=True)
    )


def test_removes_matched_passages_and_preserves_remaining_text(spark):
    docs_df = create_documents_df(
        spark, [ROWS[0], ROWS[4], (7, f"({PASSAGE})"), (8, None)], clashing=True
    )
    clean_df = Decontaminator(benchmark(spark, BENCHMARK_ITEMS)).cut_passages(docs_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert set(bag(clean_df, "doc_id", "text", "n_chars")) == {
        (1, "Intro: Outro", 12),
        (5, "TRÈS short item; ", 17),
        (7, "(", 1),
        (8, None, 0),
    }


def test_handles_long_document_with_match_at_every_other_word(spark):
    docs_df = create_documents_df(spark, [(1, "nameless x " * 150_000)])
    report_df = Decontaminator(benchmark(spark, BENCHMARK_ITEMS)).report(docs_df)
    assert report_df.selectExpr("n_words", "n_hit", "size(spans)").first() == (
        300_000,
        *[150_000] * 2,
    )


def test_shared_prefix_items_match_only_within_document_bounds(spark):
    words = PASSAGE.split()
    prefixes = [(n, " ".join(words[:n])) for n in range(1, 14)]
    report_df = Decontaminator(benchmark(spark, prefixes)).report(
        create_documents_df(spark, prefixes)
    )
    expected = {(n, n, tuple(range(1, n + 1))): 1 for n, _ in prefixes}
    assert bag(report_df, "doc_id", "n_hit", "item_ids") == expected


def test_handles_empty_inputs(spark):
    assert (
        Decontaminator(benchmark(spark, []))
        .drop_documents(create_documents_df(spark, ROWS))
        .count()
        == 6
    )
    assert (
        Decontaminator(benchmark(spark, BENCHMARK_ITEMS))
        .report(create_documents_df(spark, []))
        .count()
        == 0
    )
