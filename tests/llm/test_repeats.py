"""Tests for substring deduplication on synthetic documents against a brute-force count of byte windows."""

import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.anchors import extract_fragments
from tallyhouse.llm.batches import to_byte_buffers
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.suffixes import lcp_from_bwt, sort_suffixes
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

SHARDS_STRATEGY = st.lists(
    st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=5
)


def reference_remove_repeats(rows, window_size):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[n : n + window_size]
        for text in texts
        for n in range(len(text) - window_size + 1)
    )
    result = Counter()
    for row, text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for n in range(len(text) - window_size + 1):
            if window_counts[text[n : n + window_size]] > 1:
                repeat_mask[n : n + window_size] = True
        n_spans = sum(is_repeat for is_repeat, _ in groupby(repeat_mask))
        result[
            row[0],
            len(text),
            n_spans,
            np.frombuffer(text, np.uint8)[~repeat_mask].tobytes(),
        ] += 1
    return result


def collect_results(cleaned_df):
    return Counter(
        (r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in cleaned_df.collect()
    )


@settings(deadline=None)
@given(SHARDS_STRATEGY, st.integers(1, 30))
def test_suffix_array_and_lcp_match_brute_force(texts, max_lcp):
    symbols = np.array([symbol for text in texts for symbol in (*text, 0)], np.int16)
    sort_keys = [
        (symbol, 0 if symbol else position)
        for position, symbol in enumerate(symbols.tolist())
    ]
    expected_order = sorted(range(len(sort_keys)), key=lambda start: sort_keys[start:])
    expected_lcp = [
        len(os.path.commonprefix([sort_keys[a:], sort_keys[b:]]))
        for a, b in pairwise(expected_order)
    ]
    suffix_array, _ = sort_suffixes(symbols)
    assert suffix_array.tolist() == expected_order
    assert lcp_from_bwt(symbols[suffix_array - 1], max_lcp).tolist() == [
        0,
        *np.minimum(expected_lcp, max_lcp),
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=60), max_size=4), st.integers(1, 12))
def test_each_window_is_in_one_fragment_and_determines_its_anchor(texts, width):
    data, offsets = to_byte_buffers(pa.array(texts, pa.string()))
    window_starts, anchor_by_window = [], {}
    for block in extract_fragments(data, offsets, 12, width):
        for fragment_start, size, anchor in zip(block.start, block.size, block.anchor):
            for start in range(fragment_start, fragment_start + size - 11):
                window_starts.append(start)
                assert (
                    anchor_by_window.setdefault(
                        data[start : start + 12].tobytes(), anchor
                    )
                    == anchor
                )
    assert window_starts == [
        n
        for text_start, text_end in pairwise(offsets)
        for n in range(text_start, text_end - 11)
    ]


def test_default_window_size_matches_reference(spark):
    exact, short, split = (
        generate_text(n, 100).encode("ascii", "ignore").decode() for n in range(3)
    )
    texts = [
        *(
            f"<{exact[:200]}>",
            f"({exact[:200]})",
            f"<{short[:199]}>",
            f"({short[:199]})",
        ),
        *(split, split[:150], split[150:300]),
        *(
            "a" * 200,
            "b" * 201,
            "cd" * 50_000,
            generate_text("twice") + "|" + generate_text("twice"),
        ),
        *("é" + generate_text("half a letter"), "©" + generate_text("half a letter")),
        *(
            generate_text("left"),
            generate_text("right"),
            generate_text("left") + generate_text("right"),
        ),
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    assert collect_results(
        remove_repeats(create_documents_df(spark, rows, clashing=True))
    ) == reference_remove_repeats(rows, 200)


@pytest.mark.parametrize("max_variants", [2048, 2])
def test_splitting_skewed_anchors_does_not_change_result(spark, max_variants):
    rng = random.Random(1)

    def random_text(max_length):
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    rows = [
        (n, random_text(40) + "a stock phrase of some length" + random_text(40))
        for n in range(150)
    ]
    rows += [(1000 + n, random_text(9) * 9) for n in range(40)] + rows[:5]
    assert collect_results(
        remove_repeats(create_documents_df(spark, rows), 36, max_variants)
    ) == reference_remove_repeats(rows, 36)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0
