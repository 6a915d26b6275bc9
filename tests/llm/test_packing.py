"""Tests for tokenization and sequence packing on synthetic documents."""

import os
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from tallyhouse.llm.packing import best_two_fit, pack_sequences, sequences
from tallyhouse.llm.tokens import (
    DEFAULT_TOKENIZER,
    TOKEN_ID_DTYPE,
    CachingEncoder,
    tokenize_documents,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\n\t\r'aZ1.é日\x00\x1c\x7f\x85\xa0 ́",
    " ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text("utf-8")
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1)
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("added", ["red fox", AddedToken("red", rstrip=True)], ids=str)
def test_added_token_does_not_cross_text_boundaries(added):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    texts = ["red", " fox", " den"]
    tokenizer.add_tokens([added])
    ids, offsets = CachingEncoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def reference_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    bins = []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        free_space, candidates = capacity - sum(current_bin[:-1]), sorted(
            [*remaining, current_bin[-1]], reverse=True
        )
        pairs = [
            pair
            for pair in combinations(candidates, 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]
        if pairs and len(current_bin) > 1:
            current_bin[-1:] = max(pairs, key=lambda pair: (sum(pair), pair))
            remaining = sorted(
                (Counter(candidates) - Counter(current_bin[-2:])).elements(),
                reverse=True,
            )
        bins.append(current_bin)
    return bins


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9), max_size=7))
def test_best_two_fit_matches_reference_packing(histogram):
    bins = [
        layout.lengths
        for layout in best_two_fit(histogram, 24)
        for _ in range(layout.sequences)
    ]
    assert bins == reference_packing(Counter(histogram).elements(), 24)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert [
        layout.lengths for layout in best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)
    ] == [
        [5, 3, 2],
        [4, 4, 2],
    ]


def test_packed_sequences_preserve_all_document_tokens(spark, many_partitions):
    rows = [(n, generate_text(n, 3 * n)) for n in range(80)] + [
        (100 + n, "A copy.") for n in range(60)
    ]
    rows += [
        (200, " a" * 255),
        (201, " a" * 256),
        (202, " a" * 511),
    ] + make_edge_case_rows()
    packed_df = pack_sequences(
        tokenize_documents(
            create_documents_df(spark, rows, clashing=True), max_tokens=256
        ),
        256,
    )
    ids_by_sequence = {
        s.sequence_id: np.frombuffer(s.ids, TOKEN_ID_DTYPE)
        for s in sequences(packed_df).collect()
    }

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        ids = ids_by_sequence[row.sequence_id][row.offset : row.offset + row.length]
        actual[row.doc_id, row.piece, row.start, tuple(ids.tolist())] += 1

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for piece, end in enumerate(range(len(ids) % 256 or 256, len(ids) + 1, 256)):
            expected[
                doc_id, piece, max(end - 256, 0), ids[max(end - 256, 0) : end]
            ] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) <= 256
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 256 + 2


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces_df = spark.range(3).selectExpr(
        "id AS doc_id", "0 AS piece", "'x' AS rank", "'x' AS offset"
    )
    packed_df = pack_sequences(pieces_df.selectExpr("*", "2 AS length"), 4).select(
        "rank", "sequence_id", "offset"
    )
    assert sorted(map(tuple, packed_df.collect())) == [
        ("x", 0, 0),
        ("x", 0, 2),
        ("x", 1, 0),
    ]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_sequences(pieces_df.selectExpr("*", "nullif(doc_id * 4, 0) AS length"), 4)


def test_skewed_length_is_balanced_across_partitions(spark, many_partitions):
    pieces_df = spark.range(8000).selectExpr(
        "id AS doc_id", "0 AS piece", "4 AS length"
    )
    packed_rows = (
        pack_sequences(pieces_df, 4)
        .selectExpr("spark_partition_id() AS task", "sequence_id")
        .collect()
    )
    assert sorted(row.sequence_id for row in packed_rows) == list(range(8000))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        max(Counter(row.task for row in packed_rows).values())
        < 1.15 * 8000 / num_partitions
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sequences(
            pack_sequences(tokenize_documents(create_documents_df(spark, [])))
        ).count()
        == 0
    )
