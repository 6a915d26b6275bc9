"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.tokens import DEFAULT_TOKENIZER, TOKEN_ID_DTYPE
from tests.llm.corpus import (
    benchmark,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import bag

BENCHMARK_ITEM = generate_text("test item", 30)


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(rows, work_dir=None):
        create_documents_df(spark, rows, clashing=True).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark(spark, [(1, BENCHMARK_ITEM)]).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return corpus_pipeline.run(spark, str(tmp_path), work_dir)

    return run_pipeline


def test_pipeline_applies_every_stage(run_on):
    clean_rows = [(n, generate_text(n, 200)) for n in range(20)]
    dirty_rows = [
        (100, generate_text("shouting").upper()),
        (101, clean_rows[0][1]),
        (102, clean_rows[1][1] + " Postscript."),
        (103, f"{generate_text('leak')} {BENCHMARK_ITEM}"),
        (104, f"{generate_text('private')} Write to nobody@example.com soon."),
    ]
    pieces = run_on(clean_rows + dirty_rows + make_edge_case_rows()).collect()
    doc_ids = sorted(row.doc_id or 0 for row in pieces if row.piece == 0)
    assert doc_ids == [0, 0, *range(20), 104, 9005, 9006, 9007, 9007]

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    token_ids = {
        row.doc_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)[:-1].tolist()
        for row in pieces
    }
    assert (
        tokenizer.decode(token_ids[104])
        == f"{generate_text('private')} Write to [EMAIL] soon."
    )
    assert [tokenizer.decode(token_ids[n]) for n, _ in clean_rows] == [
        text for _, text in clean_rows
    ]


def test_empty_corpus_returns_no_pieces(run_on):
    assert run_on([]).count() == 0


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_rules", range(4, 11)),
        ("near_duplicates", [0, 3, 4, 5, 6, 7, 9, 10]),
        ("decontamination", range(11)),
        ("pii_redaction", range(11)),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, staying):
    benchmark(spark, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    run_stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_rows = make_edge_case_rows()
    for rows, expected in [
        (edge_case_rows, [edge_case_rows[n] for n in staying]),
        ([], []),
    ]:
        docs_df = create_documents_df(spark, rows, clashing=True)
        result_df = run_stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        assert bag(result_df) == bag(
            create_documents_df(spark, expected, clashing=True)
        )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd rows", "none"])
def test_packing_stage_emits_one_first_piece_per_row(spark, rows):
    pieces_df = corpus_pipeline.packing(
        spark, create_documents_df(spark, rows, clashing=True), "unused"
    )
    assert bag(pieces_df.filter("piece = 0"), "doc_id") == Counter(
        row[:1] for row in rows
    )
    assert pieces_df.filter("doc_id IN (9001, 9002) AND length != 1").isEmpty()


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, run_on, tmp_path, monkeypatch
):
    stage_calls = []

    def passthrough_stage(spark, docs_df, data_dir):
        stage_calls.append("first")
        return docs_df

    def fail_once_stage(spark, docs_df, data_dir):
        stage_calls.append("second")
        return docs_df.filter(
            f"assert_true({len(stage_calls)} > 2, 'stop made up for the test') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", passthrough_stage), ("second", fail_once_stage)],
    )
    with pytest.raises(Exception, match="stop made up"):
        run_on([(1, "text")], f"{tmp_path}/work")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").count() == 1
    assert stage_calls == ["first", "second", "second"]
