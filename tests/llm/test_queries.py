"""Tests for the built-in queries against reference implementations on realistic sample data."""

import html
import re
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.llm import test_near_duplicates, test_quality, test_repeats
from tests.support.tables import assert_df_equal, bag, to_tuples


@pytest.fixture(scope="module")
def rows(sample_dir):
    return to_tuples(pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text")


def test_benchmark_contamination(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    assert_df_equal(queries.benchmark_contamination(spark, sample_dir), expected)


def test_near_duplicate_classes(spark, sample_dir, rows):
    classes_df = queries.near_duplicate_classes(spark, sample_dir)
    assert bag(classes_df) == test_near_duplicates.reference_near_duplicates(rows)


def test_repeated_passages(spark, sample_dir, rows):
    assert set(to_tuples(queries.repeated_passages(spark, sample_dir))) == {
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, kept_bytes in test_repeats.reference_remove_repeats(
            rows, 200
        )
    }


def test_document_licenses(spark, sample_dir, rows):
    licensed_df = queries.document_licenses(spark, sample_dir).where("licenses != ''")
    notice_pattern = re.compile(
        r"(?m)^.*((Licensed|licensed|Released) under|All rights reserved\.$)"
    )
    assert bag(licensed_df, "doc_id") == {
        (doc_id,): 1 for doc_id, text in rows if notice_pattern.search(text)
    }


def test_quality_scores_on_held_out_labels(spark, sample_dir):
    labels = dict(
        to_tuples(pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", "quality")
    )
    held_out = queries.quality_scores(spark, sample_dir).where("held_out").collect()
    assert (
        np.mean(
            [r.predicted == labels[r.doc_id] for r in held_out if r.doc_id in labels]
        )
        > 0.97
    )


def test_main_texts(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = to_tuples(pq.read_table(f"{sample_dir}/pages.parquet"), "page_id", "html")
    actual = to_tuples(
        queries.main_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert sorted(actual) == sorted(
        (n, extract_article(page), len(extract_article(page))) for n, page in pages
    )


def test_quality_verdicts(spark, sample_dir, rows):
    actual = bag(
        queries.quality_verdicts(spark, sample_dir),
        "doc_id",
        *test_quality.METRIC_COLUMNS,
    )
    assert actual == {
        (doc_id, *test_quality.reference_quality_metrics(text)): 1
        for doc_id, text in rows
    }


def test_packed_pieces_have_high_packing_efficiency(spark, sample_dir, rows):
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    assert set(pieces.doc_id) == {doc_id for doc_id, _ in rows}
    assert pieces.length.sum() / (2048 * pieces.sequence_id.nunique()) > 0.99
