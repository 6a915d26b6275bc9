"""Tests for the quality rules and learned ranker on synthetic text and corrupted copies of it."""

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import sketches
from tallyhouse.llm.measures import RATIOS
from tallyhouse.llm.quality_ranker import build_preference_pairs, score_quality
from tallyhouse.llm.quality_rules import RULES, drop_low_quality, evaluate_quality_rules
from tallyhouse.llm.tables import read_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support.tables import bag, to_tuples

LABEL_FIELDS = {"doc_id": pa.int64(), "quality": pa.int32()}
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def with_symbols(text):
    return text.replace(" ", " | ")


def stuttered(text):
    return " ".join(f"{word} {word}" for word in text.split())


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        *"ab#<é\n\n\r\t\x0b\x1c   ",
        "\U0001f600",
        "\N{NO-BREAK SPACE}",
        "a b c ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ] + make_edge_case_rows()
    vocab = [f"w{n}" for n in range(75)]
    boundary_cases = vocab[:49], vocab[:50], vocab + vocab[:25], vocab[:74] + vocab[:25]
    rows += [(1000 + n, " ".join(words)) for n, words in enumerate(boundary_cases)]
    results = evaluate_quality_rules(
        create_documents_df(spark, rows, clashing=True)
    ).toArrow()
    assert bag(results, "doc_id", *METRIC_COLUMNS) == Counter(
        (r[0], *reference_quality_metrics(r[1])) for r in rows
    )
    assert (True, True) not in bag(results, "base_failed", "kept")


def test_thresholds_are_per_group_with_language_fallback(spark):
    clean_rows = [(n, generate_text(n), "en", "web") for n in range(60)]
    tabular_rows = [
        (100 + n, with_symbols(generate_text(n)), "de", "tables") for n in range(30)
    ]
    fallback_rows = [(200, with_symbols(generate_text(1)), "de", None)]
    junk_rows = [
        (300 + n, with_symbols(generate_text(n)), "en", "web") for n in range(30)
    ]
    junk_rows += [
        (400, generate_text(1).upper(), "en", "tiny"),
        (None, generate_text(2).upper(), None, None),
    ]
    valid_rows = clean_rows + tabular_rows + fallback_rows
    docs_df = create_documents_df(
        spark, [*valid_rows, *junk_rows, (500, None)], clashing=True
    )
    expected_df = create_documents_df(spark, valid_rows, clashing=True)
    assert bag(drop_low_quality(docs_df)) == bag(expected_df)


def test_thresholds_differ_for_groups_with_same_median_and_different_spread(spark):
    def generate_mixed_case_text(seed, uppercase_percent):
        words = generate_text(seed, 400).lower().split()
        return " ".join(
            w.upper() if n % 100 < uppercase_percent else w for n, w in enumerate(words)
        )

    rows = [(n, generate_mixed_case_text(n, 20), "en", "steady") for n in range(100)]
    rows += [
        (100 + n, generate_mixed_case_text(n, 10 + n % 21), "en", "varied")
        for n in range(100)
    ]
    rows += [
        (200, generate_mixed_case_text("probe", 60), "en", source)
        for source in ("steady", "varied")
    ]
    filtered_df = drop_low_quality(create_documents_df(spark, rows))
    assert bag(filtered_df, "source") == {("steady",): 100, ("varied",): 101}


def test_rule_results_match_exact_quantiles_within_sketch_error(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    results = (
        evaluate_quality_rules(docs_df, tolerance=3)
        .join(docs_df, "doc_id")
        .where("NOT base_failed")
    )
    results = results.drop("text").toPandas()

    def exact_quantiles(values, levels):
        return np.quantile(values, levels, method="inverted_cdf")

    def blend_with_prior(values, group):
        levels = (np.arange(20) + 0.5) / 20
        lang_mask = results.lang == group.lang.iloc[0]
        lang_values = [*values[lang_mask], *exact_quantiles(values, levels)]
        return np.sqrt([*values[group.index], *exact_quantiles(lang_values, levels)])

    outcome_counts = Counter()
    for _, group in results.groupby(["lang", "source"]):
        must_pass, must_fail = True, False
        for _, numerator, denominator, has_lower_bound, min_count in RULES:
            ratios = results[numerator] / results[denominator]
            lower, median, upper = exact_quantiles(
                blend_with_prior(ratios, group), [0.25, 0.5, 0.75]
            )
            min_spread = exact_quantiles(
                blend_with_prior(min_count / results[denominator], group), 0.5
            )
            threshold = 3 * np.hypot(
                2 * min(median - lower, upper - median), min_spread
            )
            error = 7 * sketches.RELATIVE_ERROR * (upper + min_spread)
            distance = np.sqrt(ratios[group.index]) - median
            distance = distance.abs() if has_lower_bound else distance
            must_pass &= distance < threshold - error
            must_fail |= distance > threshold + error
        assert group.kept[must_pass].all() and not group.kept[must_fail].any()
        outcome_counts.update(fine=must_pass.sum(), broken=must_fail.sum())
    assert outcome_counts["broken"] > 50 and outcome_counts.total() > 0.9 * len(results)


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values_df = spark.range(1, 2001).selectExpr(
        "0 AS whole", "id % 7 AS part", "id * id / 1e3 AS x"
    )
    merged_df = sketches.merge(
        sketches.build_sketch(values_df, ["whole", "part"], col("x")), ["whole"]
    )
    assert bag(merged_df) == bag(sketches.build_sketch(values_df, ["whole"], col("x")))
    row = sketches.estimate_quantiles(
        merged_df, ["whole"], {"low": 0.1, "high": 0.75}
    ).first()
    assert (row.low, row.high) == pytest.approx((40, 2250), rel=sketches.RELATIVE_ERROR)


@pytest.fixture(scope="module")
def labelled():
    corruptions = [with_symbols, str.upper, stuttered]
    texts = [(n, generate_text(n, 20 + n % 90)) for n in range(400)]
    return [
        (n, text if n % 5 else corruptions[n % 3](text), n % 5 > 0) for n, text in texts
    ]


def test_ranker_is_accurate_on_held_out_documents_despite_label_noise(spark, labelled):
    train_labels = [
        (n, int(is_good) ^ (n % 41 == 1)) for n, _, is_good in labelled[:250]
    ]
    labels_df = table(
        spark,
        LABEL_FIELDS,
        [*train_labels, train_labels[0], (None, 1), (251, None), (77777, 0)],
    )
    rows = [row[:2] for row in labelled] + make_edge_case_rows()
    docs_df = create_documents_df(spark, rows, clashing=True)
    scored_rows = score_quality(docs_df, build_preference_pairs(labels_df)).collect()
    accepted = {row.doc_id: row.accepted for row in scored_rows}
    assert np.mean([accepted[n] == is_good for n, _, is_good in labelled[250:]]) >= 0.97
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= 0.7)
        for row in scored_rows
    )


def test_ranker_rejects_out_of_distribution_junk(spark, sample_dir):
    # These junk documents are synthetic.
    blob = base64.b64encode(random.Random(1).randbytes(3000)).decode()
    hashes = "\n".join(hashlib.md5(bytes([n])).hexdigest() for n in range(100))
    junk_df = create_documents_df(
        spark, list(zip(range(-5, 0), [blob, hashes, "a" * 5000, "", None]))
    )
    docs_df = read_table(spark, sample_dir, "documents").unionByName(junk_df)
    scored_df = score_quality(
        docs_df, build_preference_pairs(read_table(spark, sample_dir, "labels"))
    )
    assert bag(scored_df.where("doc_id < 0").selectExpr("score < 0.5")) == {(True,): 5}


def test_strengths_match_reference_bradley_terry_fit(spark, labelled):
    docs_df = create_documents_df(spark, [row[:2] for row in labelled])
    winners = np.array([n for n, _, is_good in labelled if is_good])
    losers = winners // 5 * 5
    pair_fields = {"winner": pa.int64(), "loser": pa.int64()}
    scored_df = score_quality(
        docs_df, table(spark, pair_fields, zip(winners, losers))
    ).orderBy("doc_id")

    counts = evaluate_quality_rules(docs_df).orderBy("doc_id").toPandas()
    ratios = [
        counts[a] / counts[b] for a, b in [*RATIOS.values(), ("n_stutters", "n_words")]
    ]
    metrics = np.column_stack([*np.sqrt(ratios), np.log1p(counts.n_words)])
    low, high = np.quantile(metrics[winners], [0.02, 0.98], axis=0)
    scaled = (metrics.clip(low, high) - low) / (high - low + 0.1)
    excess = (np.maximum(low - metrics, metrics - high) / (high - low + 0.1)).clip(0, 4)
    features = np.column_stack([scaled, excess / 4, excess.max(axis=1)])
    differences = features[winners] - features[losers]
    weights = np.zeros(features.shape[1])
    for _ in range(20_000):
        misrank_prob = 1 / (1 + np.exp(differences @ weights))
        weights += 0.2 * (misrank_prob @ differences / len(winners) - 0.01 * weights)
    expected = features @ weights - np.median(features @ weights)
    np.testing.assert_allclose(scored_df.toPandas().strength, expected, atol=1e-3)


def test_ranker_applies_quantile_cutoff(spark, labelled):
    prefer_longer_pairs = [(n + 30, n) for n in range(60)]
    preferences_df = table(
        spark, {"winner": pa.int64(), "loser": pa.int64()}, prefer_longer_pairs
    )
    scored_df = score_quality(
        create_documents_df(spark, [row[:2] for row in labelled]), preferences_df, 0.4
    )
    assert scored_df.where("NOT accepted").count() == pytest.approx(160, abs=8)


def test_non_empty_documents_tie_and_pass_without_preferences(spark):
    empty_pairs_df = build_preference_pairs(table(spark, LABEL_FIELDS, [(1, 1)]))
    scored_df = score_quality(
        create_documents_df(spark, [(1, generate_text(1)), (2, "###"), (3, None)]),
        empty_pairs_df,
    )
    first, second, null_text_row = to_tuples(
        scored_df.orderBy("doc_id"), "score", "accepted"
    )
    assert first == second and first[1]
    assert null_text_row == (0, False)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert evaluate_quality_rules(empty_df).count() == 0
    assert (
        score_quality(
            empty_df, build_preference_pairs(table(spark, LABEL_FIELDS, []))
        ).count()
        == 0
    )
