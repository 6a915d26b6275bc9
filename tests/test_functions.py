"""Test edge cases of the column expressions."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions import clock, labels
from tallyhouse.functions.text import lower_case, normalize_text
from tests.support.tables import at, parse_date, to_tuples


def evaluate(spark, *expressions):
    aliased_columns = (
        expression.alias(f"c{index}") for index, expression in enumerate(expressions)
    )
    return to_tuples(spark.range(1).select(*aliased_columns))[0]


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_time = clock.instant(at("03-08 02:40:00.000001"))
    assert evaluate(
        spark,
        clock.abs_diff_micros(clock.instant(parse_date("03-08")), dst_gap_time),
        clock.floor_time(dst_gap_time, timedelta(minutes=30)),
        clock.end_of_previous_day(lit(parse_date("03-09"))),
    ) == (9_600_000_001, at("03-08 02:30"), at("03-08 23:59:59"))


def test_floor_time_rounds_down_before_epoch(spark):
    floored = clock.floor_time(
        clock.instant(datetime(1969, 12, 31, 23, 59)), clock.HOUR
    )
    assert evaluate(spark, floored) == (datetime(1969, 12, 31, 23),)


@pytest.mark.parametrize(
    "edges", [[], ["03-01"], ["03-01", "03-01"], ["03-02", "03-01"]]
)
def test_slice_bounds_requires_strictly_increasing_edges(edges):
    with pytest.raises(ValueError, match="rising"):
        clock.slice_bounds([parse_date(edge) for edge in edges])


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        clock.date_range(parse_date("03-02"), parse_date("03-01"))


def test_lower_case_follows_unicode(spark):
    texts = ["PLAIN I", "ÉI", "İ", "ΟΔΟΣ", "\N{KELVIN SIGN}", "雲A", ""]
    assert evaluate(spark, *(lower_case(lit(text)) for text in texts)) == tuple(
        text.lower() for text in texts
    )


def test_normalize_text_trims_only_spaces(spark):
    assert evaluate(spark, normalize_text(lit("  \tAnn  "))) == ("\tann",)


@pytest.mark.parametrize(
    ("label", "meaning"),
    [
        ("main to alpha", ("in", "alpha")),
        ("émber to main", ("out", "émber")),
        ("main to x to main", ("in", "x to main")),
        ("main to ", ("in", "")),
        ("alpha to main\n", (None, None)),
        ("remain to alpha", (None, None)),
        ("Main to alpha", (None, None)),
    ],
)
def test_transfer_label_parsing_is_anchored_and_case_sensitive(spark, label, meaning):
    parsers = (labels.transfer_direction, labels.transfer_wallet_key)
    assert evaluate(spark, *(parse(lit(label)) for parse in parsers)) == meaning
