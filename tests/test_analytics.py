"""Test approximations against exact results, and models against NumPy or held-out outcomes."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse import Inputs
from tallyhouse.analytics import estimates, outliers, segments
from tallyhouse.analytics.providers import compute_open_stake_exposure
from tallyhouse.analytics.sampling import draw_stratified_sample
from tallyhouse.queries import analytics
from tallyhouse.queries.statements import build_sql_statement
from tallyhouse.schemas import (
    BETS,
    DATE,
    ID,
    INPUT_SCHEMAS,
    TOTAL,
    WALLET_KEY_COLUMNS,
    columns,
)
from tests.support.example import EXAMPLE_TABLES
from tests.support.tables import (
    at,
    bag,
    create_df,
    parse_date,
    run_duckdb_sql,
    to_tuples,
    write_tables,
)

MEMBER_DAYS = columns(
    activity_date=DATE, member_id=ID, **dict.fromkeys(outliers.MEASURES, TOTAL)
)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def signed_log_transform(rows):
    amounts = np.array(rows, dtype=float)
    return np.sign(amounts) * np.log1p(np.abs(amounts))


def test_exposure_covers_every_hour_across_dst_transition(spark, example):
    rows = [
        (1, "ann", "Alpha", at("03-08 00:30"), at("03-08 04:00"), 5, 0, at("03-09"))
    ]
    bets_df = create_df(spark, BETS, rows)
    exposure_df = compute_open_stake_exposure(
        bets_df, example.catalog, parse_date("03-08"), parse_date("03-09")
    )
    assert sorted(to_tuples(exposure_df, "hour_mark")) == [
        (at(f"03-08 0{hour}"),) for hour in (1, 2, 3, 4)
    ]


def test_approx_active_players_within_five_percent(spark, data_dir):
    bets = run_duckdb_sql(
        data_dir,
        f"""SELECT payout_time::DATE AS day, wallet_product_id, player_name
            FROM bets JOIN ({build_sql_statement("build_game_map")}) USING (game_type)
            WHERE payout_time IS NOT NULL AND player_name IS NOT NULL""",
    )
    players = defaultdict(list)
    for day, product, player in to_tuples(bets):
        players[day, product].append(player)

    result = to_tuples(analytics.approx_active_players(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(
        (*k, len(v)) for k, v in players.items()
    )
    for day, product, _, daily_estimate, weekly_estimate in result:
        week = [
            players.get((day - timedelta(days_ago), product), [])
            for days_ago in range(7)
        ]
        for estimate, names in (
            (daily_estimate, set(week[0])),
            (weekly_estimate, set().union(*week)),
        ):
            assert abs(estimate - len(names)) <= max(2, 0.05 * len(names))


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    games = run_duckdb_sql(
        data_dir,
        """SELECT game_type, list(stake ORDER BY stake), list(net_amount ORDER BY net_amount)
           FROM bets WHERE game_type IS NOT NULL AND stake + net_amount IS NOT NULL GROUP BY 1""",
    )
    sorted_values = {
        game: (stakes, stakes, nets, nets) for game, stakes, nets in to_tuples(games)
    }

    result = to_tuples(analytics.approx_bet_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (k, len(v[0])) for k, v in sorted_values.items()
    )
    for game, bet_count, *quantiles in result:
        for estimate, values, probability in zip(
            quantiles, sorted_values[game], (0.5, 0.99, 0.01, 0.99)
        ):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - probability * bet_count) <= 0.001 * bet_count + 1
                for rank in ranks
            )


def assert_heavy_hitters(result, counts):
    expected_total = counts.total()
    reported = {
        player: (estimate, total) for player, estimate, total in to_tuples(result)
    }
    assert {
        player for player, count in counts.items() if count >= 0.001 * expected_total
    } <= reported.keys()
    for player, (estimate, total) in reported.items():
        assert total == expected_total
        assert counts[player] >= 0.0005 * expected_total
        assert abs(estimate - counts[player]) <= 0.0005 * expected_total


def test_approx_heavy_players_finds_heavy_hitters(spark, data_dir):
    names = run_duckdb_sql(
        data_dir, "SELECT player_name FROM bets WHERE player_name IS NOT NULL"
    )
    counts = Counter(names["player_name"].to_pylist())
    assert_heavy_hitters(analytics.approx_heavy_players(spark, data_dir), counts)


@pytest.mark.parametrize("size", [0, 900_000])
def test_heavy_hitters_with_empty_input_or_cardinality_above_sketch_capacity(
    spark, size
):
    name_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id ELSE -2 - floor(sqrt(id % 160000)) END"
    bets_df = spark.range(size, numPartitions=3).selectExpr(
        f"string({name_expr}) AS player_name"
    )
    counts = Counter(bets_df.toArrow()["player_name"].to_pylist())
    assert_heavy_hitters(estimates.find_heavy_hitters(bets_df), counts)


def test_sample_draws_one_percent_of_each_stratum(spark, data_dir):
    def get_balance_band(closing):
        if closing is None:
            return "unknown"
        return "zero" if closing == 0 else "positive" if closing > 0 else "negative"

    balances = to_tuples(
        Inputs(spark, data_dir)["carried_balances"], *WALLET_KEY_COLUMNS, "closing"
    )
    stratum_sizes = Counter(
        (product, get_balance_band(closing)) for _, product, closing in balances
    )
    population = {
        (
            member,
            product,
            get_balance_band(closing),
            closing,
            stratum_sizes[product, get_balance_band(closing)],
        )
        for member, product, closing in balances
    }
    sample = to_tuples(analytics.wallet_audit_sample(spark, data_dir))
    assert len(population.intersection(sample)) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        k: math.ceil(n / 100) for k, n in stratum_sizes.items()
    }


def test_sample_is_unbiased_and_depends_only_on_seed(spark):
    wallets_df = spark.range(100_000).selectExpr(
        "id AS member_id", "1 AS product_id", "0 AS closing"
    )
    sample = bag(draw_stratified_sample(wallets_df, seed=1), "member_id")

    lower_half_count = sum(member < 50_000 for (member,) in sample)
    assert len(sample) == 1000
    assert abs(lower_half_count - 500) <= 3 * math.sqrt(1000)
    assert (
        bag(draw_stratified_sample(wallets_df.repartition(3), seed=1), "member_id")
        == sample
    )
    assert (
        len(bag(draw_stratified_sample(wallets_df, seed=2), "member_id") & sample) < 50
    )


def test_segments_are_compact_and_converged(spark, sample_dir):
    result = analytics.member_segments(spark, sample_dir).toArrow()
    sum_exprs = ", ".join(f"sum({name})" for name in segments.MEASURES)
    totals_sql = f"SELECT member_id, {sum_exprs} FROM ({build_sql_statement('member_days')}) GROUP BY 1"
    assert bag(result, "member_id", *segments.MEASURES) == bag(
        run_duckdb_sql(sample_dir, totals_sql)
    )

    points = signed_log_transform(to_tuples(result, *segments.MEASURES))
    labels = result["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * len(points) * points.var(
        axis=0
    ).sum()


@pytest.mark.parametrize("deposits", [[], [5], [5, 5, 0, 900, 0]])
def test_fewer_distinct_points_than_segments(spark, deposits):
    rows = [
        (parse_date("03-01"), member, deposit, 0, 0, 0, 0)
        for member, deposit in enumerate(deposits)
    ]
    result = segments.assign_member_segments(create_df(spark, MEMBER_DAYS, rows))
    pairs = set(to_tuples(result, "deposit", "segment"))
    assert len(pairs) == len({segment for _, segment in pairs}) == len(set(deposits))


def test_outlier_scores_are_mahalanobis_distances(spark, data_dir):
    member_days = to_tuples(
        run_duckdb_sql(data_dir, build_sql_statement("member_days")), *MEMBER_DAYS.names
    )
    baseline = signed_log_transform(
        [row[2:] for row in member_days if row[0] < parse_date("03-07")]
    )
    scored_rows = sorted(row for row in member_days if row[0] >= parse_date("03-07"))
    centered = signed_log_transform([row[2:] for row in scored_rows]) - baseline.mean(
        axis=0
    )
    precision = np.linalg.inv(np.cov(baseline.T, bias=True))
    expected = np.sqrt((centered @ precision * centered).sum(axis=1))

    result = sorted(to_tuples(analytics.gap_outlier_scores(spark, data_dir)))
    assert [row[:-1] for row in result] == scored_rows
    assert [row[-1] for row in result] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("earlier_days", [0, 1, 5, 40])
def test_outlier_score_is_null_when_covariance_is_singular_or_undefined(
    spark, earlier_days
):
    """Five or fewer points cannot span five dimensions; with 40 points, bonus is always zero."""
    amounts = np.random.default_rng(1).integers(1, 999, (earlier_days, 5))
    amounts[:, 2] *= earlier_days < 40
    rows = [
        (parse_date("03-01"), member, *row)
        for member, row in enumerate(amounts.tolist())
    ]
    member_days_df = create_df(
        spark, MEMBER_DAYS, [*rows, (parse_date("03-07"), 1, 1, 2, 3, 4, 5)]
    )
    assert to_tuples(
        outliers.compute_outlier_scores(member_days_df, parse_date("03-07")), "score"
    ) == [(None,)]


def test_risk_auc_meets_threshold_on_held_out_outcomes(spark, sample_dir):
    result = analytics.negative_wallet_risk(spark, sample_dir).toArrow()
    outcomes_sql = f"""
        SELECT member_id, product_id, bool_or(week.closing < 0)
        FROM carried_balances carried JOIN ({build_sql_statement("backfill_balances")}) week
            USING (member_id, product_id)
        WHERE coalesce(carried.closing, 0) >= 0 GROUP BY ALL"""
    assert bag(result, *WALLET_KEY_COLUMNS, "went_negative") == bag(
        run_duckdb_sql(sample_dir, outcomes_sql)
    )

    risk = pd.Series(result["risk"])
    went_negative = result["went_negative"].to_numpy()
    assert risk.between(0, 1).all()
    num_negative = went_negative.sum()
    num_non_negative = (~went_negative).sum()
    assert (
        risk.rank()[went_negative].mean() - (num_negative + 1) / 2
    ) / num_non_negative >= 0.8


def test_risk_has_no_data_leakage_from_prediction_week(
    spark, messy, messy_dir, tmp_path
):
    event_time_columns = {
        "bets": "payout_time",
        "account_log": "added_at",
        "daily_summary": "summary_date",
    }
    truncated_tables = dict(messy)
    for name, column in event_time_columns.items():
        index = INPUT_SCHEMAS[name].names.index(column)
        truncated_tables[name] = [
            row for row in messy[name] if not pd.Timestamp(row[index]) >= at("03-09")
        ]

    full_scores, truncated_scores = (
        sorted(
            to_tuples(
                analytics.negative_wallet_risk(spark, directory),
                *WALLET_KEY_COLUMNS,
                "risk",
            )
        )
        for directory in (messy_dir, write_tables(tmp_path, truncated_tables))
    )
    assert len({risk for *_, risk in full_scores}) > 1
    assert np.array(full_scores) == pytest.approx(np.array(truncated_scores), abs=1e-9)


def test_risk_uses_laplace_smoothing_when_no_wallet_went_negative(spark, example_dir):
    """Neither of the two captured wallets went negative, so the risk is (0 + 1) / (2 + 2)."""
    risk_df = analytics.negative_wallet_risk(spark, example_dir)
    num_non_negative = sum(
        closing >= 0 for *_, closing, _ in EXAMPLE_TABLES["carried_balances"]
    )
    assert bag(risk_df, "risk") == {(0.25,): num_non_negative}
