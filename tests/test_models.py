"""Validate models and estimators against brute-force references or by holdout accuracy."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.builders import (
    make_bar,
    make_daily_closes,
    column,
    day,
    make_df,
    write_landing,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tickframe.analytics.duckdb_sql import VOLATILITIES_BY_EXCHANGE
from tickframe.analytics.ewma import compute_ewma_volatility
from tickframe.analytics.queries import approx_volatility_percentiles
from tickframe.models import (
    bands,
    duckdb_sql,
    factor,
    forecasts,
    lookalikes,
    queries,
    regimes,
)
from tickframe.operators.dedup import deduplicate_bars
from tickframe.operators.series import get_daily_closes
from tickframe.sources.landing import Landing

HISTORIES_SCHEMA = (
    "series_id STRING, days ARRAY<INT>, returns ARRAY<DOUBLE>, return_count BIGINT"
)


def load_returns_by_series(folder) -> dict[str, pd.Series]:
    returns = (
        run_duckdb_sql(duckdb_sql.DAILY_RETURNS, folder)
        .to_pandas()
        .set_index("trade_date")
    )
    return {series: rows["log_return"] for series, rows in returns.groupby("series_id")}


def make_histories_df(spark, vectors: np.ndarray):
    days = list(range(-5, vectors.shape[1] - 5))
    rows = [
        (f"S{n:04}", days, vector.tolist(), len(days))
        for n, vector in enumerate(vectors)
    ]
    return make_df(spark, HISTORIES_SCHEMA, rows)


def compute_first_pc_loadings(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    loadings = unit_vectors @ np.linalg.svd(unit_vectors, full_matrices=False)[2][0]
    return loadings * np.sign(loadings.sum())


def test_ewma_volatility_matches_recurrence_across_blocks(spark):
    prices = 100 * np.exp(np.random.default_rng(0).normal(0, 0.02, 1600).cumsum())
    variance, expected = None, []
    for squared_return in np.diff(np.log(prices)) ** 2:
        variance = (
            squared_return
            if variance is None
            else 0.5 * variance + 0.5 * squared_return
        )
        expected.append((252 * variance) ** 0.5)
    actual = column(
        compute_ewma_volatility(make_daily_closes(spark, A=prices), decay=0.5),
        "ewma_volatility",
    )
    assert actual[7:] == pytest.approx(expected[6:], rel=1e-9)


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    groups = {}
    for exchange, year, value in collect_sorted_rows(
        run_duckdb_sql(VOLATILITIES_BY_EXCHANGE, folder)
    ):
        groups.setdefault((exchange, year), []).append(value)
    rows = collect_sorted_rows(approx_volatility_percentiles(spark, folder))
    assert len(rows) == 6 * len(groups)
    for exchange, year, percentile, count, value in rows:
        values = np.sort(groups[exchange, year])
        ranks = np.flatnonzero(np.isclose(values, value, rtol=1e-9, atol=1e-12)) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.002 * count + 1


def test_outliers_match_iterative_sigma_clipping(spark, folder):
    expected = []
    for series, remaining in load_returns_by_series(folder).items():
        for iteration in range(1, len(remaining)):
            z_scores = (remaining - remaining.mean()) / remaining.std()
            outliers = z_scores[z_scores.abs() > 4]
            if outliers.empty:
                break
            expected += [
                (series, date, remaining[date], iteration, z)
                for date, z in outliers.items()
            ]
            remaining = remaining.drop(outliers.index)
    assert max(row[3] for row in expected) > 1
    assert_rows_equal(queries.clipped_return_outliers(spark, folder), expected)


def test_garch_fit_matches_reference_and_is_no_worse_than_grid_search(spark, folder):
    def evaluate_garch(returns, alpha, beta):
        long_run_variance = np.mean(returns**2)
        variance, loss = long_run_variance, 0
        for squared_return in returns**2:
            loss = loss + np.log(variance) + squared_return / variance
            variance = (
                (1 - alpha - beta) * long_run_variance
                + alpha * squared_return
                + beta * variance
            )
        return -loss / 2, np.sqrt(252 * variance)

    grid = np.array([(a / 50, b / 50) for a in range(50) for b in range(50 - a)]).T
    histories = {
        s: r.to_numpy()
        for s, r in load_returns_by_series(folder).items()
        if len(r) >= 250
    }
    rows = collect_sorted_rows(queries.fit_volatility_persistence(spark, folder))
    assert {row[:2] for row in rows} == {
        (s, len(r)) for s, r in histories.items() if r.any()
    }
    for series, _, alpha, beta, *results in rows:
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert results == pytest.approx(
            evaluate_garch(histories[series], alpha, beta), rel=1e-9
        )
        assert results[0] >= evaluate_garch(histories[series], *grid)[0].max() - 1e-6


def test_factor_loadings_match_svd(spark, folder):
    eligible = {
        s: r
        for s, r in load_returns_by_series(folder).items()
        if len(r) >= 60 and r.any()
    }
    loadings = compute_first_pc_loadings(pd.DataFrame(eligible).fillna(0).to_numpy().T)
    expected = [
        (s, len(r), loading) for (s, r), loading in zip(eligible.items(), loadings)
    ]
    assert_rows_equal(queries.market_factor_loadings(spark, folder), expected)


def test_factor_loadings_converge_when_basis_cannot_span_all_days(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 80)) * 0.3 - rng.normal(size=80)
    loadings = factor.compute_factor_loadings(
        make_histories_df(spark, vectors), max_cells=800
    )
    assert column(loadings, "loading", "series_id") == pytest.approx(
        compute_first_pc_loadings(vectors)
    )


def test_lookalike_pairs_match_reference_sql(spark, folder):
    pairs = queries.approx_lookalike_pairs(spark, folder)
    assert_matches_sql(pairs, duckdb_sql.ALL_LOOKALIKE_PAIRS, folder)


def test_lookalikes_handle_dense_cluster_chain_and_singletons(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=64) + rng.normal(size=(50, 64)) * 0.05
    plane = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
    angles = np.arange(10) * 0.3
    chain = np.column_stack([np.cos(angles), np.sin(angles)]) @ plane
    vectors = np.vstack([cluster, chain, rng.normal(size=(90, 64))])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    histories = make_histories_df(spark, vectors)

    edges = zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)))
    pairs = [
        (f"S{a:04}", f"S{b:04}", unit_vectors[a] @ unit_vectors[b]) for a, b in edges
    ]
    assert_rows_equal(lookalikes.find_lookalike_pairs(histories, tile_size=16), pairs)
    groups = [range(50), range(50, 60), *([n] for n in range(60, 150))]
    members = [
        (f"S{n:04}", f"S{group[0]:04}", len(group)) for group in groups for n in group
    ]
    assert_rows_equal(
        lookalikes.find_lookalike_groups(histories, tile_size=16), members
    )


def test_history_replication_factor_stays_bounded_as_series_count_grows(
    spark, monkeypatch
):
    original_compare = lookalikes._compare
    replication_factors = []

    def compare_spy(histories, assignments, *args):
        replication_factors.append(assignments.count() / histories.count())
        return original_compare(histories, assignments, *args)

    monkeypatch.setattr(lookalikes, "_compare", compare_spy)
    for num_pairs in (100, 400):
        vectors = np.random.default_rng(3).normal(size=(num_pairs, 64))
        groups = lookalikes.find_lookalike_groups(
            make_histories_df(spark, vectors.repeat(2, 0)), tile_size=8
        )
        assert_rows_equal(
            groups, [(f"S{n:04}", f"S{n - n % 2:04}", 2) for n in range(2 * num_pairs)]
        )
    assert replication_factors[1] < 1.5 * replication_factors[0]


def test_tiles_with_different_date_ranges_emit_each_pair_once(spark):
    vectors = 1 + np.random.default_rng(5).normal(size=(40, 140)) * 0.1
    rows = []
    for n, vector in enumerate(vectors):
        vector[:n] = vector[n + 100 :] = 0
        rows.append(
            (f"S{n:04}", list(range(n, n + 100)), vector[n : n + 100].tolist(), 100)
        )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)))
    pairs = [
        (f"S{a:04}", f"S{b:04}", unit_vectors[a] @ unit_vectors[b]) for a, b in edges
    ]
    assert_rows_equal(
        lookalikes.find_lookalike_pairs(
            make_df(spark, HISTORIES_SCHEMA, rows), tile_size=2
        ),
        pairs,
    )


def test_pairs_near_similarity_threshold_are_classified_correctly(spark, tmp_path):
    rng, rows = np.random.default_rng(4), []
    for pair in range(40):
        cosine = 0.95 + (1e-6 if pair % 2 else -1e-6)
        base, orthogonal = np.linalg.qr(rng.normal(pair / 20, 1, size=(70, 2)))[0].T
        for suffix, returns in (
            ("a", base),
            ("b", cosine * base + np.sqrt(1 - cosine**2) * orthogonal),
        ):
            prices = np.exp(np.append(0, returns.cumsum()))
            rows += [
                make_bar(len(rows) + n, f"{pair}{suffix}", day(n), p)
                for n, p in enumerate(prices)
            ]
    folder = write_landing(tmp_path, bars_raw=rows)
    matched = range(1, 40, 2)

    pairs = [(f"{pair}a", f"{pair}b", 0.950001) for pair in matched]
    assert_rows_equal(queries.approx_lookalike_pairs(spark, folder), pairs)
    groups = queries.lookalike_groups(spark, folder).where("group_size > 1")
    assert_rows_equal(
        groups,
        [(f"{pair}{suffix}", f"{pair}a", 2) for pair in matched for suffix in "ab"],
    )


def assert_valid_bands(bands_df, groups: dict):
    def segment_sse(sums, squares, start, end):
        return (
            squares[end]
            - squares[start]
            - (sums[end] - sums[start]) ** 2 / (end - start)
        )

    rows = collect_sorted_rows(bands_df)
    eligible = {
        key
        for key, values in groups.items()
        if len(values) >= 100 and len(set(values)) > 2
    }
    assert {row[:2] for row in rows} == {
        (key, band_no) for key in eligible for band_no in (1, 2, 3)
    }
    for key in eligible:
        values, group_bands = np.sort(groups[key]), [
            row[2:] for row in rows if row[0] == key
        ]
        segments = np.split(values, np.cumsum([band[0] for band in group_bands])[:-1])
        for band, segment in zip(group_bands, segments):
            assert band == pytest.approx(
                (len(segment), segment[0], segment[-1], segment.mean()), rel=1e-9
            )
        prefix_sums = [
            np.append(0, np.cumsum(values.astype(np.longdouble) ** n)) for n in (1, 2)
        ]
        size, min_sse = len(values), np.inf
        for split1 in range(1, size - 1):
            split2 = np.arange(split1 + 1, size)
            upper_sse = segment_sse(*prefix_sums, split1, split2) + segment_sse(
                *prefix_sums, split2, size
            )
            min_sse = min(
                min_sse, segment_sse(*prefix_sums, 0, split1) + upper_sse.min()
            )
        assert (
            sum(segment.var() * len(segment) for segment in segments)
            <= 1.05 * min_sse + 1e-15
        )


def test_volatility_bands_are_near_optimal(spark, awkward):
    groups = {}
    for exchange, _, value in collect_sorted_rows(
        run_duckdb_sql(VOLATILITIES_BY_EXCHANGE, awkward)
    ):
        if 0.01 <= value <= 1:
            groups.setdefault(exchange, []).append(value)
    assert_valid_bands(queries.learn_volatility_bands(spark, awkward), groups)


def test_refined_histogram_size_is_bounded_for_large_input(spark):
    cluster_center = F.when(F.col("id") % 2 == 0, 0.1).otherwise(0.9)
    values = spark.range(200_000).select(
        F.lit("X"), cluster_center + F.col("id") * 1e-12
    )
    histogram = bands.build_banded_histogram(values.toDF("exchange_id", "value"))
    assert 3 <= histogram.count() < 1000
    assert_rows_equal(histogram.agg(F.sum("members"), F.max("band_no")), [(200_000, 3)])


def test_fit_regimes_raises_when_not_converged(spark, awkward):
    bars = deduplicate_bars(Landing(spark, awkward).bars_raw())
    histories = regimes.build_signal_histories(
        bars.withColumn("cash_rate_target", F.lit(1.0))
    )
    with pytest.raises(ArithmeticError, match="converge"):
        regimes.fit_regimes(histories, max_steps=1)


def test_bands_refine_bins_for_concentrated_values(spark):
    rng = np.random.default_rng(3)
    groups = {
        "narrow": 0.2 + rng.random(300) * 1e-4,
        None: np.append(0.1 + rng.random(200) * 1e-4, 0.9 + rng.random(200) * 1e-5),
        "three values": [0.2, 0.200001, 0.200002] * 40,
        "two values": [0.2, 0.200001] * 60,
        "one value": [0.3] * 150,
        "too few": rng.random(99),
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    values = make_df(spark, "exchange_id STRING, value DOUBLE", rows)
    assert_valid_bands(bands.split_into_three_bands(values), groups)


def test_volatility_forecast_outperforms_naive_baseline(spark, sample, lake):
    bars = get_daily_closes(Landing(spark, sample).bars_raw())
    result = forecasts.forecast_volatility(bars, lake, queries.DEFAULT_CUTOFF)
    assert_matches_sql(
        result.drop("forecast_volatility"), duckdb_sql.VOLATILITY_OUTCOMES, sample
    )
    rows = result.toArrow().to_pandas()
    assert rows["forecast_volatility"].between(0, 10).all()
    model_mae = (rows["forecast_volatility"] - rows["actual_volatility"]).abs().mean()
    naive_mae = (rows["current_volatility"] - rows["actual_volatility"]).abs().mean()
    assert model_mae < 0.95 * naive_mae
    expected_report = (rows["actual_volatility"].count(), model_mae, naive_mae)
    assert_rows_equal(forecasts.forecast_report(lake).read(), [expected_report])


def test_red_classifier_meets_auc_and_calibration_targets(spark, sample, lake):
    bars = get_daily_closes(Landing(spark, sample).bars_raw())
    result = forecasts.predict_red(bars, lake, queries.DEFAULT_CUTOFF)
    assert_matches_sql(result.drop("red_probability"), duckdb_sql.RED_OUTCOMES, sample)
    rows = result.toArrow().to_pandas().dropna()
    is_red = rows["turned_red"].astype(bool)
    mean_rank = rows["red_probability"].rank()[is_red].mean()
    auc = (mean_rank - (is_red.sum() + 1) / 2) / (~is_red).sum()
    assert auc >= 0.78
    assert abs(rows["red_probability"].mean() - is_red.mean()) < 0.1
    assert forecasts.warning_report(lake).read().first().roc_area == pytest.approx(
        auc, abs=1e-3
    )


@pytest.mark.parametrize(
    "predict", [forecasts.forecast_volatility, forecasts.predict_red]
)
def test_predictions_have_no_lookahead_bias(spark, lake, predict):
    rng, cutoff = np.random.default_rng(4), day(150)
    returns = {f"S{n}": rng.normal(0, 0.01 + n / 1000, 200) for n in range(8)}
    bars = make_daily_closes(
        spark, **{name: np.exp(r.cumsum()) for name, r in returns.items()}
    )

    def predict_at_cutoff(input_df):
        result = predict(input_df, lake, cutoff).where(
            F.col("trade_date") == F.lit(cutoff)
        )
        return column(result, result.columns[-1], "series_id")

    expected = predict_at_cutoff(bars.where(F.col("trade_date") <= F.lit(cutoff)))
    assert expected and predict_at_cutoff(bars) == pytest.approx(expected, rel=1e-6)


def test_predictions_fall_back_to_baseline_without_training_data(spark, lake):
    bars = make_daily_closes(spark, A=[100.0, 101.0] * 10)
    cutoff = day(0) - datetime.timedelta(1)
    forecast = forecasts.forecast_volatility(bars, lake, cutoff)
    assert column(forecast, "forecast_volatility") == column(
        forecast, "current_volatility"
    )
    assert (
        column(forecasts.predict_red(bars, lake, cutoff), "red_probability")
        == [0.5] * 13
    )


def test_regimes_are_recovered_on_holdout_series(spark):
    rng = np.random.default_rng(5)
    rows = []
    true_regimes = {}
    for series_no in range(24):
        states = np.repeat(rng.permutation([0, 0, 0, 0, 1, 1, 1, 2]), 40)
        returns = rng.normal(0, 0.002 * (1 + series_no % 3) * 2.5**states)
        volumes = np.exp(rng.normal(8 + series_no % 5 + states * 0.4, 0.3))
        for n, (state, close, volume) in enumerate(
            zip(states, np.exp(returns.cumsum()), volumes)
        ):
            key = f"S{series_no:02}", day(n)
            rows.append((*key, close, int(volume) if n % 9 else None, "R", n // 99))
            true_regimes[key] = regimes.REGIMES[state]
    rows += [("Z-lonely", day(0), None, 0, None, None)]
    ddl = """series_id STRING, trade_date DATE, close_price DOUBLE, volume BIGINT, rate_id STRING,
        cash_rate_target DOUBLE"""
    histories = regimes.build_signal_histories(make_df(spark, ddl, rows))

    model = regimes.fit_regimes(histories.where("series_id < 'S16'"))
    labels = collect_sorted_rows(
        regimes.predict_regimes(histories.where("series_id >= 'S16'"), model)
    )
    assert len(labels) == 8 * 320 + 1
    assert all(1 / 3 <= row[3] <= 1 for row in labels)
    assert np.mean([true_regimes.get(row[:2]) == row[2] for row in labels]) > 0.9


def test_regimes_label_every_bar_and_are_ordered_by_volatility(spark, sample):
    labels = queries.hidden_market_regimes(spark, sample).toArrow()
    unlabelled_sql = "FROM bars_raw ANTI JOIN labelled USING (series_id, trade_date)"
    assert len(run_duckdb_sql(unlabelled_sql, sample, labelled=labels)) == 0
    ranking_sql = f"""SELECT regime FROM labelled NATURAL JOIN ({duckdb_sql.DAILY_RETURNS})
        GROUP BY ALL ORDER BY median(abs(log_return))"""
    assert run_duckdb_sql(ranking_sql, sample, labelled=labels)[
        "regime"
    ].to_pylist() == list(regimes.REGIMES)
