"""Tests for analytics and quality checks on edge cases that generated data is unlikely to cover."""

import math

import numpy as np
import pytest

from tests.support.builders import (
    at,
    make_bar,
    make_daily_closes,
    column,
    day,
    decision,
    make_df,
    settings,
)
from tests.support.compare import assert_rows_equal
from tests.support.plans import count_output_rows
from tickframe import schemas
from tickframe.analytics import as_known, funding, markets, rate_impact, stress, trends
from tickframe.quality import audits, coverage
from tickframe.quality import bars as bar_checks


def test_watchlist_breaks_ties_by_code_point_and_excludes_stale_series(spark):
    volatile_closes = [100.0, 110.0] * 15
    series = {name: volatile_closes for name in ("b", "a", "Z", "é")}
    series |= {
        "week old": volatile_closes[:-7],
        "stopped": [100.0, 200.0] * 11,
        "calm": [100.0] * 30,
    }
    empty_instruments_df = make_df(spark, schemas.INSTRUMENTS, [])
    watchlist_df = stress.build_watchlist(
        make_daily_closes(spark, **series), empty_instruments_df, size=4
    )
    assert column(watchlist_df, "series_id", "watch_rank") == [
        "Z",
        "a",
        "b",
        "week old",
    ]


def test_beta_is_null_only_when_index_variance_is_zero(spark):
    rng = np.random.default_rng(0)
    index_returns = np.concatenate(
        [rng.normal(0, 0.01, 10), np.zeros(7), rng.normal(0, 0.01, 3)]
    )
    prices = {
        "I": np.exp(index_returns.cumsum()),
        "A": np.exp(2 * index_returns.cumsum()),
    }
    rows = [
        make_bar(0, name, day(n), close)
        for name in prices
        for n, close in enumerate(prices[name])
    ]
    betas_df = markets.compute_rolling_beta(
        make_df(spark, schemas.BARS_RAW, rows), "I", pairs=6, min_pairs=6
    )
    assert column(betas_df, "beta") == pytest.approx([2] * 9 + [None] * 2 + [2] * 3)
    assert column(betas_df, "correlation") == pytest.approx(
        [1] * 9 + [None] * 2 + [1] * 3
    )


def test_monthly_volume_is_null_on_overflow(spark):
    volumes = {"fits": [2**63 - 1, 5, -9], "overflows": [2**63 - 1, 5]}
    rows = [
        make_bar(0, s, day(n), 1.0, volume=v)
        for s in volumes
        for n, v in enumerate(volumes[s])
    ]
    monthly_df = trends.resample_monthly(make_df(spark, schemas.BARS_RAW, rows))
    assert column(monthly_df, "volume", "series_id") == [2**63 - 5, None]


def test_event_study_counts_rate_change_once_at_first_bar_within_a_week(spark):
    closes = [(0, 1.0), (10, 2.0), (11, 2.0)]
    bars_df = make_df(
        spark,
        schemas.BARS_RAW,
        [make_bar(0, "A", day(n), close) for n, close in closes],
    )
    rates = [
        decision(0, day(n), rate)
        for n, rate in [(1, 4.0), (2, 3.75), (3, 4.0), (4, 4.25)]
    ]
    study_df = rate_impact.run_event_study(
        bars_df,
        make_df(spark, schemas.RATES_RAW, rates),
        make_df(spark, schemas.INSTRUMENTS, [{"series_id": "A", "rate_id": "R"}]),
    )
    assert_rows_equal(
        study_df, [("Hike", 0, 2, math.log(2), math.log(2)), ("Hike", 1, 2, 0.0, 0.0)]
    )


def test_as_of_join_uses_only_decisions_and_corrections_available_at_fetch_time(spark):
    rates = [
        decision(1, day(-400), 1.0),
        decision(2, day(-200), 2.0, fetched_at=at(day(1), 20)),
        decision(3, day(-200), None, fetched_at=at(day(2))),
        decision(4, day(-200), 3.0, fetched_at=at(day(3))),
    ]
    bars_df = make_df(
        spark, schemas.BARS_RAW, [make_bar(n, "A", day(n), 1.0) for n in range(4)]
    )
    joined_df = as_known.join_rates_as_of_fetch_time(
        bars_df, make_df(spark, schemas.RATES_RAW, rates)
    )
    assert column(joined_df, "known_rate") == [1.0, 2.0, None, 3.0]
    assert column(joined_df, "is_restated") == [True, True, True, False]


def test_gaps_span_empty_months_and_ignore_bars_on_non_trading_days(spark):
    sessions = [
        ("X", day(n), at(day(n), 9), at(day(n), 16)) for n in range(200) if n % 7 < 5
    ]
    bars = [make_bar(0, "A", day(n), None) for n in (5, 30, 33, 140, 146)]
    gaps_df = coverage.missing_sessions(
        make_df(spark, schemas.BARS_RAW, bars),
        make_df(spark, schemas.INSTRUMENTS, [{"series_id": "A", "exchange_id": "X"}]),
        make_df(spark, schemas.TRADING_CALENDAR, sessions),
    )
    expected = [(7, 29, 17), (31, 137, 77), (141, 144, 4)]
    assert_rows_equal(
        gaps_df,
        [("A", "X", day(start), day(end), count) for start, end, count in expected],
    )


def test_price_spikes_flag_unit_errors_in_both_directions_but_not_splits(spark):
    bars_df = make_daily_closes(
        spark, UNIT=[2.0, 200.0, None, 2.0, 200.0], SPLIT=[100.0, 100.0, 10.0, 10.0]
    )
    spike_up = ("UNIT", day(1), 200.0, 2.0, 2.0, 100.0)
    spike_down = ("UNIT", day(3), 2.0, 200.0, 200.0, 0.01)
    assert_rows_equal(bar_checks.find_price_spikes(bars_df), [spike_up, spike_down])


@pytest.mark.parametrize("hours_apart", [0, 1])
def test_backfilled_rate_history_does_not_inflate_candidate_decisions(
    spark, hours_apart
):
    history = [
        decision(n, day(n - 2000), 1.0, fetched_at=at(day(100), n * hours_apart))
        for n in range(1500)
    ]
    bars_df = make_df(
        spark, schemas.BARS_RAW, [make_bar(n, "A", day(n), 1.0) for n in range(20)]
    )
    candidates_df = as_known.get_candidate_decisions(
        bars_df, make_df(spark, schemas.RATES_RAW, history)
    )
    assert_rows_equal(candidates_df.selectExpr("size(candidates)"), [(1,)])


def test_session_without_deliveries_reports_all_bars_missing(spark):
    sessions = [("X", day(n), at(day(n), 9), at(day(n), 16)) for n in range(5)]
    deliveries = [
        ("A", 0, 17),
        ("A", 1, 12),
        ("B", 1, 12),
        ("B", 1, 19),
        ("B", 1, 30),
        ("A", 3, 16),
    ]
    bars = [
        make_bar(0, series, day(n), 1.0, fetched_at=at(day(n), hour))
        for series, n, hour in deliveries
    ]
    latency_df = coverage.compute_delivery_latency(
        make_df(spark, schemas.BARS_RAW, bars),
        make_df(
            spark,
            schemas.INSTRUMENTS,
            [{"series_id": s, "exchange_id": "X"} for s in "AB"],
        ),
        make_df(spark, schemas.TRADING_CALENDAR, sessions),
        as_of=day(4),
    )
    expected = [
        (1, 0, 0, 0, 60.0),
        (0, 1, 1, 0, 180.0),
        (0, 0, 0, 2, None),
        (1, 0, 0, 1, 0.0),
    ]
    assert_rows_equal(
        latency_df, [("X", day(n), *metrics) for n, metrics in enumerate(expected)]
    )


def test_finds_dangling_ids_in_both_directions(spark):
    bars = [
        make_bar(1, "A", day(0), 1.0),
        *(make_bar(n, "B", day(n), 1.0, rate_id="Q") for n in (2, 3)),
    ]
    instruments = [
        {"series_id": "A", "exchange_id": "X", "rate_id": "R"},
        {"series_id": "IDLE", "exchange_id": "Y", "rate_id": "S"},
    ]
    dangling_df = audits.find_dangling_ids(
        make_df(spark, schemas.BARS_RAW, bars),
        make_df(spark, schemas.RATES_RAW, [decision(1, day(0), 4.0)]),
        make_df(spark, schemas.INSTRUMENTS, instruments),
        make_df(spark, schemas.TRADING_CALENDAR, [("X", day(0))]),
    )
    expected = [
        ("SERIES_NOT_LISTED", "B", 2),
        ("SERIES_WITHOUT_BARS", "IDLE", 1),
        ("RATE_WITHOUT_DECISIONS", "Q", 2),
        ("LISTED_RATE_WITHOUT_DECISIONS", "S", 1),
        ("EXCHANGE_WITHOUT_CALENDAR", "Y", 1),
    ]
    assert_rows_equal(dangling_df, expected)


def test_sector_stress_excludes_stale_series(spark):
    bars_df = make_daily_closes(
        spark, CALM=[100 + n / 100 for n in range(200)], STOPPED=[100.0, 50.0] * 20
    )
    instruments = [
        {"series_id": s, "exchange_id": "X", "sector": "Mining"}
        for s in ("CALM", "STOPPED")
    ]
    summary_df = markets.summarize_sectors(
        bars_df, make_df(spark, schemas.INSTRUMENTS, instruments)
    )
    assert_rows_equal(summary_df, [("X", "Mining", 1, 1, 1, 0, 0.0, 0.0)])


def test_volume_surge_requires_ten_prior_traded_days_and_triple_baseline_volume(spark):
    volumes = {
        "A": [100] * 10 + [0, None, 300],
        "B": [100] * 10 + [299],
        "C": [100] * 9 + [999],
    }
    rows = [
        make_bar(0, s, day(n), 1.0, volume=v)
        for s in volumes
        for n, v in enumerate(volumes[s])
    ]
    surges_df = trends.find_volume_surges(make_df(spark, schemas.BARS_RAW, rows))
    assert_rows_equal(surges_df, [("A", day(12), 300, 100.0, 3.0, 0.0)])


def test_funding_compounds_over_non_trading_days_at_daily_rates(spark):
    closes = [(0, 100.0), (2, 100.0), (3, None), (5, 110.0)]
    bars_df = make_df(
        spark,
        schemas.BARS_RAW,
        [make_bar(n, "A", day(n), close) for n, close in closes],
    )
    decisions = [(1, 36.5), (3, None), (4, 73.0), (5, 0.0)]
    rates_df = make_df(
        spark, schemas.RATES_RAW, [decision(n, day(n), rate) for n, rate in decisions]
    )
    result_df = funding.compute_net_returns(bars_df, rates_df)
    assert column(result_df, "funding_growth") == pytest.approx(
        [None, 1.001**2 * 1.002]
    )
    assert column(result_df, "net_index") == pytest.approx(
        [100, 110 / 1.001**2 / 1.002]
    )


def test_only_frozen_runs_are_aggregated(spark):
    rising_closes = [float(n) for n in range(200)]
    closes = [*[7.0] * 5, *rising_closes, *[None] * 6, *[2.0] * 4, None, *[2.0] * 7]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        runs_df = bar_checks.find_frozen_runs(make_daily_closes(spark, A=closes))
        assert max(count_output_rows(runs_df, "Aggregate")) == 2
    expected = [
        ("A", day(0), day(4), 5, 7.0, False),
        ("A", day(216), day(222), 7, 2.0, True),
    ]
    assert_rows_equal(runs_df, expected)
