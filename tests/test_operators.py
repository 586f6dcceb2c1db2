"""Test DataFrame operators against hand-computed cases and brute-force references."""

import math
import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support.builders import (
    make_bar,
    make_daily_closes,
    column,
    day,
    decision,
    make_df,
    settings,
)
from tests.support.compare import assert_rows_equal
from tickframe import schemas
from tickframe.operators import series
from tickframe.operators.asof import asof_join
from tickframe.operators.components import connected_components
from tickframe.operators.dedup import deduplicate_bars
from tickframe.operators.quantiles import exact_median
from tickframe.operators.rates import with_policy_rate
from tickframe.operators.sequences import ChunkedOrder, chunked_fetch_order


@pytest.mark.parametrize("dropped", [[], ["rate_id"]], ids=["sorted", "hashed"])
def test_deduplicate_keeps_latest_record_even_with_null_close(spark, dropped):
    closes = [(1, 100.0), (2, 101.0), (2, 102.0), (1, None), (3, math.inf)]
    rows = [
        make_bar(seq, "A", day(date), close) for seq, (date, close) in enumerate(closes)
    ]
    bars = deduplicate_bars(
        make_df(spark, schemas.BARS_RAW, rows[::-1] * 2).drop(*dropped)
    )
    assert column(bars, "close_price") == [None, 102.0, None]


def test_rolling_mean_uses_row_window_and_requires_min_non_null_closes(spark):
    closes = [float(close) for close in range(1, 26)]
    means = column(
        series.with_rolling_mean(make_daily_closes(spark, A=closes)), "rolling_avg_20d"
    )
    assert means[:10] == [None] * 9 + [5.5]
    assert (means[19], means[24]) == (10.5, 15.5)

    closes[4] = None
    means = column(
        series.with_rolling_mean(make_daily_closes(spark, A=closes)), "rolling_avg_20d"
    )
    assert (means[9], means[10], means[19]) == (None, 6.1, 205 / 19)


def test_volatility_is_null_before_eighth_bar(spark):
    bars = series.with_volatility(make_daily_closes(spark, A=[100.0, 110.0] * 8))
    values = column(bars, "volatility_14d_ann")
    assert values[:7] == [None] * 7
    assert (values[7], values[14]) == pytest.approx((1.617467387, 1.570116585))


def test_log_return_requires_finite_positive_price_ratio(spark):
    bars = series.with_returns(
        make_daily_closes(spark, A=[100.0, 0.0, 100.0, None, 100.0, -5.0, -10.0])
    )
    assert column(bars, "log_return") == [None] * 6 + [pytest.approx(math.log(2))]


def test_recent_days_filter_is_relative_to_latest_bar_per_series(spark):
    recent_df = series.filter_recent_days(
        make_daily_closes(spark, LONG=[1.0] * 99 + [None], SHORT=[1.0] * 5)
    )
    assert_rows_equal(
        recent_df.groupBy("series_id").count(), [("LONG", 91), ("SHORT", 5)]
    )


@pytest.mark.parametrize("carry", [False, True])
def test_policy_rate_and_monthly_change_are_point_in_time_correct(spark, carry):
    decisions = {
        "01-10": 4,
        "02-07": 4.25,
        "02-21": 4.5,
        "04-03": 4.25,
        "05-08": 4,
        "05-20": None,
    }
    # Per bar: (rate, monthly change, monthly change with forward fill). March has no decisions.
    expected = {
        "01-09": (None, None, None),
        "01-10": (4.0, None, None),
        "02-28": (4.5, None, None),
        "02-29": (4.5, 50.0, 50.0),
        "03-28": (4.5, 50.0, 50.0),
        "04-02": (4.5, None, 0.0),
        "05-21": (None, None, -25.0),
        "05-31": (None, -25.0, -25.0),
        "09-02": (None, -25.0, -25.0),
    }
    rates = [decision(0, day(f"2024-{date}"), rate) for date, rate in decisions.items()]
    bars = make_df(
        spark,
        schemas.BARS_RAW,
        [make_bar(0, "A", day(f"2024-{d}"), 1.0) for d in expected],
    )
    joined = with_policy_rate(
        bars, make_df(spark, schemas.RATES_RAW, rates), carry=carry
    )
    assert_rows_equal(
        joined.select("trade_date", "cash_rate_target", "rate_mom_change_bps"),
        [
            (day(f"2024-{date}"), row[0], row[1 + carry])
            for date, row in expected.items()
        ],
    )


def test_asof_join_matches_brute_force_and_keeps_all_left_rows(spark):
    rng = random.Random(2)
    updates = {
        (rng.choice("ab"), day(rng.randrange(300))): n if n % 2 else None
        for n in range(90)
    }
    left_rows = [
        (rng.choice(["a", "b", "c", None]), day(rng.randint(-40, 400)))
        for _ in range(900)
    ]

    def get_value_as_of(key, date):
        candidates = [
            update for update in updates if update[0] == key and update[1] <= date
        ]
        return updates[max(candidates)] if candidates else None

    timeline = make_df(
        spark,
        "k STRING, d DATE, v INT",
        [(*update, v) for update, v in updates.items()],
    )
    joined = asof_join(
        make_df(spark, "k STRING, d DATE", left_rows), [timeline], "k", "d"
    )
    assert_rows_equal(joined, [(*row, get_value_as_of(*row)) for row in left_rows])


@pytest.mark.parametrize("chunk_size", [1, 7, 10_000])
def test_chunked_order_matches_unchunked_window(spark, chunk_size):
    rng, rows, expected = random.Random(3), [], []
    for key, count in {"hot": 300, "pair": 2, "single": 1}.items():
        positions = sorted(rng.sample(range(-400, 400), count))
        values = [rng.randint(-9, 9) for _ in positions]
        rows += zip([key] * count, positions, values)
        window_results = zip(
            [None, *values], accumulate(values), accumulate(values, max)
        )
        expected += [
            (key, position, *results)
            for position, results in zip(positions, window_results)
        ]

    order = ChunkedOrder(["key"], ["place"], F.floor(F.col("place") / chunk_size))
    result = order.with_previous(
        make_df(spark, "key STRING, place INT, value INT", rows), "value"
    )
    result = order.with_running_sum(result, "sum", F.col("value"))
    result = order.with_running_max(result, "max", F.col("value"))
    assert_rows_equal(
        result.select("key", "place", "previous.value", "sum", "max"), expected
    )


def test_fetches_with_same_timestamp_are_split_across_chunks(spark):
    skewed_df = spark.range(8000).selectExpr(
        "'A' key", "now() fetched_at", "id fetch_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chunk_sizes = (
            chunked_fetch_order("key").chunked(skewed_df).groupBy("_chunk").count()
        )
        lagged_df = chunked_fetch_order("key").with_previous(skewed_df, "fetch_id")
    assert max(column(chunk_sizes, "count", "_chunk")) < 2000
    assert lagged_df.filter("previous.fetch_id = fetch_id - 1").count() == 7999


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(4)
    groups = {
        str(size): [rng.random() for _ in range(size)]
        for size in (*range(1, 70), 30_001)
    }
    groups |= {
        None: [1.0, 2.0],
        "ties": [1.0] * 5_000 + [3.0] * 5_000,
        "sorted": range(60_000),
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    values = make_df(
        spark, "key STRING, value DOUBLE", rows + [("only nulls", None)]
    ).repartition(7)
    medians = exact_median(values, ["key"], "value", "median", accuracy)
    assert_rows_equal(
        medians,
        [(key, float(statistics.median(group))) for key, group in groups.items()],
    )


def test_connected_components_resolves_long_chains_across_partitions(spark):
    rng = random.Random(5)
    chain = [f"c{n}" for n in rng.sample(range(900), 900)]
    star = [f"s{n}" for n in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        ("😀", "\uffee"),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = connected_components(make_df(spark, "a STRING, b STRING", edges * 2))
    groups = (chain, star, ["😀", "\uffee"])
    assert_rows_equal(
        roots, [(node, min(group)) for group in groups for node in sorted(group)[1:]]
    )
