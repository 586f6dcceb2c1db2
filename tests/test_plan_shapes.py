"""Tests for the physical plan properties that determine whether jobs scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.builders import day, decision, make_df, settings
from tests.support.plans import get_global_sort_keys, get_shuffled_columns
from tickframe import catalog, schemas
from tickframe.operators.frames import join_null_safe
from tickframe.operators.rates import with_policy_rate
from tickframe.plans.curate import curate
from tickframe.sources.landing import Landing

QUERIES = catalog.get_all_queries()
# Low-cardinality keys that are safe to sort in one task: angle buckets and probability steps.
BOUNDED_SORT_KEYS = {"slab", "step"}
# Simulate cluster scale: disable auto broadcast and make a hot key exceed the skew threshold.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with settings(spark, LARGE_SCALE_CONF):
        yield explain


@pytest.mark.parametrize("folder", ["awkward"], indirect=True)
@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_product_row_wise_udf_or_global_window(plans):
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    assert get_global_sort_keys(plans) <= BOUNDED_SORT_KEYS


def test_date_range_read_prunes_month_partitions(spark, lake, plan_of):
    rows = [{"series_id": "A", "trade_date": day(n)} for n in (0, 40, 80, 400)]
    lake.curated.overwrite(make_df(spark, schemas.CURATED, rows))
    range_df = lake.curated.read_between("trade_date", day(35), day(90))
    assert re.search(r"PartitionFilters: \[[^\]]*2024-02-01", plan_of(range_df))
    assert range_df.count() == 2


def test_curation_partially_deduplicates_bars_before_shuffle(spark, awkward, plan_of):
    landing = Landing(spark, awkward)
    plan = plan_of(curate(landing.bars_raw(), landing.rates_raw()))
    assert re.search(
        r"Exchange hashpartitioning\(series_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert len(re.findall(r"hashpartitioning\(series_id#\d+, \d+\)", plan)) == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_series_analyses_read_four_columns_and_shuffle_twice(spark, awkward, plan_of):
    plan = plan_of(QUERIES["status_episodes"](spark, awkward))
    assert (
        "struct<ingest_seq:bigint,series_id:string,trade_date:date,close_price:double>"
        in plan
    )
    assert "partial_max_by" in plan and plan.count("Exchange") == 2


def test_event_study_does_not_shuffle_nearby_returns(spark, awkward):
    with settings(spark, LARGE_SCALE_CONF):
        shuffles = get_shuffled_columns(
            QUERIES["rate_move_event_study"](spark, awkward)
        )
    assert not any("nearby" in columns for columns in shuffles)
    assert len([columns for columns in shuffles if "trade_date" in columns]) == 2


def test_filters_are_pushed_down_and_payload_columns_are_pruned(
    spark, awkward, plan_of
):
    assert "LessThan(trade_date,2025-10-17)" in plan_of(
        QUERIES["check_freshness"](spark, awkward)
    )
    failures_plan = plan_of(QUERIES["classify_fetch_failures"](spark, awkward))
    assert not re.search("html:|payload:|quotes:", failures_plan)


def test_merge_scans_only_affected_partitions(spark, lake, plan_of):
    rates = make_df(
        spark, schemas.RATES_RAW, [decision(n, day(n), 4.0) for n in (0, 400, 800)]
    )
    lake.rate_history.overwrite(rates)
    existing_df = lake.rate_history.read_partitions_of(rates.filter("ingest_seq = 400"))
    assert re.search(r"PartitionFilters: \[[^\]]*2025", plan_of(existing_df))


def test_each_page_is_parsed_once(spark, awkward, plan_of):
    assert (
        plan_of(QUERIES["audit_payloads"](spark, awkward)).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("folder", ["awkward"], indirect=True)
@pytest.mark.parametrize("name", ["ingest_rate_pages", "ingest_run", "full_refresh"])
def test_ingest_validates_pages_once_and_parses_selected_pages_once(plans):
    assert plans.count("ArrowEvalPython") == 2


def test_watchlist_applies_partial_top_n_before_shuffle(spark, awkward, plan_of):
    plan = plan_of(QUERIES["watchlist_top_volatility"](spark, awkward))
    assert re.search(r"WindowGroupLimit \[exchange_id.*10, Partial", plan)


@pytest.mark.parametrize("join", ["as of", "aggregate lookup"])
def test_skewed_rate_key_is_split_across_tasks(spark, plan_of, join):
    bars = spark.range(0, 200_000, numPartitions=8).select(
        F.xxhash64("id").alias("volume"),
        F.when(F.col("id") % 9 > 0, "R")
        .otherwise(F.hex(F.col("id") % 500))
        .alias("rate_id"),
        F.date_add(F.lit(day(0)), (F.col("id") % 20).cast("int")).alias("trade_date"),
    )
    if join == "as of":
        joined = with_policy_rate(
            bars, make_df(spark, schemas.RATES_RAW, [decision(1, day(0), 4.0)])
        )
    else:
        joined = join_null_safe(
            bars, bars.groupBy("rate_id").count(), ["rate_id"], "left"
        )
    assert len(joined.toArrow()) == 200_000
    assert "skew=true" in plan_of(joined)
