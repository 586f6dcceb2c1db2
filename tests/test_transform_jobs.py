"""Tests for transform job output after reruns, restarts and late-arriving data."""

import csv
import datetime

import pytest
from pyspark.sql import functions as F

from tests.support.builders import (
    at,
    make_bar,
    list_data_files,
    day,
    decision,
    make_df,
    write_landing,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tickframe import schemas
from tickframe.operators.dedup import deduplicate_bars, deduplicate_rates
from tickframe.plans import curate, dashboard, duckdb_sql, incremental, merges
from tickframe.plans.adjustments import adjust_bars
from tickframe.plans.rate_versions import update_rate_versions
from tickframe.plans.scheduled import run_scheduled
from tickframe.plans.staged import StagedTransform, IncompleteStageError
from tickframe.quality.duckdb_sql import AUDIT_DUPLICATE_DATES
from tickframe.sources.landing import Landing


@pytest.fixture
def landing(spark, awkward) -> Landing:
    return Landing(spark, awkward)


def test_transform_logs_duplicates_and_overwrites_existing_data(spark, landing, lake):
    stale_bars = make_df(
        spark, schemas.BARS_RAW, [make_bar(1, "GONE", day("2019-01-01"), 1.0)]
    )
    curate.run_transform(stale_bars, landing.rates_raw().limit(0), lake)
    curate.run_transform(landing.bars_raw().repartition(5), landing.rates_raw(), lake)

    assert_matches_sql(lake.curated.read(), duckdb_sql.CURATE_DAILY, landing.folder)
    events = lake.quality_log.read().select("subject_id", "event_type", "detail")
    expected_sql = (
        f"SELECT subject_id, event_type, detail FROM ({AUDIT_DUPLICATE_DATES})"
    )
    assert_matches_sql(events, expected_sql, landing.folder)


def test_curated_rows_are_independent_of_later_bars_and_other_series(landing):
    in_subset = (F.col("trade_date") < "2025-01-01") & (F.col("series_id") != "AAA")
    bars = landing.bars_raw()
    rates = landing.rates_raw()
    expected = collect_sorted_rows(curate.curate(bars, rates).filter(in_subset))
    assert_rows_equal(curate.curate(bars.filter(in_subset), rates), expected)


def test_rate_alert_is_suppressed_by_later_zero_but_not_by_later_null(spark):
    changes = {
        "ZERO": {0: 50.0, 1: 0.0},
        "NULL": {0: -24.999999999999957, 90: None},
        "OLD": {0: 50.0, 91: None},
    }
    rows = [
        {
            "series_id": series,
            "rate_id": "R",
            "trade_date": day(n),
            "rate_mom_change_bps": change,
        }
        for series, by_day in changes.items()
        for n, change in by_day.items()
    ]
    alerts = dashboard.rate_alerts(make_df(spark, schemas.CURATED, rows))
    assert_rows_equal(
        alerts, [("NULL", day(0), "R", None, -25.0, "Cut", "R Cut 25bps")]
    )


def test_rate_decision_after_long_gap_updates_earlier_bars(spark, lake):
    days = [day("2024-01-20"), day("2024-03-15"), day("2024-04-15")]
    bars = make_df(
        spark,
        schemas.BARS_RAW,
        [make_bar(n, "A", date, 1.0) for n, date in enumerate(days)],
    )
    rates = [decision(1, day("2024-01-10"), 4.0), decision(2, day("2024-02-10"), 4.5)]
    incremental.build_curated(bars, make_df(spark, schemas.RATES_RAW, rates), lake)
    march_files = list_data_files(lake.curated, "year=2024/month=3")

    # This decision has the oldest fetched_at, so only its ingest_seq identifies it as new.
    rates.append(decision(3, day("2024-06-10"), 5.0, fetched_at=at("2024-01-01")))
    all_rates = make_df(spark, schemas.RATES_RAW, rates)
    changes = incremental.update_curated(bars, all_rates, lake)

    actual = changes.select("trade_date", "rate_mom_change_bps", "merge_action")
    assert_rows_equal(actual, [(day("2024-04-15"), None, "UPDATED")])
    assert list_data_files(lake.curated, "year=2024/month=3") == march_files


def test_revision_reads_and_rewrites_only_months_within_19_bars(spark, lake):
    days = [*range(150), *range(400, 600)]
    rows = [make_bar(n, "A", day(n), 1.0 + n % 7) for n in days]
    rates = make_df(spark, schemas.RATES_RAW, [decision(1, day(0), 4.0)])
    incremental.build_curated(make_df(spark, schemas.BARS_RAW, rows), rates, lake)
    files_before = list_data_files(lake.curated)
    out_of_range_files = [
        path for path in files_before if path.parent.name in ("month=1", "month=6")
    ]
    contents = {path: path.read_bytes() for path in out_of_range_files}
    for path in out_of_range_files:
        path.write_bytes(b"made unreadable for the test")

    revised_bars = make_df(
        spark, schemas.BARS_RAW, [*rows, make_bar(999, "A", day(145), 50.0)]
    )
    assert incremental.update_curated(revised_bars, rates, lake).count() == 20
    rewritten_partitions = {
        path.parent.name for path in files_before - list_data_files(lake.curated)
    }
    assert rewritten_partitions == {"month=5", "month=2"}

    for path, content in contents.items():
        path.write_bytes(content)
    assert_rows_equal(
        lake.curated.read(), collect_sorted_rows(curate.curate(revised_bars, rates))
    )


def test_scheduled_run_covers_lookback_window_ending_on_run_date(spark, lake, tmp_path):
    today = datetime.datetime.now(datetime.UTC).date()
    recent_date = today - datetime.timedelta(3)
    tables = {
        "bars_raw": [
            make_bar(1, "A", day(0), None),
            make_bar(2, "A", recent_date, 2.0),
        ],
        "instruments": [{"series_id": "A"}],
    }
    landing = Landing(spark, write_landing(tmp_path / "landing", **tables))
    run_scheduled(landing, lake, at(day(5), 6))
    assert_rows_equal(
        lake.quality_log.read().select("timestamp_utc"), [(at(day(5), 6),)]
    )

    assert run_scheduled(landing, lake).first().as_of_date >= today
    for table in (
        lake.bar_deliveries,
        lake.curated,
        lake.trend_series,
        lake.status_snapshot,
    ):
        assert_rows_equal(table.read().select("trade_date"), [(recent_date,)])


def test_dashboard_reads_curated_csv_files_in_any_column_order(lake, tmp_path):
    base_row = {"series_id": 'A,"', "rate_id": "R", "rate_mom_change_bps": 25.0}
    folder = tmp_path / "curated"
    folder.mkdir()
    for n, columns in enumerate(
        [schemas.CURATED_COLUMNS, schemas.CURATED_COLUMNS[::-1]]
    ):
        with (folder / f"{n}.csv").open("w", newline="") as file:
            writer = csv.DictWriter(file, columns)
            writer.writeheader()
            writer.writerow(
                {**base_row, "trade_date": day(n), "close_price": 1000.5 + n}
            )
    dashboard.publish_from_csv(str(folder), lake)
    trend = dashboard.annotated_trend(lake).select(
        "close_price", "close_text", "alert_text"
    )
    assert_rows_equal(trend, [(1000.5, None, None), (1001.5, "1,002", "R Hike 25bps")])


def test_split_adjustment_avoids_false_price_jumps_and_revisions(spark, lake):
    quoted_rows = [
        make_bar(1, "A", day(0), 100.0),
        make_bar(2, "A", day(1), 100.0),
        make_bar(3, "A", day(2), 45.0),
        make_bar(4, "A", day(1), 45.0, fetched_at=at(day(3))),
    ]
    corporate_actions = [
        (1, "A", day(2), 3.0, None),
        (2, "A", day(2), 2.0, 10.0),
        (3, "A", day(9), 5.0, 0.0),
    ]
    quoted_bars = make_df(spark, schemas.BARS_AS_QUOTED, quoted_rows)
    for _ in range(2):
        adjust_bars(
            quoted_bars,
            make_df(spark, schemas.CORPORATE_ACTIONS, corporate_actions),
            lake,
            day(8),
        )
    adjusted = lake.adjusted_bars.read().select(
        "close_price", "first_close", "volume_factor"
    )
    assert_rows_equal(
        adjusted, [(45.0, 45.0, 2.0), (45.0, 45.0, 1.0), (45.0, 45.0, 1.0)]
    )


def test_large_update_matches_full_rebuild_and_is_idempotent(landing, lake):
    bars = landing.bars_raw()
    rates = landing.rates_raw()
    is_early = F.col("fetched_at") < F.lit(at("2025-08-15"))
    incremental.update_curated(bars.filter(is_early), rates.filter(is_early), lake)
    incremental.update_curated(bars, rates, lake)
    assert_matches_sql(lake.curated.read(), duckdb_sql.CURATE_DAILY, landing.folder)

    files = list_data_files(lake.curated)
    assert incremental.update_curated(bars, rates, lake).isEmpty()
    assert list_data_files(lake.curated) == files


def test_backfill_rewrites_only_target_year(landing, lake):
    bars = landing.bars_raw()
    rates = landing.rates_raw()
    lake.curated.overwrite(curate.curate(bars, rates))
    files_before = list_data_files(lake.curated)
    other_year_files = files_before - list_data_files(lake.curated, "year=2024")
    curate.backfill_year(bars, rates, lake, 2024)
    assert files_before & list_data_files(lake.curated) == other_year_files
    assert_matches_sql(lake.curated.read(), duckdb_sql.CURATE_DAILY, landing.folder)


def test_backfill_removes_stale_month_partitions_in_target_year(spark, lake):
    bars = [make_bar(n, "A", day(n), 1.0) for n in (0, 100, 400)]
    rates = make_df(spark, schemas.RATES_RAW, [])
    lake.curated.overwrite(curate.curate(make_df(spark, schemas.BARS_RAW, bars), rates))
    curate.backfill_year(make_df(spark, schemas.BARS_RAW, bars[:1]), rates, lake, 2024)
    assert_rows_equal(
        lake.curated.read().select("trade_date"), [(day(0),), (day(400),)]
    )


def test_merging_fetches_is_idempotent(landing, lake):
    lake.bar_history.overwrite(deduplicate_bars(landing.bars_raw()))
    lake.rate_history.overwrite(deduplicate_rates(landing.rates_raw()))
    for table, merge, fetches in [
        (lake.bar_history, merges.merge_quotes, landing.quote_responses()),
        (lake.rate_history, merges.merge_pages, landing.rate_pages()),
    ]:
        merge(fetches, lake)
        rows_after_first_merge = collect_sorted_rows(table.read())
        assert_rows_equal(
            merge(fetches, lake).select("merge_action").distinct(), [("UNCHANGED",)]
        )
        assert collect_sorted_rows(table.read()) == rows_after_first_merge


def test_overlapping_loads_build_same_version_history_as_single_load(landing, lake):
    rates = landing.rates_raw()
    for cutoff in rates.approxQuantile("ingest_seq", [0.4, 0.7, 1.0], 0):
        update_rate_versions(rates.filter(F.col("ingest_seq") <= cutoff), lake)
    versions = lake.rate_versions.read().drop("last_ingest_seq")
    assert_matches_sql(versions, duckdb_sql.RATE_VERSION_HISTORY, landing.folder)


def test_restart_ignores_incomplete_stage_and_does_not_need_landing_data(
    spark, landing, lake
):
    interrupted = StagedTransform(landing, lake, "nightly")
    interrupted.run(stop_before="curated")
    lake.curated.overwrite(
        curate.curate(landing.bars_raw().limit(100), landing.rates_raw())
    )
    with pytest.raises(IncompleteStageError):
        interrupted.read("curated")

    restarted = StagedTransform(Landing(spark, f"{lake.root}/nowhere"), lake, "nightly")
    restarted.run()
    expected_sql = duckdb_sql.RESTART_STAGE_COUNTS
    assert_matches_sql(restarted.yearly_counts(), expected_sql, landing.folder)
    totals_sql = f"SELECT stage, sum(row_count)::BIGINT AS row_count FROM ({expected_sql}) GROUP BY ALL"
    assert_matches_sql(restarted.ledger.read(), totals_sql, landing.folder)
