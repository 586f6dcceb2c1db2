"""Tests for streaming jobs with out-of-order input and a crash between write and commit."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support.builders import at, make_bar, list_data_files, day, decision, make_df
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tickframe import schemas
from tickframe.operators import frames
from tickframe.sources.landing import Landing
from tickframe.streaming import (
    bars,
    duckdb_sql,
    intraday,
    late_bars,
    log_monitor,
    rate_decisions,
    status_board,
)
from tickframe.streaming.jobs import JOBS
from tickframe.streaming.runner import run_available_now, read_parquet_stream


@pytest.fixture
def landing(spark, awkward) -> Landing:
    return Landing(spark, awkward)


@pytest.fixture
def stream(spark, lake, tmp_path, monkeypatch):
    """Return a job runner that injects one crash, after batch 1 is written but before it commits."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    crashes = []

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not crashes:
                crashes.append(batch_id)
                raise ConnectionError

        return original_foreach_batch(writer, process_then_crash)

    def run(build_writer, *sources):
        input_dirs = [str(tmp_path / f"inbox{index}") for index in range(len(sources))]
        for index, batch_dfs in enumerate(zip(*sources)):
            for df, input_dir in zip(batch_dfs, input_dirs):
                df.write.parquet(input_dir, "append")
            streams = [
                read_parquet_stream(spark, input_dir, df.schema)
                for df, input_dir in zip(batch_dfs, input_dirs)
            ]
            if index == 1:
                with pytest.raises(StreamingQueryException, match="ConnectionError"):
                    run_available_now(build_writer(*streams, lake))
            run_available_now(build_writer(*streams, lake))

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    return run


def split_randomly(df):
    """Split into random halves, so revisions can precede originals and duplicates span batches."""
    return df.randomSplit([1.0, 1.0], seed=7)


def test_latest_bars(stream, landing, lake):
    stream(bars.follow_bars, split_randomly(landing.bars_raw()))
    expected_sql = f"SELECT ingest_seq FROM ({duckdb_sql.STREAM_LATEST_BARS})"
    assert_matches_sql(
        bars.get_bar_table(lake).read().select("ingest_seq"),
        expected_sql,
        landing.folder,
    )


@pytest.mark.parametrize("order", ["mixed", "rates last"])
def test_curated_rows(stream, landing, lake, order):
    raw_bars = landing.bars_raw()
    rates = landing.rates_raw()
    if order == "mixed":
        stream(bars.follow_curated, split_randomly(raw_bars), split_randomly(rates))
    else:
        stream(
            bars.follow_curated, [raw_bars, raw_bars.limit(0)], [rates.limit(0), rates]
        )
    curated = bars.curated_table(lake).read().drop("ingest_seq")
    assert_matches_sql(curated, duckdb_sql.STREAM_CURATE_DAILY, landing.folder)


def test_status_board(stream, landing, lake):
    stream(status_board.follow_status, split_randomly(landing.bars_raw()))
    board = status_board.board_table(lake).read().drop("recent_bars")
    assert_matches_sql(board, duckdb_sql.STREAM_STATUS_BOARD, landing.folder)


def test_hourly_ranges(stream, landing, lake):
    lookups = {
        "instruments": landing.instruments(),
        "calendar": landing.trading_calendar(),
    }
    stream(
        partial(intraday.follow_hourly_ranges, **lookups),
        split_randomly(landing.bars_raw()),
    )
    ranges = intraday.get_hourly_range_table(lake).read()
    assert_matches_sql(ranges, duckdb_sql.STREAM_INTRADAY_SNAPSHOTS, landing.folder)


def test_event_counts(stream, landing, lake):
    stream(log_monitor.follow_event_counts, split_randomly(landing.quality_log()))
    counts = log_monitor.get_event_count_table(lake).read()
    assert_matches_sql(counts, duckdb_sql.STREAM_QUALITY_COUNTS, landing.folder)


def test_late_halt_events_merge_incidents(stream, landing, lake):
    stream(log_monitor.follow_incidents, split_randomly(landing.quality_log()))
    incidents = log_monitor.read_current_incidents(lake)
    assert_matches_sql(incidents, duckdb_sql.STREAM_HALT_INCIDENTS, landing.folder)
    assert (
        not log_monitor.get_incident_table(lake).read().filter("is_absorbed").isEmpty()
    )


def test_late_bars_handle_out_of_order_input_and_keep_state_compact(
    stream, landing, lake
):
    stream(late_bars.follow_late_bars, split_randomly(landing.bars_raw()))
    late_df = late_bars.get_late_bar_table(lake).read()
    assert_matches_sql(late_df, duckdb_sql.STREAM_LATE_BARS, landing.folder)
    state_files = list_data_files(late_bars.get_arrival_table(lake))
    assert len(state_files) == len({path.parent for path in state_files})


@pytest.mark.parametrize(
    ("job", "table", "revised_day", "rewritten"),
    [
        ("curated", bars.curated_table, 50, 2),
        ("status", status_board.board_table, 299, 1),
    ],
)
def test_revised_bar_rewrites_only_affected_partitions(
    spark, lake, tmp_path, job, table, revised_day, rewritten
):
    history = [make_bar(n, f"S{n % 9}", day(n // 9), 1.0 + n % 7) for n in range(2700)]
    rates = make_df(spark, schemas.RATES_RAW, [decision(1, day(0), 4.0)])
    rates.write.parquet(str(tmp_path / "rates_raw.parquet"))
    files = []
    for rows in (history, [make_bar(9999, "S0", day(revised_day), 50.0)]):
        batch_df = make_df(spark, schemas.BARS_RAW, rows)
        batch_df.write.parquet(str(tmp_path / "bars_raw.parquet"), "append")
        run_available_now(JOBS[job](Landing(spark, str(tmp_path)), lake))
        files.append(list_data_files(table(lake)))
    assert (
        len({path.parent for path in files[0] - files[1]}) == rewritten < len(files[0])
    )


def test_late_bar_duplicated_across_batches_is_reported_once(spark, stream, lake):
    rows = [
        make_bar(seq, "A", day(date), 1.0)
        for seq, date in enumerate([1, 5, 3, 1, 9, 3, 9])
    ]
    batches = [
        make_df(spark, schemas.BARS_RAW, part)
        for part in (rows[:3], rows[2:] + rows[:1])
    ]
    stream(late_bars.follow_late_bars, batches)
    late_df = (
        late_bars.get_late_bar_table(lake)
        .read()
        .select("ingest_seq", "days_behind", "is_revision")
    )
    assert_rows_equal(late_df, [(2, 2, False), (3, 4, True), (5, 6, True)])


def test_in_order_dates_are_pruned_before_sorting(spark, stream, lake, monkeypatch):
    with_newest_date = late_bars._with_newest_date
    row_counts = []

    def record_row_count(timeline):
        row_counts.append(timeline.count())
        return with_newest_date(timeline)

    monkeypatch.setattr(late_bars, "_with_newest_date", record_row_count)
    dates = [*range(100), 97, *range(100, 200)]
    rows = [make_bar(seq, "A", day(date), 1.0) for seq, date in enumerate(dates)]
    stream(late_bars.follow_late_bars, [make_df(spark, schemas.BARS_RAW, rows)])
    assert_rows_equal(
        late_bars.get_late_bar_table(lake).read(),
        [(100, "A", day(97), day(99), 2, True)],
    )
    assert row_counts == [3]


def test_late_bars_are_correct_when_series_share_hash_bucket(
    stream, landing, lake, monkeypatch
):
    monkeypatch.setattr(frames, "SUMMARY_SLOTS", 2)
    stream(late_bars.follow_late_bars, split_randomly(landing.bars_raw()))
    late_df = late_bars.get_late_bar_table(lake).read()
    assert_matches_sql(late_df, duckdb_sql.STREAM_LATE_BARS, landing.folder)


def test_decisions_count_each_page_once_and_invalid_pages_are_logged(
    spark, stream, lake
):
    def make_page(page_id, rows_html):
        # The pages and their defects are synthetic test data.
        html = rows_html and f"<table><th>date<th>rate{rows_html}"
        return {
            "page_id": page_id,
            "rate_id": "R",
            "fetched_at": at(day(9), page_id),
            "html": html,
        }

    newer = [make_page(5, "<tr><td>1/1/2024<td>1<tr><td>1 Jan 2024<td>2")]
    older = [
        make_page(1, "<tr><td>1/1/2024<td>3<tr><td>2/1/2024<td>4<tr><td>never"),
        make_page(2, None),
    ]
    batches = [make_df(spark, schemas.RATE_PAGES, pages) for pages in (newer, older)]
    stream(rate_decisions.follow_decisions, batches)

    assert_rows_equal(
        rate_decisions.get_decision_table(lake).read().drop("last_seen_at"),
        [
            ("R", day(0), 2.0, 5, at(day(9), 1), 2),
            ("R", day(1), 4.0, 1, at(day(9), 1), 1),
        ],
    )
    events = rate_decisions.get_event_table(lake).read().select("disposition")
    assert_rows_equal(events, [("PIPELINE_HALTED",), ("QUARANTINED",)])
    assert_rows_equal(
        rate_decisions.get_quarantine_table(lake).read().select("date_text"),
        [("never",)],
    )
