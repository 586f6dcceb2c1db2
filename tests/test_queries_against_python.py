"""Check the queries that parse pages and files against a pure-Python reference implementation."""

import calendar
from itertools import pairwise

import pytest

from tests.support import brute_force
from tests.support.brute_force import (
    get_valid_rows,
    halts,
    get_item_or_none,
    load,
    get_latest_usable_fetches,
)
from tests.support.builders import make_arrow_table
from tests.support.compare import assert_matches_sql, assert_rows_equal, run_duckdb_sql
from tickframe import schemas
from tickframe.operators import duckdb_sql as steps_sql
from tickframe.plans import duckdb_sql as plans_sql


def parametrize_query(name):
    return pytest.mark.parametrize("name", [name])


def load_all_fetches(folder):
    return (
        brute_force.load_responses(folder)
        + brute_force.pages(folder)
        + brute_force.files(folder)
    )


def group_by_subject(fetches):
    histories = {}
    for fetch in fetches:
        histories.setdefault((fetch.kind, fetch.subject), []).append(fetch)
    return histories


def load_stored_rates(folder):
    rows = run_duckdb_sql(
        f"WITH {steps_sql.RATES_CTE} FROM rates ORDER BY effective_date", folder
    ).to_pylist()
    return {(row["rate_id"], row["effective_date"]): row for row in rows}


@parametrize_query("html_first_table")
def test_html_first_table(result, folder):
    expected = [
        (page.id, page.subject, row_no, page.headers, cells)
        for page in brute_force.pages(folder)
        for row_no, cells in enumerate(page.cells, 1)
    ]
    assert_rows_equal(result, expected)


@parametrize_query("discover_rate_columns")
def test_discover_rate_columns(result, folder):
    def describe_column(page, index):
        return index + 1, dict(enumerate(page.layout)).get(index)

    expected = [
        (
            p.id,
            p.subject,
            *describe_column(p, p.date_at),
            *describe_column(p, p.rate_at),
            p.guessed,
        )
        for p in brute_force.pages(folder)
        if p.headers
    ]
    assert_rows_equal(result, expected)


@parametrize_query("wide_file_observations")
def test_wide_file_observations(result, folder):
    expected = []
    for file in {
        file.subject: file for file in brute_force.files(folder) if file.layout
    }.values():
        for _, row in get_valid_rows([file]):
            for index in range(1, len(file.lines[10])):
                value = brute_force.decimal(
                    get_item_or_none(file.lines[row.no - 1], index)
                )
                labels = [
                    get_item_or_none(file.lines[line - 1], index) for line in (11, 2, 6)
                ]
                if value is not None:
                    location = file.subject, file.id, row.no, index + 1
                    expected.append((*location, *labels, row.day, value))
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    ("name", "read"),
    [
        ("ingest_rate_pages", brute_force.pages),
        ("ingest_rate_files", brute_force.files),
    ],
)
def test_ingested_rates(result, read, folder):
    rows = get_valid_rows(get_latest_usable_fetches(read(folder)))
    expected = [
        (fetch.subject, fetch.id, row.no, row.day, row.rate) for fetch, row in rows
    ]
    assert_rows_equal(result, expected)


@parametrize_query("quarantine_rate_rows")
def test_quarantine_rate_rows(result, folder):
    expected = [
        (fetch.kind, fetch.id, row.no, fetch.subject, row.reason, *row.texts)
        for fetch in load_all_fetches(folder)
        for row in fetch.rows
        if row.reason and not halts(fetch)
    ]
    assert_rows_equal(result, expected)


@parametrize_query("audit_payloads")
def test_audit_payloads(result, folder):
    expected = [
        (
            fetch.kind,
            fetch.id,
            fetch.subject,
            fetch.defect,
            fetch.missing,
            fetch.disposition,
        )
        for fetch in load_all_fetches(folder)
        if fetch.defect
    ]
    assert_rows_equal(result, expected)


@parametrize_query("source_availability")
def test_source_availability(result, folder):
    expected = []
    for subject, history in group_by_subject(load_all_fetches(folder)).items():
        streaks = "".join("h" if halts(fetch) else " " for fetch in history).split(" ")
        lengths = [len(streak) for streak in streaks]
        last_success = max(
            (fetch.fetched_at for fetch in history if not halts(fetch)), default=None
        )
        expected.append(
            (
                *subject,
                len(history),
                sum(lengths),
                last_success,
                lengths[-1],
                max(lengths),
            )
        )
    assert_rows_equal(result, expected)


@parametrize_query("source_layout_changes")
def test_source_layout_changes(result, folder):
    expected = []
    for history in group_by_subject(
        fetch for fetch in load_all_fetches(folder) if fetch.layout
    ).values():
        for old, new in pairwise(history):
            counts = len({*new.layout} - {*old.layout}), len(
                {*old.layout} - {*new.layout}
            )
            if old.layout != new.layout:
                expected.append(
                    (new.kind, new.id, new.subject, new.fetched_at, old.id, *counts)
                )
    assert_rows_equal(result, expected)


@parametrize_query("ingest_run")
def test_ingest_run(result, folder):
    latest_errors = {
        (f.kind, f.subject): f.failure or f.defect for f in load_all_fetches(folder)
    }
    series_ids = run_duckdb_sql(plans_sql.INGEST_BARS, folder)["series_id"].to_pylist()
    rate_ids = [
        page.subject
        for page, _ in get_valid_rows(
            get_latest_usable_fetches(brute_force.pages(folder))
        )
    ]

    def get_outcome(series_id, rate_id):
        if halt_reason := latest_errors.get(("api", series_id), "EMPTY_RESPONSE"):
            return "HALTED", "bars", halt_reason, None, None
        if rate_id is None:
            return "COMPLETED", None, None, series_ids.count(series_id), None
        if halt_reason := latest_errors.get(("page", rate_id), "EMPTY_RESPONSE"):
            return "HALTED", "rates", halt_reason, series_ids.count(series_id), None
        return (
            "COMPLETED",
            None,
            None,
            series_ids.count(series_id),
            rate_ids.count(rate_id),
        )

    requested = [(row.series_id, row.rate_id) for row in load(folder, "instruments")]
    assert_rows_equal(result, [(*ids, *get_outcome(*ids)) for ids in requested])


@pytest.mark.parametrize(
    ("name", "kind"), [("scan_bar_csv", "bars"), ("scan_rate_csv", "rates")]
)
def test_scanned_csv_files(result, kind, folder):
    assert_rows_equal(result, brute_force.load_csv_rows(folder, kind))


def load_csv_deliveries(folder):
    def load_table(kind, ddl):
        rows = sorted(brute_force.load_csv_rows(folder, kind), key=lambda row: row[:2])
        return make_arrow_table(ddl, [(seq, *row[2:]) for seq, row in enumerate(rows)])

    return {
        "bars_raw": load_table("bars", schemas.BARS_RAW),
        "rates_raw": load_table("rates", schemas.RATES_RAW),
    }


@parametrize_query("curate_csv_files")
def test_curate_csv_files(result, folder):
    assert_matches_sql(
        result, plans_sql.CURATE_DAILY, folder, **load_csv_deliveries(folder)
    )


@parametrize_query("dashboard_from_curated_csv")
def test_dashboard_from_curated_csv(result, folder):
    assert_matches_sql(
        result, plans_sql.ANNOTATED_TREND, folder, **load_csv_deliveries(folder)
    )


@parametrize_query("reprocess_rate_archive")
def test_reprocess_rate_archive(result, folder):
    files = brute_force.files(folder)
    current_ids = {file.id for file in get_latest_usable_fetches(files)}
    expected = [
        (
            file.id,
            row.no,
            file.subject,
            file.fetched_at,
            row.day,
            row.rate,
            file.id in current_ids,
        )
        for file, row in get_valid_rows([file for file in files if not halts(file)])
    ]
    assert_rows_equal(result, expected)


@parametrize_query("full_refresh")
def test_full_refresh(result, folder):
    ingested_bars_sql = f"""
        SELECT b.*, row_no AS ingest_seq, rate_id
        FROM ({plans_sql.INGEST_BARS}) b LEFT JOIN instruments USING (series_id)"""
    decisions = get_valid_rows(get_latest_usable_fetches(brute_force.pages(folder)))
    rates = [(row.no, page.subject, row.day, row.rate) for page, row in decisions]
    assert_matches_sql(
        result,
        plans_sql.SERIES_OVERVIEW,
        folder,
        bars_raw=run_duckdb_sql(ingested_bars_sql, folder),
        rates_raw=make_arrow_table(schemas.RATES_RAW, rates),
    )


@parametrize_query("merge_refetched_rates")
def test_merge_refetched_rates(result, folder):
    stored = load_stored_rates(folder)
    merged = {
        key: (*[row["cash_rate_target"]] * 2, "UNCHANGED")
        for key, row in stored.items()
    }
    for page, row in get_valid_rows(
        get_latest_usable_fetches(brute_force.pages(folder))
    ):
        key = page.subject, row.day
        if key not in stored:
            merged[key] = row.rate, None, "INSERTED"
        elif page.fetched_at >= stored[key]["fetched_at"]:
            old_rate = stored[key]["cash_rate_target"]
            merged[key] = (
                row.rate,
                old_rate,
                "UNCHANGED" if old_rate == row.rate else "UPDATED",
            )
    expected = [(*key, *values) for key, values in merged.items()]
    assert_rows_equal(result, expected)


@parametrize_query("stream_rate_decisions")
def test_stream_rate_decisions(result, folder):
    pages_by_decision = {}
    for page, row in get_valid_rows(brute_force.pages(folder)):
        pages_by_decision.setdefault((page.subject, row.day), {})[page.id] = (
            page.fetched_at,
            row.rate,
        )
    expected = []
    for key, pages in pages_by_decision.items():
        latest_id = list(pages)[-1]
        expected.append(
            (*key, pages[latest_id][1], latest_id, min(pages.values())[0], len(pages))
        )
    assert_rows_equal(result, expected)


@parametrize_query("reconcile_rate_sources")
def test_reconcile_rate_sources(result, folder):
    histories = {}
    for (rate_id, date), row in load_stored_rates(folder).items():
        histories.setdefault(rate_id, []).insert(0, (date, row["cash_rate_target"]))

    def get_rate_as_of(rate_id, day):
        return next(
            (rate for date, rate in histories.get(rate_id, []) if date <= day), None
        )

    def get_month_end(day):
        return day.replace(day=calendar.monthrange(day.year, day.month)[1])

    file_rows = get_valid_rows(get_latest_usable_fetches(brute_force.files(folder)))
    published = {
        (file.subject, get_month_end(row.day)): row.rate for file, row in file_rows
    }
    expected = []
    for (rate_id, end), rate in published.items():
        daily_rates = [
            get_rate_as_of(rate_id, end.replace(day=day + 1)) for day in range(end.day)
        ]
        low, high = (
            (None, None)
            if None in daily_rates
            else (min(daily_rates), max(daily_rates))
        )
        status = "UNKNOWN"
        if None not in (rate, low):
            status = (
                "MISMATCH"
                if round(max(low - rate, rate - high), 6) > 0.005
                else "CONSISTENT"
            )
        expected.append((rate_id, end, rate, low, high, status))
    assert_rows_equal(result, expected)
