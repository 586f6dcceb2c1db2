"""Tests for ingest job outputs: data quality events, quarantined records and idempotency.

All fetch results and failures are synthetic.
"""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.builders import (
    at,
    list_data_files,
    day,
    make_df,
    read_csv_files,
    write_landing,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tickframe import schemas
from tickframe.plans import csv_layer, ingest
from tickframe.plans.ingest_run import IngestHaltedError, raise_if_halted, run_ingest
from tickframe.plans.refresh import run_refresh
from tickframe.sources import csv_files
from tickframe.sources.landing import Landing

HEADERS = [(name, "T") for name in ("Close", "High", "Low", "Open", "Volume")]
HTML_TABLE = "<table><th>date<th>rate<tr><td>2 Jan 2024<td>4<tr><td>soon<td>5<tr><td>1/1/2024<td>3"


def make_response(fetch_id, series_id, quotes, **overrides):
    rows = [(time, [close, 1.0, 1.0, 1.0, 1.0]) for time, close in quotes]
    metadata = {
        "response_id": fetch_id,
        "series_id": series_id,
        "fetched_at": at("2024-01-10", fetch_id),
    }
    return {**metadata, "headers": HEADERS, "quotes": rows, **overrides}


def make_request(fetch_id, rate_id, body, status=200, error_kind=None):
    return (
        fetch_id,
        rate_id,
        "https://bank.example",
        at("2024-01-10", fetch_id),
        status,
        error_kind,
        None,
        body,
    )


def make_statistics_file(header: str, *lines: str) -> bytes:
    return "\n".join([""] * 10 + [header, *lines]).encode()


def count_logged_events(lake) -> Counter:
    events = lake.quality_log.read().select("subject_id", "event_type", "disposition")
    return Counter(collect_sorted_rows(events))


def test_bar_ingest_logs_all_anomalies_and_is_idempotent(spark, lake):
    quotes = [
        ("2024-01-03", None),
        ("NaT", 2.0),
        ("2024-01-02", 3.0),
        ("2023-12-01", 4.0),
    ]
    responses = [
        make_response(1, "A", quotes),
        make_response(2, "A", quotes, error_text="refused"),
        make_response(3, "B", []),
        make_response(4, "C", quotes, headers=HEADERS[:4]),
    ]
    for _ in range(2):
        ingest.ingest_quotes(
            make_df(spark, schemas.QUOTE_RESPONSES, responses), lake, days=5
        )

    assert_rows_equal(
        lake.raw_bars.read().select("row_no", "close_price"), [(1, None), (3, 3.0)]
    )
    assert_rows_equal(
        lake.quarantine("bars").read().select("row_no", "date_text"), [(2, "NaT")]
    )
    assert count_logged_events(lake) == {
        ("A", "API_ERROR", "PIPELINE_HALTED"): 1,
        ("A", "NULL_VALUES", "RETAINED_FOR_REVIEW"): 1,
        ("A", "PARSE_ERROR", "QUARANTINED"): 1,
        ("B", "EMPTY_RESPONSE", "PIPELINE_HALTED"): 1,
        ("C", "SCHEMA_CHANGE", "PIPELINE_HALTED"): 1,
    }


def test_page_ingest_sorts_rates_by_date_and_quarantines_invalid_rows(spark, lake):
    pages = [
        make_request(1, "R", HTML_TABLE),
        make_request(2, "R", HTML_TABLE, status=503),
        make_request(3, "S", None, error_kind="timeout"),
        make_request(4, "S", " "),
        make_request(5, "S", "<p>moved"),
    ]
    ingest.ingest_pages(make_df(spark, schemas.RATE_PAGES, pages), lake)

    assert [row.effective_date for row in lake.raw_rates.read().collect()] == [
        day(0),
        day(1),
    ]
    quarantined_df = lake.quarantine("rates").read().select("reason", "date_text")
    assert_rows_equal(quarantined_df, [("BAD_DATE", "soon")])
    assert set(count_logged_events(lake)) == {
        ("R", "PARSE_ERROR", "QUARANTINED"),
        ("R", "SCRAPE_ERROR", "PIPELINE_HALTED"),
        ("S", "API_TIMEOUT", "PIPELINE_HALTED"),
        ("S", "PARSE_ERROR", "PIPELINE_HALTED"),
        ("S", "EMPTY_RESPONSE", "PIPELINE_HALTED"),
    }


def test_file_ingest_archives_each_payload_once_and_validates_schema(spark, lake):
    payloads = {
        1: make_statistics_file("Date,X", "31/1/2024,4.1", "29/2/2024,", "a note"),
        2: make_statistics_file("Series ID,X", "31/1/2024,9"),
        3: b"\xff\x00",
    }
    files = [make_request(file_id, "R", body) for file_id, body in payloads.items()]
    files.append(make_request(4, "R", b"", status=404))
    for _ in range(2):
        ingest.ingest_files(make_df(spark, schemas.RATE_FILES, files), lake)

    assert_rows_equal(
        lake.payload_archive.read().select("file_id", "payload"), payloads.items()
    )
    rates = lake.raw_monthly_rates.read().select("line_no", "cash_rate_target")
    assert_rows_equal(rates, [(12, 4.1), (13, None)])
    assert {event[1:] for event in count_logged_events(lake)} == {
        ("SCHEMA_CHANGE", "SCHEMA_FALLBACK_APPLIED"),
        ("SCHEMA_CHANGE", "PIPELINE_HALTED"),
        ("PARSE_ERROR", "PIPELINE_HALTED"),
        ("PARSE_ERROR", "QUARANTINED"),
        ("HTTP_ERROR", "PIPELINE_HALTED"),
        ("NULL_VALUES", "RETAINED_FOR_REVIEW"),
    }


def test_reprocessing_archive_rebuilds_monthly_rates(spark, lake, awkward):
    ingest.ingest_files(Landing(spark, awkward).rate_files(), lake)
    rates = lake.raw_monthly_rates
    archive_files = list_data_files(lake.payload_archive)
    expected = collect_sorted_rows(rates.read())

    rates.overwrite(rates.read().limit(0))
    ingest.reprocess_archive(lake)
    assert expected and collect_sorted_rows(rates.read()) == expected
    assert list_data_files(lake.payload_archive) == archive_files

    ingest.ingest_files(lake.payload_archive.read(), lake)
    assert collect_sorted_rows(rates.read()) == expected


def test_uses_last_file_in_path_order_for_each_series(spark, lake, tmp_path):
    for file_no in range(1, 7):
        path = tmp_path / "bars" / f"2024-02-0{file_no}" / "A.csv"
        path.parent.mkdir(parents=True)
        path.write_text(
            f"date,Close,High,Low,Open,Volume\n2024-01-02,{file_no},5,1,2,7\n"
        )
    files = csv_files.read_files_by_subject(
        spark, str(tmp_path / "bars"), csv_files.BAR_FILES
    )
    csv_layer.curate_files(files, files.limit(0), lake)
    assert_rows_equal(lake.curated_csv.read().select("close_price"), [(6.0,)])


def test_halted_stage_is_logged_and_preserves_existing_raw_data(spark, lake, tmp_path):
    instruments = [{"series_id": series, "rate_id": "R"} for series in "ABC"]
    responses = [
        make_response(n, series, [("2024-01-02", 1.0)])
        for n, series in enumerate("ABC")
    ]
    pages = [make_request(1, "R", HTML_TABLE)]

    def land_and_ingest(run_name):
        tables = {
            "instruments": instruments,
            "quote_responses": responses,
            "rate_pages": pages,
        }
        return run_ingest(
            Landing(spark, write_landing(tmp_path / run_name, **tables)), lake
        )

    raise_if_halted(land_and_ingest("monday"))
    responses += [
        make_response(5, "A", []),
        make_response(6, "B", [("2024-01-03", 2.0)]),
    ]
    pages += [make_request(7, "R", None, error_kind="timeout")]
    land_and_ingest("tuesday")
    report = land_and_ingest("tuesday again")

    assert count_logged_events(lake)["A", "EMPTY_RESPONSE", "PIPELINE_HALTED"] == 1
    assert count_logged_events(lake)["R", "API_TIMEOUT", "PIPELINE_HALTED"] == 1
    stored_df = lake.raw_bars.read().select("series_id", "close_price")
    assert_rows_equal(stored_df, [("A", 1.0), ("B", 2.0), ("C", 1.0)])
    assert lake.raw_rates.read().count() == 2
    with pytest.raises(IngestHaltedError, match="3 instruments"):
        raise_if_halted(report)


def test_refresh_overwrites_tables_except_log_and_preserves_them_on_source_failure(
    spark, lake, awkward
):
    class FailingLanding(Landing):
        def rate_pages(self):
            return (
                super()
                .rate_pages()
                .withColumn("html", F.raise_error("lost").cast("string"))
            )

    tables = [
        lake.raw_bars,
        lake.raw_rates,
        lake.curated,
        lake.trend_series,
        lake.rate_alerts,
    ]
    run_refresh(Landing(spark, awkward), lake)
    contents = [collect_sorted_rows(table.read()) for table in tables]
    events = count_logged_events(lake)
    assert "DUPLICATE_INDEX" in {event[1] for event in events}

    run_refresh(Landing(spark, awkward), lake)
    assert [collect_sorted_rows(table.read()) for table in tables] == contents
    assert {event[1] for event in count_logged_events(lake) - events} == {
        "DUPLICATE_INDEX"
    }

    files = [list_data_files(table) for table in tables]
    with pytest.raises(PySparkException):
        run_refresh(FailingLanding(spark, awkward), lake)
    assert [list_data_files(table) for table in tables] == files


def test_csv_columns_resolve_by_name_and_rejection_reasons_are_logged(spark, lake):
    csv_texts = [
        "date,Close,High,Low,Open,Volume\n2024-01-03,9,9,9,9,9\n2024-01-02,4,5,1,2,7",
        "date,Open,High,Low,Close,Volume\n2024-01-03,2,5,1,0.1,7",
        "date,Open,High,Low\n",
        "date,Open,High,Low,Close,Volume\n\n3/1/2024",
        None,
    ]
    drops = make_df(
        spark,
        schemas.CSV_DROPS,
        [(n, "bars", "A", "R", t) for n, t in enumerate(csv_texts)],
    )
    files = csv_files.read_drops(
        csv_files.write_drop_files(drops, f"{lake.root}/drops", shards=2)
    )
    csv_layer.curate_files(files, files.limit(0), lake)

    entries = {path.name for path in Path(lake.root, "drops").rglob("*")}
    assert entries == {"0", "1", "0.csv", "1.csv", "2.csv", "3.csv"}
    records = read_csv_files(lake.curated_csv)
    assert [
        (row["trade_date"], row["open_price"], row["close_price"]) for row in records
    ] == [
        ("2024-01-02", "2.0", "4.0"),
        ("2024-01-03", "2.0", "0.1"),
    ]
    assert {row["detail"] for row in read_csv_files(lake.quality_log)} == {
        "File 2 refused: no column Close, Volume",
        "File 3 refused: no valid date on line 3",
        "File 4 refused: the file is missing",
        "1 duplicate date entries found; keeping last (most recent intraday)",
    }
