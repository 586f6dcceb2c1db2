"""End-to-end CLI tests, from argument parsing to output tables."""

import re
from pathlib import Path

from tests.support.builders import make_bar, day, make_df
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tickframe import catalog, cli, schemas
from tickframe.plans.duckdb_sql import CURATE_DAILY
from tickframe.sources.landing import Landing
from tickframe.streaming.bars import get_bar_table
from tickframe.streaming.jobs import JOBS

README = Path(__file__).parents[1] / "README.md"


def test_runs_ingest_transform_dashboard_and_reports_halts(lake, awkward, capsys):
    assert cli.main(["ingest", awkward, lake.root, "--days", "30"]) == 1
    assert "halted" in capsys.readouterr().err
    assert cli.main(["transform", lake.root]) == 0
    assert cli.main(["dashboard", lake.root]) == 0
    assert lake.status_snapshot.read().count() > 0


def test_transform_csv_derives_series_id_from_file_name(lake, tmp_path):
    bars = tmp_path / "^X Y.NRV.csv"
    rates = tmp_path / "cash.csv"
    bars.write_text("date,Close,High,Low,Open,Volume\n2024-01-02,4,5,1,2,7\n")
    rates.write_text("date,cash_rate_target\n2023-12-05,4.35\n")
    assert (
        cli.main(
            ["transform-csv", str(bars), str(rates), lake.root, "--rate-id", "cash"]
        )
        == 0
    )
    expected = (
        "^X Y.NRV",
        "cash",
        day(1),
        2.0,
        5.0,
        1.0,
        4.0,
        7,
        None,
        None,
        4.35,
        None,
    )
    assert_rows_equal(lake.curated_csv.read(), [expected])


def test_lists_and_runs_queries(spark, awkward, tmp_path, capsys):
    cli.main(["list"])
    assert "rate_stance: Every month" in capsys.readouterr().out
    cli.main(["query", "rate_stance", awkward, "--output", str(tmp_path / "stances")])
    assert "stance" in spark.read.parquet(str(tmp_path / "stances")).columns


def test_updates_and_backfills_curated_table(lake, awkward):
    assert cli.main(["update", awkward, lake.root]) == 0
    assert cli.main(["backfill", awkward, lake.root, "--year", "2025"]) == 0
    assert_matches_sql(lake.curated.read(), CURATE_DAILY, awkward)


def test_readme_commands_run_in_order_on_same_lake(lake, awkward):
    paths = {"LANDING": awkward, "LAKE": lake.root}
    commands = re.findall(
        r"-m tickframe (\S+ (?:LANDING )?LAKE[^#\n]*)", README.read_text("utf-8")
    )
    assert {"update", "backfill", "dashboard"} <= {
        command.split()[0] for command in commands
    }
    for command in commands:
        exit_code = cli.main([paths.get(arg, arg) for arg in command.split()])
        assert exit_code == command.startswith("ingest ")
    assert_matches_sql(lake.curated.read(), CURATE_DAILY, awkward)


def test_query_respects_as_of_date(spark, awkward, tmp_path):
    output = str(tmp_path / "freshness")
    cli.main(
        [
            "query",
            "check_freshness",
            awkward,
            "--as-of",
            "2024-06-01",
            "--output",
            output,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output).selectExpr("max(last_bar_date)"),
        [(day("2024-05-31"),)],
    )


def test_follow_processes_appended_landing_data(spark, lake, tmp_path):
    for seq, close in enumerate([1.0, 2.0]):
        batch_df = make_df(spark, schemas.BARS_RAW, [make_bar(seq, "A", day(0), close)])
        batch_df.write.parquet(str(tmp_path / "bars_raw.parquet"), "append")
        assert cli.main(["follow", "bars", str(tmp_path), lake.root]) == 0
        assert_rows_equal(get_bar_table(lake).read().select("close_price"), [(close,)])


def test_all_streaming_jobs_build_from_landing_folder(spark, lake, awkward):
    assert all(job(Landing(spark, awkward), lake) for job in JOBS.values())


def test_readme_lists_all_queries():
    readme = README.read_text(encoding="utf-8")
    assert [
        name for name in catalog.get_all_queries() if f"| `{name}` |" not in readme
    ] == []
