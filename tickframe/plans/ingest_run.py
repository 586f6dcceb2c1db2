"""Daily ingest of bars, then rates, halting each requested instrument at its first failed stage.

Unlike the bulk jobs in ``ingest``, this job does not fall back to an older fetch. If the latest
fetch is unusable, the instrument halts and keeps its existing raw data.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe import events
from tickframe.functions.dates import LOOKBACK_DAYS
from tickframe.operators.frames import join_null_safe, union_all
from tickframe.plans.ingest import IngestBatch, bar_intake, log_new_events, page_intake
from tickframe.runtime import materialize, run_concurrently, scratch_tables
from tickframe.sources import fetches, pages, quotes
from tickframe.sources.lake import Lake
from tickframe.sources.landing import Landing
from tickframe.sources.tables import Table

HALTED, COMPLETED = "HALTED", "COMPLETED"


class IngestHaltedError(RuntimeError):
    """At least one requested instrument could not be ingested. See the quality log for details."""


def run_ingest(landing: Landing, lake: Lake, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Ingest every requested instrument and return a status report with one row for each.

    Halts are written to the quality log before the report is returned. The job is safe to rerun.
    """
    spark = lake.spark
    instruments = landing.instruments().select("series_id", "rate_id")
    responses = landing.quote_responses()
    rate_pages = landing.rate_pages()
    with scratch_tables(spark) as store:
        quote_results, page_results = run_concurrently(
            spark,
            lambda: store(
                fetches.newest(
                    fetches.select_validation_results(
                        quotes.validate_responses(responses)
                    )
                )
            ),
            lambda: store(
                fetches.newest(
                    fetches.select_validation_results(pages.check(rate_pages))
                )
            ),
        )
        stages = materialize(
            _check_stages(instruments, quote_results, page_results), "stages"
        )
        series_ids = stages.filter(F.col("bars_halt").isNull()).select("series_id")
        rate_ids = stages.filter(_rates_passed()).select("rate_id").distinct()
        bar_batch, rate_batch = run_concurrently(
            spark,
            partial(
                bar_intake,
                responses,
                _filter_by_subjects(quote_results, series_ids),
                lake,
                store,
                days,
                stages,
            ),
            partial(
                page_intake,
                rate_pages,
                _filter_by_subjects(page_results, rate_ids),
                lake,
                store,
            ),
        )
        log_new_events(
            lake,
            union_all(
                [_build_halt_events(stages), bar_batch.events, rate_batch.events]
            ),
        )
        run_concurrently(
            spark,
            partial(_overwrite_subjects, bar_batch, series_ids),
            partial(_overwrite_subjects, rate_batch, rate_ids),
            partial(bar_batch.quarantine.overwrite, bar_batch.rejects),
            partial(rate_batch.quarantine.overwrite, rate_batch.rejects),
        )
    return _build_report(stages, lake)


def raise_if_halted(report: DataFrame) -> None:
    """Raise ``IngestHaltedError`` if any instrument in a ``run_ingest`` report halted."""
    halted_count = report.filter(F.col("outcome") == HALTED).count()
    if halted_count:
        raise IngestHaltedError(
            f"{halted_count} instruments halted; see the quality log"
        )


def _check_stages(
    instruments: DataFrame, quote_results: DataFrame, page_results: DataFrame
) -> DataFrame:
    """Add ``bars_halt`` and ``rates_halt`` to each instrument. At most one is non-null."""
    no_fetch_finding = events.make_finding(events.EMPTY_RESPONSE, "No fetch has landed")

    def with_halt(
        df: DataFrame, latest_results: DataFrame, join_key: str, halt_col: str
    ) -> DataFrame:
        findings = latest_results.select("subject_id", "fetched_at", fetches.verdict())
        joined = join_null_safe(
            df, findings.toDF(join_key, f"{halt_col}_at", halt_col), [join_key], "left"
        )
        halt = F.when(F.col(f"{halt_col}_at").isNull(), no_fetch_finding).otherwise(
            F.col(halt_col)
        )
        return joined.withColumn(halt_col, halt)

    return (
        instruments.transform(with_halt, quote_results, "series_id", "bars_halt")
        .transform(with_halt, page_results, "rate_id", "rates_halt")
        .withColumn("rates_halt", F.when(_rates_ran(), F.col("rates_halt")))
    )


def _filter_by_subjects(
    validation_results: DataFrame, subjects: DataFrame
) -> DataFrame:
    return validation_results.join(
        subjects.toDF("subject_id"), "subject_id", "left_semi"
    )


def _rates_ran() -> Column:
    return F.col("bars_halt").isNull() & F.col("rate_id").isNotNull()


def _rates_passed() -> Column:
    return _rates_ran() & F.col("rates_halt").isNull()


def _build_halt_events(stages: DataFrame) -> DataFrame:
    """Build one event per halted series or rate, deduplicated across instruments."""
    bars_halted = F.col("bars_halt").isNotNull()
    halts = stages.select(
        F.when(bars_halted, events.QUOTES_SOURCE)
        .otherwise(events.RATES_SOURCE)
        .alias("source_name"),
        F.when(bars_halted, F.col("series_id"))
        .otherwise(F.col("rate_id"))
        .alias("subject_id"),
        F.when(bars_halted, F.col("bars_halt_at"))
        .otherwise(F.col("rates_halt_at"))
        .alias("at"),
        F.coalesce("bars_halt", "rates_halt").alias("halt"),
    )
    findings = events.select_findings(halts, F.col("halt")).distinct()
    return events.to_log_events(findings, at=F.coalesce("at", F.current_timestamp()))


def _overwrite_subjects(intake: IngestBatch, subjects: DataFrame) -> None:
    def replace_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return union_all(
            [stored.join(subjects, subjects.columns, "left_anti"), incoming]
        )

    intake.table.merge(intake.rows, replace_rows)


def _build_report(stages: DataFrame, lake: Lake) -> DataFrame:
    def count_by_key(table: Table, key: str, count_col: str) -> DataFrame:
        return table.read().groupBy(key).agg(F.count("*").alias(count_col))

    bars_halted = F.col("bars_halt").isNotNull()
    halt = F.coalesce("bars_halt", "rates_halt")
    return (
        join_null_safe(
            stages,
            count_by_key(lake.raw_rates, "rate_id", "rate_rows"),
            ["rate_id"],
            "left",
        )
        .join(count_by_key(lake.raw_bars, "series_id", "bar_rows"), "series_id", "left")
        .fillna(0, ["bar_rows", "rate_rows"])
        .select(
            "series_id",
            "rate_id",
            F.when(halt.isNull(), COMPLETED).otherwise(HALTED).alias("outcome"),
            F.when(bars_halted, "bars")
            .when(halt.isNotNull(), "rates")
            .alias("halted_stage"),
            halt["event_type"].alias("event_type"),
            F.when(~bars_halted, F.col("bar_rows")).alias("bar_rows"),
            F.when(_rates_passed(), F.col("rate_rows")).alias("rate_rows"),
        )
    )
