"""Multi-stage transform that resumes from the last completed stage after a restart."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe import paths, schemas
from tickframe.operators.frames import union_all
from tickframe.plans.curate import curate
from tickframe.plans.dashboard import trend_series
from tickframe.sources.lake import Lake
from tickframe.sources.landing import Landing
from tickframe.sources.tables import Table


class IncompleteStageError(RuntimeError):
    """Raised when a stage's table is read before the stage has completed."""


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its output table, build function, and key and date column names."""

    table: Table
    build: Callable[[], DataFrame]
    key_and_date: tuple[str, str] = schemas.BAR_KEY


class StagedTransform:
    """Writes raw bars, raw rates, the curated table and the view as sequential stages.

    A stage is complete once its row count is recorded in the ledger, which happens after its
    table is written. Partial output from an interrupted stage is overwritten and never read.
    Reuse a ``run_id`` to resume that run, or pass a new one to start from scratch.
    """

    def __init__(self, landing: Landing, lake: Lake, run_id: str):
        self.ledger = lake.table(
            f"runs/{run_id}", "stage STRING, row_count BIGINT", {"stage": "stage"}
        )
        self.stages = {
            "raw_bars": Stage(lake.bar_deliveries, landing.bars_raw),
            "raw_rates": Stage(
                lake.rate_deliveries, landing.rates_raw, schemas.RATE_KEY
            ),
            "curated": Stage(
                lake.curated,
                lambda: curate(self.read("raw_bars"), self.read("raw_rates")),
            ),
            "view": Stage(
                lake.trend_series, lambda: trend_series(self.read("curated"))
            ),
        }

    def is_complete(self, stage_name: str) -> bool:
        """Return whether the ledger has an entry for the stage."""
        return paths.exists(self.ledger.spark, f"{self.ledger.path}/stage={stage_name}")

    def read(self, stage_name: str) -> DataFrame:
        """Read a stage's output table, raising ``IncompleteStageError`` if it is incomplete."""
        if not self.is_complete(stage_name):
            raise IncompleteStageError(f"Stage {stage_name} is not complete")
        return self.stages[stage_name].table.read()

    def run(self, stop_before: str | None = None) -> None:
        """Run the incomplete stages in order, up to but excluding ``stop_before`` if given."""
        stage_names = list(self.stages)
        for name in (
            stage_names[: stage_names.index(stop_before)]
            if stop_before
            else stage_names
        ):
            if not self.is_complete(name):
                stage = self.stages[name]
                stage.table.overwrite(stage.build())
                count_df = stage.table.read().agg(F.count("*").alias("row_count"))
                self.ledger.overwrite_partitions(
                    count_df.withColumn("stage", F.lit(name))
                )

    def yearly_counts(self) -> DataFrame:
        """Return the stored row count, distinct key count and date range per stage and year."""
        stage_rows = union_all(
            self.read(name)
            .select(F.lit(name), *stage.key_and_date)
            .toDF("stage", "key", "day")
            for name, stage in self.stages.items()
        )
        return stage_rows.groupBy("stage", F.year("day").alias("data_year")).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("key").alias("key_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
