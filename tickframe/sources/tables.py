"""Tables stored as plain Parquet or CSV directories with a declared schema, readable by any tool."""

import datetime
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickframe import paths
from tickframe.operators.frames import join_null_safe, union_all


class FileFormat(NamedTuple):
    """A Spark data source with its write and read options."""

    name: str
    write_options: Mapping[str, object]
    read_options: Mapping[str, object]


# Spark's defaults would escape with backslashes, trim strings and drop microseconds.
_STANDARD_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}
PARQUET = FileFormat("parquet", {}, {})
# Empty strings are read back as null.
CSV = FileFormat("csv", _STANDARD_CSV, _STANDARD_CSV)
# With a sentinel nullValue, unquoted empty fields are still null but quoted ones stay empty strings.
EXACT_CSV = FileFormat("csv", _STANDARD_CSV, {**_STANDARD_CSV, "nullValue": "\0null\0"})

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_SUCCESS_MARKER = "_SUCCESS"


class IncompleteTableError(RuntimeError):
    """Raised when a table was never fully written, or a commit to it was interrupted."""


@dataclass(frozen=True)
class Table:
    """A directory of files with the schema in ``ddl``. Supports only one writer at a time.

    ``partitions`` maps each partition column to the SQL expression that computes it.
    Partition columns that are not in the schema must be integers, and are hidden from readers.

    New files are staged under ``<path>.changes`` and then committed by renaming, so a failed job
    leaves the table unchanged. Replaced files are retained in ``<path>.changes/done``.
    """

    spark: SparkSession
    path: str
    ddl: str
    partitions: Mapping[str, str] = field(default_factory=dict)
    file_format: FileFormat = PARQUET

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from ``ddl``."""
        return StructType.fromDDL(self.ddl)

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return paths.exists(self.spark, f"{self.path}/{_SUCCESS_MARKER}") or bool(
            self._pending()
        )

    def read(self) -> DataFrame:
        """Read the table. Raises ``IncompleteTableError`` rather than returning partial data."""
        return self._scan().selectExpr(*self.schema.names)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read()
            if self.exists()
            else self.spark.read.schema(self.schema).parquet()
        )

    def read_between(
        self,
        date_column: str,
        start_date: datetime.date,
        end_date: datetime.date = datetime.date.max,
    ) -> DataFrame:
        """Read an inclusive date range from a table partitioned by year or month of ``date_column``."""
        is_monthly = "month" in self.partitions
        partition_start = F.make_date(
            "year", "month" if is_monthly else F.lit(1), F.lit(1)
        )
        min_partition_start = start_date.replace(
            month=start_date.month if is_monthly else 1, day=1
        )
        in_range = partition_start.between(min_partition_start, end_date) & F.col(
            date_column
        ).between(start_date, end_date)
        return self._scan().filter(in_range).selectExpr(*self.schema.names)

    def read_partitions_of(self, changes: DataFrame) -> DataFrame:
        """Read the partitions affected by ``changes``. Only partition keys are collected to the driver."""
        if not (self.partitions and self.exists()):
            return self.read_or_empty()
        partition_key = F.to_json(F.struct(*self.partitions))
        affected_partitions = (
            self._with_partition_columns(changes).select(*self.partitions).distinct()
        )
        affected_keys = [
            row[0] for row in affected_partitions.select(partition_key).collect()
        ]
        return (
            self._scan()
            .filter(partition_key.isin(affected_keys))
            .selectExpr(*self.schema.names)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._replace(df, depth=0, label=None)

    def overwrite_partitions(
        self, df: DataFrame, batch_id: int | None = None, whole: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched.

        ``whole`` may name an outer partition column, such as ``year``, to overwrite at that level.
        A write with a ``batch_id`` is applied only once, even if a stream replays the batch.
        """
        label = None if batch_id is None else f"batch-{batch_id}"
        depth = (
            list(self.partitions).index(whole) + 1 if whole else len(self.partitions)
        )
        self._replace(df, depth if self.exists() else 0, label)

    def overwrite_changed(self, df: DataFrame, is_changed: Column) -> None:
        """Overwrite an existing table's partitions where any row of ``df`` satisfies ``is_changed``.

        ``df`` is computed once and not shuffled, so each task writes a file to every partition
        that it has rows for. Partition values must be integers.
        """
        observation = Observation()
        path_segments = (
            F.concat(F.lit(f"/{n}="), F.col(n).cast("string")) for n in self.partitions
        )
        changed_partitions = F.collect_set(
            F.when(is_changed, F.concat(*path_segments))
        ).alias("parts")
        observed = self._conform(
            self._with_partition_columns(df).observe(observation, changed_partitions)
        )

        def write_changed_partitions(path: str) -> None:
            temp_dir = paths.UniqueFolder(self.spark, self._changes, "draft")
            try:
                self._writer(observed).save(temp_dir.path)
                for partition in observation.get["parts"]:
                    paths.rename(
                        self.spark, temp_dir.path + partition, path + partition
                    )
            finally:
                temp_dir.remove()

        self.recover()
        self._swap_in(write_changed_partitions, len(self.partitions), label=None)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, creating the table if it does not exist."""
        self._writer(self._conform(df)).save(self.path, mode="append")
        paths.touch(self.spark, f"{self.path}/{_SUCCESS_MARKER}")

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Replace existing rows that match ``changes`` on ``keys`` and insert the remaining changes."""

        def replace_matches(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return union_all(
                [
                    join_null_safe(existing, updates.select(*keys), keys, "left_anti"),
                    updates,
                ]
            )

        self.merge(changes, replace_matches, batch_id)

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction, batch_id: int | None = None
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        If ``merge_fn`` is not idempotent (e.g. it sums counts), pass ``batch_id`` so that a replayed
        batch is not applied twice. ``changes`` is evaluated more than once; cache it if expensive.
        """
        self.recover()
        self.overwrite_partitions(
            merge_fn(self.read_partitions_of(changes), changes), batch_id
        )

    def recover(self) -> None:
        """Commit any changes that are fully staged but still pending. Idempotent."""
        for name in self._pending():
            change_dir = f"{self._changes}/pending/{name}"
            for staged_root, partition in self._staged_parts(change_dir):
                if paths.exists(self.spark, f"{self.path}{partition}"):
                    paths.rename(
                        self.spark,
                        f"{self.path}{partition}",
                        f"{change_dir}/replaced{partition}",
                    )
                paths.rename(
                    self.spark, f"{staged_root}{partition}", f"{self.path}{partition}"
                )
            paths.rename(self.spark, change_dir, f"{self._changes}/done/{name}")

    @property
    def _changes(self) -> str:
        return f"{self.path}.changes"

    def _pending(self) -> list[str]:
        return paths.children(self.spark, f"{self._changes}/pending")

    def _replace(self, df: DataFrame, depth: int, label: str | None) -> None:
        self.recover()
        if label and paths.exists(self.spark, f"{self._changes}/done/{label}"):
            return
        conformed = self._conform(df)
        rebalanced = (
            conformed.hint("rebalance", *self.partitions)
            if self.partitions
            else conformed
        )
        self._swap_in(self._writer(rebalanced).save, depth, label)

    def _swap_in(
        self, write_fn: Callable[[str], None], depth: int, label: str | None
    ) -> None:
        started_at = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S")
        staging_dir = paths.UniqueFolder(self.spark, self._changes, started_at)
        try:
            write_fn(f"{staging_dir.path}/new/{depth}")
        except Exception:
            staging_dir.remove()
            raise
        paths.touch(self.spark, f"{staging_dir.path}/new/{depth}/{_SUCCESS_MARKER}")
        paths.rename(
            self.spark,
            staging_dir.path,
            f"{self._changes}/pending/{label or staging_dir.name}",
        )
        self.recover()

    def _staged_parts(self, change_dir: str) -> Iterator[tuple[str, str]]:
        """Yield uncommitted (staged root, partition path) pairs. The root's name is the partition depth."""
        for depth in paths.children(self.spark, f"{change_dir}/new"):
            staged_root, partition_paths = f"{change_dir}/new/{depth}", [""]
            for _ in range(int(depth)):
                partition_paths = [
                    f"{p}/{child}"
                    for p in partition_paths
                    for child in paths.children(self.spark, staged_root + p)
                ]
            yield from ((staged_root, partition) for partition in partition_paths)

    def _with_partition_columns(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(sql) for name, sql in self.partitions.items()}
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        if missing_columns := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"Rows for {self.path} lack the columns {sorted(missing_columns)}"
            )
        return self._with_partition_columns(df.to(self.schema))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        return writer.partitionBy(*self.partitions) if self.partitions else writer

    def _scan(self) -> DataFrame:
        if self._pending() or not paths.exists(
            self.spark, f"{self.path}/{_SUCCESS_MARKER}"
        ):
            raise IncompleteTableError(
                f"{self.path} is not finished; run the job that writes it"
            )
        hidden_columns = (
            name for name in self.partitions if name not in self.schema.names
        )
        schema = StructType(
            [
                *self.schema,
                *(StructField(name, IntegerType()) for name in hidden_columns),
            ]
        )
        reader = self.spark.read.schema(schema)
        return reader.load(
            self.path, self.file_format.name, **self.file_format.read_options
        )


def year_partitions(date_expr: str) -> dict[str, str]:
    """Return a partition spec by calendar year of the SQL expression ``date_expr``."""
    return {"year": f"year({date_expr})"}


def month_partitions(date_expr: str) -> dict[str, str]:
    """Return a partition spec by calendar year, then month, of the SQL expression ``date_expr``."""
    return {**year_partitions(date_expr), "month": f"month({date_expr})"}


def utc_date_sql(timestamp_column: str) -> str:
    """Return SQL for a timestamp's UTC date, so partitioning is independent of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_column}) / 86400)))"
