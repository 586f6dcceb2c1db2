"""Read, write and parse raw CSV files of bars and rates, whose headers vary from file to file.

Spark's CSV reader applies a schema by position and uses the first file's header for all files,
which silently swaps open and close when column order differs. Each file is therefore read whole,
mapped by column name, and given line numbers so that row order is recoverable after a shuffle.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickframe import events
from tickframe.functions.dates import parse_iso_date
from tickframe.functions.numbers import parse_decimal, parse_integer
from tickframe.functions.text import (
    decode_utf8,
    is_blank,
    find_position,
    split_fields,
    split_lines,
)
from tickframe.operators.frames import with_columns_evaluated_once
from tickframe.runtime import materialize, repartition_scan
from tickframe.schemas import PRICE_COLUMNS, QUOTE_FIELD_NAMES
from tickframe.sources.tables import EXACT_CSV

DATE_HEADER = "date"
FOLDER_SHARDS = 64

_FILES_PER_BATCH = 256


@dataclass(frozen=True)
class FileKind:
    """Parsing spec for a CSV file type. ``values`` maps output columns to (header, parser) pairs."""

    name: str
    source_name: str
    subject_column: str
    id_columns: tuple[str, ...]
    date_column: str
    values: Mapping[str, tuple[str, Callable[[Column], Column]]]

    def matches(self) -> Column:
        """Return a predicate for manifest rows of this file kind with a non-null subject."""
        return (F.col("file_kind") == self.name) & F.col(
            self.subject_column
        ).isNotNull()


BAR_FILES = FileKind(
    name="bars",
    source_name=events.QUOTES_SOURCE,
    subject_column="series_id",
    id_columns=("series_id", "rate_id"),
    date_column="trade_date",
    values={
        **{
            column: (QUOTE_FIELD_NAMES[column], parse_decimal)
            for column in PRICE_COLUMNS
        },
        "volume": (QUOTE_FIELD_NAMES["volume"], parse_integer),
    },
)
RATE_FILES = FileKind(
    name="rates",
    source_name=events.RATES_SOURCE,
    subject_column="rate_id",
    id_columns=("rate_id",),
    date_column="effective_date",
    values={"cash_rate_target": ("cash_rate_target", parse_decimal)},
)


def write_drop_files(
    drops_df: DataFrame, folder: str, shards: int = FOLDER_SHARDS
) -> DataFrame:
    """Write each drop's ``csv_text`` to ``<folder>/<shard>/<drop_id>.csv`` and return the manifest.

    The manifest replaces ``csv_text`` with ``path``, which is null if the text is null. Tasks
    write files directly, so there is no central commit or file listing. Each write is atomic,
    and task retries are idempotent.
    """
    shard = F.pmod("drop_id", F.lit(shards))
    file_path = F.format_string("%s/%s/%s.csv", F.lit(folder), shard, "drop_id")
    files_df = drops_df.withColumn(
        "path", F.when(F.col("csv_text").isNotNull(), file_path)
    )
    manifest_df = repartition_scan(files_df).mapInArrow(
        _write_files, files_df.drop("csv_text").schema
    )
    return materialize(manifest_df, "manifest")


def read_drops(manifest_df: DataFrame) -> DataFrame:
    """Add ``csv_text`` to each manifest row by reading its ``path``; null if the file is missing.

    The manifest also provides each drop's ``series_id`` and ``rate_id``. A series may have any
    number of overlapping drops.
    """
    files_df = repartition_scan(manifest_df).mapInArrow(
        _read_files, f"{manifest_df.schema.toDDL()}, content BINARY"
    )
    return files_df.withColumn("csv_text", decode_utf8(F.col("content"))).drop(
        "content"
    )


def read_files_by_subject(
    spark: SparkSession, path: str, kind: FileKind, rate_id: str | None = None
) -> DataFrame:
    """Read one row per file under ``path``, taking the series or rate ID from names like ``XYZ.csv``.

    The file path is used as ``drop_id``, so the latest date-named folder takes precedence.
    ``rate_id`` is the rate assigned to bar files.
    """
    file_stem = F.regexp_extract("path", r"([^/]+?)(?:\.csv)?\z", 1)
    id_columns = {"drop_id": F.col("path"), "rate_id": F.lit(rate_id).cast("string")}
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    decoded_df = files_df.select(
        "path", decode_utf8(F.col("content")).alias("csv_text")
    )
    return decoded_df.withColumns({**id_columns, kind.subject_column: file_stem})


def read_csv_by_header(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read CSV files of any size, matching the columns of ``ddl`` to each file's header by name.

    Empty fields become null. A missing header or a value of the wrong type raises an error.
    """
    schema = StructType.fromDDL(ddl)
    string_ddl = ", ".join(f"{name} STRING" for name in schema.names)
    options = {
        name: value
        for name, value in EXACT_CSV.read_options.items()
        if name != "lineSep"
    }
    reader = spark.read.schema(string_ddl).options(**options).option("header", False)
    lines_df = reader.csv(path).select(
        "_metadata.file_path", F.array(*schema.names).alias("fields")
    )
    is_header = F.array_size(F.array_except(F.lit(schema.names), "fields")) == 0
    lines_df = materialize(lines_df.withColumn("is_header", is_header), "csv-lines")
    headers_df = (
        lines_df.filter("is_header")
        .groupBy("file_path")
        .agg(F.min("fields").alias("header"))
    )
    missing_header_error = F.raise_error(F.concat(F.lit("No header in "), "file_path"))

    def get_field(name: str) -> Column:
        return F.element_at(
            "fields",
            F.coalesce(find_position(F.col("header"), name), missing_header_error),
        )

    rows_df = lines_df.filter("NOT is_header").join(headers_df, "file_path", "left")
    return rows_df.select(
        *(
            get_field(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def parse_files(files_df: DataFrame, kind: FileKind) -> DataFrame:
    """Parse each file into an array of typed ``rows``, with any rejection reason in ``refusal``.

    The whole file is rejected if it is missing, lacks a column or has a line without a valid date.
    """
    required_headers = [DATE_HEADER, *(header for header, _ in kind.values.values())]
    with_lines_df = with_columns_evaluated_once(
        files_df, lines=split_lines(F.col("csv_text"))
    )
    with_header_df = with_columns_evaluated_once(
        with_lines_df, header=split_fields(F.get("lines", 0))
    )
    positions = F.struct(
        *(find_position(F.col("header"), name).alias(name) for name in required_headers)
    )
    with_positions_df = with_columns_evaluated_once(with_header_df, positions=positions)
    parsed_df = with_columns_evaluated_once(
        with_positions_df, rows=_parse_typed_rows(kind)
    )

    missing_headers = F.array_except(F.lit(required_headers), "header")
    invalid_date_rows = F.filter("rows", lambda row: row[kind.date_column].isNull())
    first_invalid_line = F.get(invalid_date_rows, 0)["line_no"]
    rejection_reason = (
        F.when(F.col("lines").isNull(), "the file is missing")
        .when(
            F.array_size(missing_headers) > 0,
            F.concat(F.lit("no column "), F.array_join(missing_headers, ", ")),
        )
        .otherwise(
            F.concat(F.lit("no valid date on line "), first_invalid_line.cast("string"))
        )
    )
    return parsed_df.select(
        "drop_id", *kind.id_columns, "rows", rejection_reason.alias("refusal")
    )


def explode_data_rows(parsed_df: DataFrame, kind: FileKind) -> DataFrame:
    """Explode accepted files into one row per data line. Duplicate dates are kept."""
    lines_df = parsed_df.filter(F.col("refusal").isNull()).select("*", F.inline("rows"))
    return lines_df.select(
        "drop_id", "line_no", *kind.id_columns, kind.date_column, *kind.values
    )


def build_rejected_file_events(parsed_df: DataFrame, kind: FileKind) -> DataFrame:
    """Build one quality event per rejected file, including the rejection reason."""
    rejected_df = parsed_df.filter(F.col("refusal").isNotNull()).withColumns(
        {
            "source_name": F.lit(kind.source_name),
            "subject_id": F.col(kind.subject_column),
        }
    )
    detail = F.format_string("File %s refused: %s", "drop_id", "refusal")
    finding = events.make_finding(events.PARSE_ERROR, detail, events.QUARANTINED)
    return events.to_log_events(events.select_findings(rejected_df, finding))


def _resolve_path(path: str, fs_cache: dict) -> tuple[FileSystem, str]:
    """Resolve ``path`` to a file system and a path within it, caching lookups per folder."""
    folder, _, file_name = path.rpartition("/")
    if folder not in fs_cache:
        fs_cache[folder] = FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
    file_system, fs_folder = fs_cache[folder]
    return file_system, f"{fs_folder}/{file_name}"


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = {}
    for batch in batches:
        for path, text in zip(
            *batch.select(["path", "csv_text"]).drop_null().to_pydict().values()
        ):
            file_system, fs_path = _resolve_path(path, fs_cache)
            folder = fs_path.rpartition("/")[0]
            file_system.create_dir(folder)
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as file:
                file.write(text.encode())
            file_system.move(temp_path, fs_path)
        yield batch.drop_columns("csv_text")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = {}

    def read_bytes(path: str) -> bytes | None:
        file_system, fs_path = _resolve_path(path, fs_cache)
        try:
            with file_system.open_input_stream(fs_path) as file:
                return file.read()
        except FileNotFoundError:
            return None

    for batch in batches:
        for offset in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(offset, _FILES_PER_BATCH)
            contents = [path and read_bytes(path) for path in chunk["path"].to_pylist()]
            yield chunk.append_column("content", pa.array(contents, pa.binary()))


def _parse_typed_rows(kind: FileKind) -> Column:
    def split_data_line(line: Column, index: Column) -> Column:
        numbered_line = F.struct(
            (index + 1).alias("line_no"), split_fields(line).alias("fields")
        )
        return F.when((index > 0) & ~is_blank(line), numbered_line)

    def parse_row(line: Column) -> Column:
        def get_field(header: str) -> Column:
            return F.try_element_at(line["fields"], F.col("positions")[header])

        values = [
            parser(get_field(header)).alias(name)
            for name, (header, parser) in kind.values.items()
        ]
        date = parse_iso_date(get_field(DATE_HEADER)).alias(kind.date_column)
        return F.struct(line["line_no"].alias("line_no"), date, *values)

    return F.transform(
        F.array_compact(F.transform("lines", split_data_line)), parse_row
    )
