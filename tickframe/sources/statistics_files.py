"""Parse wide monthly statistics files: a preamble, a header of measure codes, one line per month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe import events
from tickframe.events import make_finding
from tickframe.functions.dates import parse_day_first
from tickframe.functions.numbers import parse_decimal
from tickframe.functions.text import (
    decode_utf8,
    empty_to_null,
    is_blank,
    find_position,
    split_fields,
    split_lines,
)
from tickframe.operators.frames import with_columns_evaluated_once
from tickframe.sources.fetches import (
    BAD_DATE,
    FETCH_COLUMNS,
    SourceKind,
    classify_http_failure,
    when_fetch_succeeded,
)

SOURCE_KIND = SourceKind("file", events.RATES_SOURCE, "file_id", "rate_id")

# The publisher's layout: line numbers, the header field that identifies it, and the rate measure.
TITLES_LINE = 2
UNITS_LINE = 6
HEADER_LINE = 11
LAYOUT_MARKER = "Series ID"
RATE_MEASURE = "Cash Rate Target"
FALLBACK_RATE_POSITION = 2

_OUTCOME_COLUMNS = {
    "http_status": "int",
    "error_kind": "string",
    "error_text": "string",
}


def describe(files: DataFrame) -> DataFrame:
    """Add fetch metadata. Archived files have no request outcome columns and count as successful."""
    missing_columns = {
        name: dtype
        for name, dtype in _OUTCOME_COLUMNS.items()
        if name not in files.columns
    }
    with_outcome = files.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )
    return SOURCE_KIND.describe(with_outcome, classify_http_failure(events.HTTP_ERROR))


def validate_files(files: DataFrame, measure: str = RATE_MEASURE) -> DataFrame:
    """Add ``headers``, ``titles``, ``units``, ``body``, ``rate_position`` and ``defect``.

    ``measure`` is the title or the code of the rate column. A file without the layout marker
    falls back to its second column; one with the marker but without the measure is rejected.
    """
    headers = F.col("headers")
    has_marker = F.array_contains(headers, LAYOUT_MARKER)
    measure_position = F.least(
        find_position(headers, measure), find_position(F.col("titles"), measure)
    )
    unreadable_message = (
        f"The payload is not UTF-8 text with a header on line {HEADER_LINE}"
    )
    fallback_message = (
        f"No '{LAYOUT_MARKER}' header; took column {FALLBACK_RATE_POSITION} as the rate"
    )
    defect = (
        F.when(~is_readable(), make_finding(events.PARSE_ERROR, unreadable_message))
        .when(
            ~has_marker,
            make_finding(
                events.SCHEMA_CHANGE, fallback_message, events.FALLBACK_APPLIED
            ),
        )
        .when(
            measure_position.isNull(),
            make_finding(events.SCHEMA_CHANGE, f"No '{measure}' column"),
        )
    )
    rate_position = F.when(has_marker, measure_position).otherwise(
        FALLBACK_RATE_POSITION
    )
    return _split_sections(describe(files)).withColumns(
        {"rate_position": rate_position, "defect": when_fetch_succeeded(defect)}
    )


def is_readable() -> Column:
    """Return whether a validated file is text with a header, regardless of its columns."""
    return F.col("headers").isNotNull()


def parse_rates(validated_files: DataFrame) -> DataFrame:
    """Parse each line's date and rate. Lines without a valid date get a ``reason``; null rates are kept."""
    rate_text = empty_to_null(F.try_element_at("fields", "rate_position"))
    return _explode_data_lines(validated_files, "rate_position").select(
        *FETCH_COLUMNS,
        "rate_id",
        "file_id",
        "line_no",
        F.col("line_no").alias("row_no"),
        F.col("line_date").alias("effective_date"),
        parse_decimal(rate_text).alias("cash_rate_target"),
        F.when(F.col("line_date").isNull(), BAD_DATE).alias("reason"),
        empty_to_null(F.get("fields", 0)).alias("date_text"),
        rate_text.alias("value_text"),
    )


def parse_observations(validated_files: DataFrame) -> DataFrame:
    """Unpivot dated lines to one row per numeric value, with its measure's code, title and units."""
    column_no = F.col("offset") + 1

    def get_label(labels_column: str) -> Column:
        return empty_to_null(F.try_element_at(labels_column, column_no))

    observations = (
        _explode_data_lines(validated_files, "headers", "titles", "units")
        .filter(F.col("line_date").isNotNull())
        .select("*", F.posexplode("fields").alias("offset", "field"))
        .filter(column_no.between(2, F.array_size("headers")))
        .select(
            "rate_id",
            "file_id",
            "line_no",
            column_no.alias("column_no"),
            get_label("headers").alias("measure_code"),
            get_label("titles").alias("measure_title"),
            get_label("units").alias("units"),
            F.col("line_date").alias("observed_on"),
            parse_decimal(F.col("field")).alias("measure_value"),
        )
    )
    return observations.filter(F.col("measure_value").isNotNull())


def _split_sections(files: DataFrame) -> DataFrame:
    text = when_fetch_succeeded(decode_utf8(F.col("payload")))
    split_files = with_columns_evaluated_once(
        files, parts=split_lines(text, limit=HEADER_LINE + 1)
    )

    def get_line(line_no: int) -> Column:
        return F.get("parts", line_no - 1)

    sections = with_columns_evaluated_once(
        split_files,
        headers=F.when(
            ~is_blank(get_line(HEADER_LINE)), split_fields(get_line(HEADER_LINE))
        ),
        titles=split_fields(get_line(TITLES_LINE)),
        units=split_fields(get_line(UNITS_LINE)),
    )
    return sections.withColumn("body", get_line(HEADER_LINE + 1)).drop(
        "payload", "parts"
    )


def _explode_data_lines(validated_files: DataFrame, *file_columns: str) -> DataFrame:
    """Return one row per non-blank body line, with ``line_no``, ``fields`` and ``line_date``."""
    exploded_body = F.posexplode(split_lines(F.col("body"))).alias(
        "body_offset", "line"
    )
    lines = (
        validated_files.select(
            *FETCH_COLUMNS, "rate_id", "file_id", *file_columns, exploded_body
        )
        .filter(~is_blank(F.col("line")))
        .withColumn("line_no", F.col("body_offset") + HEADER_LINE + 1)
        .withColumn("fields", split_fields(F.col("line")))
    )
    return with_columns_evaluated_once(
        lines, line_date=parse_day_first(F.get("fields", 0), ("d/M/yyyy",))
    )
