"""Validate and parse web pages whose first table lists rate decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe import events
from tickframe.events import make_finding
from tickframe.functions.dates import parse_day_first
from tickframe.functions.numbers import first_number
from tickframe.functions.text import empty_to_null, is_blank, find_position
from tickframe.operators.frames import with_columns_evaluated_once
from tickframe.runtime import limit_arrow_batches
from tickframe.sources.fetches import (
    BAD_DATE,
    BAD_RATE,
    FETCH_COLUMNS,
    SourceKind,
    classify_http_failure,
    when_fetch_succeeded,
)
from tickframe.sources.html_tables import parse_first_table, parse_first_table_header

SOURCE_KIND = SourceKind("page", events.RATES_SOURCE, "page_id", "rate_id")

# Fallback positions (1-based) of the date and rate columns when no header matches.
DEFAULT_DATE_POSITION = 1
DEFAULT_RATE_POSITION = 3


def describe(pages: DataFrame) -> DataFrame:
    """Add fetch metadata to each page. An HTTP error page is a failure even if it has a table."""
    return SOURCE_KIND.describe(pages, classify_http_failure(events.SCRAPE_ERROR))


def check(pages: DataFrame) -> DataFrame:
    """Add the first table's ``headers``, and set ``defect`` if a page is blank or has no data rows."""
    limit_arrow_batches(pages.sparkSession)
    blank_finding = make_finding(events.PARSE_ERROR, "The page is blank")
    no_rows_finding = make_finding(
        events.EMPTY_RESPONSE, "The page has no table with rows"
    )
    defect = F.when(is_blank(F.col("html")), blank_finding).when(
        F.col("headers").isNull(), no_rows_finding
    )
    return (
        describe(pages)
        .withColumn(
            "headers", parse_first_table_header(when_fetch_succeeded(F.col("html")))
        )
        .withColumn("defect", when_fetch_succeeded(defect))
    )


def detect_column_positions(headers: Column) -> Column:
    """Return a struct of ``date_position``, ``rate_position`` and ``used_default`` for a header row."""
    names = F.transform(headers, lambda header: F.lower(header))
    is_date = F.transform(
        names, lambda name: name.contains("date") | name.contains("effective")
    )
    is_rate = F.transform(
        names, lambda name: name.contains("rate") & ~name.contains("change")
    )
    date_position = find_position(is_date, True)
    rate_position = find_position(is_rate, True)
    return F.struct(
        F.coalesce(date_position, F.lit(DEFAULT_DATE_POSITION)).alias("date_position"),
        F.coalesce(rate_position, F.lit(DEFAULT_RATE_POSITION)).alias("rate_position"),
        (date_position.isNull() | rate_position.isNull()).alias("used_default"),
    )


def report_column_positions(validated_df: DataFrame) -> DataFrame:
    """Report the date and rate columns of each page with data rows, flagging fallback positions."""
    positions_df = validated_df.filter(F.col("headers").isNotNull()).withColumn(
        "chosen", detect_column_positions(F.col("headers"))
    )
    return positions_df.select(
        "page_id",
        "rate_id",
        "chosen.date_position",
        F.lower(F.try_element_at("headers", "chosen.date_position")).alias(
            "date_header"
        ),
        "chosen.rate_position",
        F.lower(F.try_element_at("headers", "chosen.rate_position")).alias(
            "rate_header"
        ),
        "chosen.used_default",
    )


def table_rows(described: DataFrame) -> DataFrame:
    """Explode each fetched page into data rows with ``row_no``, ``headers``, ``chosen`` and ``cells``."""
    limit_arrow_batches(described.sparkSession)
    tables_df = (
        described.withColumn(
            "table", parse_first_table(when_fetch_succeeded(F.col("html")))
        )
        .withColumn("headers", F.get("table", 0))
        .withColumn("chosen", detect_column_positions(F.col("headers")))
    )
    page_columns = (*FETCH_COLUMNS, "page_id", "rate_id", "headers", "chosen")
    rows_df = tables_df.select(
        *page_columns, F.posexplode("table").alias("row_no", "cells")
    )
    return rows_df.filter(F.col("row_no") > 0)


def parse_decisions(described: DataFrame) -> DataFrame:
    """Parse each data row's date and rate, setting a quarantine ``reason`` if either is invalid."""
    raw_values_df = table_rows(described).select(
        *FETCH_COLUMNS,
        "page_id",
        "rate_id",
        "row_no",
        empty_to_null(F.try_element_at("cells", "chosen.date_position")).alias(
            "date_text"
        ),
        empty_to_null(F.try_element_at("cells", "chosen.rate_position")).alias(
            "value_text"
        ),
    )
    parsed_df = with_columns_evaluated_once(
        raw_values_df,
        effective_date=parse_day_first(F.col("date_text")),
        cash_rate_target=first_number(F.col("value_text")),
    )
    is_date_null = F.col("effective_date").isNull()
    is_rate_null = F.col("cash_rate_target").isNull()
    return parsed_df.withColumn(
        "reason", F.when(is_date_null, BAD_DATE).when(is_rate_null, BAD_RATE)
    )
