"""Convenience queries over landed pages and files. Each takes a session and the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.runtime import repartition_scan
from tickframe.sources import fetches, pages, statistics_files
from tickframe.sources.landing import Landing


def html_first_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data rows of each fetched page's first table, with their headers and cell text."""
    pages_df = repartition_scan(Landing(spark, folder).rate_pages())
    rows_df = pages.table_rows(pages.describe(pages_df))
    return rows_df.select("page_id", "rate_id", "row_no", "headers", "cells")


def discover_rate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date and rate columns detected on each page, so that fallbacks can be reviewed."""
    return pages.report_column_positions(
        pages.check(Landing(spark, folder).rate_pages())
    )


def wide_file_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot all measures in the latest readable statistics file per rate into long format."""
    validated_df = statistics_files.validate_files(Landing(spark, folder).rate_files())
    latest_df = fetches.newest(validated_df.filter(statistics_files.is_readable()))
    return statistics_files.parse_observations(latest_df)
