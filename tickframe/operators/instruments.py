"""Enrich series with attributes from the instruments table."""

from pyspark.sql import DataFrame


def with_listing(rows: DataFrame, instruments: DataFrame, *columns: str) -> DataFrame:
    """Left join ``columns`` from the instruments table; they are null for an unmatched series.

    The table grows with the data, so it has no broadcast hint. Spark broadcasts it while its
    measured size allows, and otherwise reuses the partitioning of the series windows for the join.
    """
    return rows.join(instruments.select("series_id", *columns), "series_id", "left")
