"""Validate and parse quote feed responses, which contain (field, ticker) headers and rows of cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe import events
from tickframe.events import make_finding
from tickframe.functions.dates import (
    LOOKBACK_DAYS,
    is_in_lookback,
    local_date,
    utc_date,
)
from tickframe.functions.numbers import finite_or_null, whole_number
from tickframe.functions.text import find_position
from tickframe.schemas import PRICE_COLUMNS, QUOTE_FIELD_NAMES
from tickframe.sources.fetches import (
    BAD_DATE,
    FETCH_COLUMNS,
    SourceKind,
    when_fetch_succeeded,
)

SOURCE_KIND = SourceKind("api", events.QUOTES_SOURCE, "response_id", "series_id")


def describe(responses_df: DataFrame) -> DataFrame:
    """Add fetch metadata to each response. Any non-null ``error_text``, even empty, is a failure."""
    error = F.col("error_text")
    return SOURCE_KIND.describe(
        responses_df, F.when(error.isNotNull(), make_finding(events.API_ERROR, error))
    )


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Set ``defect`` for responses that are empty or missing a required column.

    ``missing_columns`` lists the missing names in sorted order. Matching is case-sensitive, and
    extra columns are allowed.
    """
    is_empty = F.coalesce(F.array_size("quotes"), F.lit(0)) == 0
    actual_fields = F.coalesce("headers.field_name", F.array())
    missing_fields = F.array_except(
        F.lit(sorted(QUOTE_FIELD_NAMES.values())), actual_fields
    )
    missing_fields_text = F.when(
        ~is_empty & (F.array_size(missing_fields) > 0),
        F.array_join(missing_fields, ","),
    )

    missing_columns = F.col("missing_columns")
    empty_finding = make_finding(events.EMPTY_RESPONSE, "The response holds no bars")
    schema_change_finding = make_finding(
        events.SCHEMA_CHANGE, F.concat(F.lit("Columns absent: "), missing_columns)
    )
    defect = F.when(is_empty, empty_finding).when(
        missing_columns.isNotNull(), schema_change_finding
    )
    return (
        describe(responses_df)
        .withColumn("missing_columns", when_fetch_succeeded(missing_fields_text))
        .withColumn("defect", when_fetch_succeeded(defect))
    )


def parse_bars(
    validated_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Explode responses into one row per quote in the lookback window before the fetch date.

    Quotes without a valid date are also returned, with a quarantine ``reason``. ``row_no``
    preserves the feed's row order. Null closes and duplicate dates are kept.
    """
    positions = [
        find_position(F.col("headers.field_name"), name).alias(column)
        for column, name in QUOTE_FIELD_NAMES.items()
    ]
    quotes_df = validated_df.withColumn("positions", F.struct(*positions)).select(
        *FETCH_COLUMNS, "positions", F.posexplode("quotes").alias("at", "quote")
    )

    def get_cell(column: str) -> Column:
        return F.try_element_at("quote.cells", F.col("positions")[column])

    trade_date = F.col("trade_date")
    bars_df = quotes_df.select(
        *FETCH_COLUMNS,
        F.col("subject_id").alias("series_id"),
        F.col("fetch_id").alias("response_id"),
        (F.col("at") + 1).alias("row_no"),
        local_date(F.col("quote.local_time")).alias("trade_date"),
        *(finite_or_null(get_cell(column)).alias(column) for column in PRICE_COLUMNS),
        whole_number(get_cell("volume")).alias("volume"),
        F.col("quote.local_time").alias("date_text"),
    )
    is_in_window = is_in_lookback(
        trade_date, utc_date(F.col("fetched_at")), lookback_days
    )
    return bars_df.filter(F.coalesce(is_in_window, F.lit(True))).withColumns(
        {
            "reason": F.when(trade_date.isNull(), BAD_DATE),
            "value_text": F.when(
                trade_date.isNull(), F.col("close_price").cast("string")
            ),
        }
    )
