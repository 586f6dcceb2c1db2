"""Text formatting and colours for the dashboard. Numbers are rounded half to even."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.signals import AMBER, GREEN, NO_DATA, RED, classify_rate_move

# Dashboard label and colour for each status.
STATUS_STYLES = {
    NO_DATA: ("No Data", "#999999"),
    RED: ("RED — High market stress", "#E63946"),
    AMBER: ("AMBER — Elevated volatility", "#F4A261"),
    GREEN: ("GREEN — Normal conditions", "#2A9D8F"),
}
_MISSING_TEXT = "nan"
# At or above this magnitude, Spark's built-in formatting loses digits of the exact binary value.
_LARGE_VALUE_THRESHOLD = 2.0**40


def get_status_style(status: Column) -> Column:
    """Return a struct with the ``label`` and ``colour`` for a status."""
    styles = [
        F.when(
            status == name,
            F.struct(F.lit(label).alias("label"), F.lit(colour).alias("colour")),
        )
        for name, (label, colour) in STATUS_STYLES.items()
    ]
    return F.coalesce(*styles)


def date_text(date: Column) -> Column:
    """Format a date, e.g. ``06 Oct 2025``."""
    return F.date_format(date, "dd MMM yyyy")


def price_text(price: Column) -> Column:
    """Format a price with thousands separators and no decimals, e.g. ``5,204``."""
    return F.coalesce(_grouped(price, 0), F.lit(_MISSING_TEXT))


def rate_text(rate: Column) -> Column:
    """Format a rate as a percentage with two decimals, e.g. ``1.80%``."""
    return F.concat(
        F.coalesce(_format_ungrouped(rate, 2), F.lit(_MISSING_TEXT)), F.lit("%")
    )


def format_rate_move(rate_name: Column, change_bps: Column) -> Column:
    """Format a rate move, e.g. ``NRV-CASH Cut 25bps``."""
    bps_text = F.concat(_format_ungrouped(F.abs(change_bps), 0), F.lit("bps"))
    return F.concat_ws(" ", rate_name, classify_rate_move(change_bps), bps_text)


def _format_ungrouped(value: Column, decimals: int) -> Column:
    return F.translate(_grouped(value, decimals), ",", "")


def _grouped(value: Column, decimals: int) -> Column:
    magnitude, scale = F.abs(value), 10**decimals
    scaled_remainder = F.rint(magnitude % 2 * scale)
    integer_text = _format_exact_digits(
        magnitude - magnitude % 2 + F.floor(scaled_remainder / scale)
    )
    fraction_digits = scaled_remainder.cast("int") % scale
    fraction_text = (
        F.format_string(f".%0{decimals}d", fraction_digits) if decimals else F.lit("")
    )
    exact_text = F.concat(
        F.when(value < 0, "-").otherwise(""), integer_text, fraction_text
    )
    is_large = (magnitude >= _LARGE_VALUE_THRESHOLD) & (magnitude < math.inf)
    return F.when(is_large, exact_text).otherwise(F.format_number(value, decimals))


def _format_exact_digits(value: Column) -> Column:
    """Format an integer-valued double exactly, with thousands separators.

    Splits the value of the leading bits into base-1000 groups, then repeatedly doubles with carry.
    """
    exponent = F.greatest(F.floor(F.log2(value)) - 54, F.lit(0)).cast("int")
    mantissa_text = F.format_number((value / F.pow(2, exponent)).cast("long"), 0)
    zero_padding = F.array_repeat(F.lit(0), (exponent / 9).cast("int") + 1)

    def double_groups(groups: Column, _: Column) -> Column:
        def get_carry(index: Column) -> Column:
            return F.when(F.get(groups, index + 1) >= 500, 1).otherwise(0)

        return F.transform(
            groups, lambda group, index: group * 2 % 1000 + get_carry(index)
        )

    initial_groups = F.concat(
        zero_padding, F.split(mantissa_text, ",").cast("array<int>")
    )
    groups = F.aggregate(
        F.array_repeat(F.lit(0), exponent), initial_groups, double_groups
    )
    padded = F.transform(groups, lambda group: F.format_string("%03d", group))
    return F.ltrim(F.array_join(padded, ","), F.lit("0,"))
