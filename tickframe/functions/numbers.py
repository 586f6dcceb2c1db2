"""Numeric parsing and scaling. Missing values are always null, never NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_BIGINT_LIMIT = 2.0**63


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double; null unless the entire string is a finite decimal number."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse all of ``text`` as an optionally signed BIGINT; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def first_number(text: Column, signed: bool = True) -> Column:
    """Parse the first sequence of digits and dots in ``text``, e.g. 1.5 for ``1.50 to 2.00``.

    If ``signed`` is true, an immediately preceding hyphen or minus sign makes the number negative.
    """
    pattern = "[-−]?[0-9.]+" if signed else "[0-9.]+"
    return finite_or_null(
        F.translate(F.regexp_extract(text, pattern, 0), "−", "-").try_cast("double")
    )


def whole_number(value: Column) -> Column:
    """Truncate ``value`` to a BIGINT; null if out of range."""
    return F.when(
        (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT), value.try_cast("bigint")
    )


def log_return(close: Column, previous_close: Column) -> Column:
    """Return the natural log of the price ratio; null unless the ratio is finite and positive."""
    return F.log(finite_or_null(F.try_divide(close, previous_close)))


def relative_change(new: Column, old: Column, scale: int = 1) -> Column:
    """Return ``scale * (new - old) / old``; null if ``old`` is zero."""
    return F.try_divide((new - old) * scale, old)


def annualise(daily_stddev: Column, periods: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Annualise a daily standard deviation."""
    return daily_stddev * math.sqrt(periods)


def change_in_bps(new_rate: Column, old_rate: Column) -> Column:
    """Return the difference between two percentage rates in basis points."""
    return (new_rate - old_rate) * 100


def round_float_error(difference: Column) -> Column:
    """Round off floating-point error before comparing, e.g. 3.85% to 4.10% is 24.99999... bps."""
    return F.round(difference, 6)
