"""Helpers for parsing delimited text whose schema varies between files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_END_PATTERN = r"\r?\n"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_QUOTE_OR_SPACE_PATTERN = r'(?U)["\s]'
# Matches a comma followed by either a fully quoted field or everything up to the next comma.
_CSV_FIELD_PATTERN = r'(?U),\s*+("(?:[^"]++|"")*+"(?=\s*+(?:,|\z))|[^,]*+)'


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def split_lines(text: Column, limit: int = -1) -> Column:
    """Split ``text`` on LF or CRLF. With a ``limit``, the last element holds the remainder."""
    return F.split(text, _LINE_END_PATTERN, limit)


def decode_utf8(payload: Column) -> Column:
    """Decode ``payload`` as UTF-8 and strip the byte-order mark; null if it is not valid UTF-8."""
    return F.ltrim(F.try_validate_utf8(payload.cast("string")), F.lit(_BYTE_ORDER_MARK))


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing quotes and surrounding whitespace."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    cleaned = F.transform(fields, lambda field: strip(_unquote(field)))
    return F.when(line.rlike(_QUOTE_OR_SPACE_PATTERN), cleaned).otherwise(
        F.split(line, ",")
    )


def find_position(items: Column, target: str | bool) -> Column:
    """Return the 1-based position of the first element equal to ``target``; null if not found."""
    return F.nullif(F.array_position(items, target), F.lit(0)).cast("int")


def _unquote(field: Column) -> Column:
    is_quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
