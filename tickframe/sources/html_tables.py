"""Arrow UDFs that extract the first table from a column of HTML pages.

Spark's XML functions reject ordinary HTML, so this step runs in Python. The parser follows the
browser rules that matter for tables: tags are case-insensitive, end tags are optional, and the
contents of comments and scripts are ignored.
"""

import re
from collections.abc import Iterator
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z)
      | <(?P<tag>/?[a-z][^\s/>]*+)
        (?P<attributes>[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LEADING_DIGITS = re.compile(r"""["']?\s*([0-9]{1,9})""")
_MAX_COLSPAN = 1000  # Maximum allowed by the HTML standard.
_ROW_ENDS = {
    "tr",
    "/tr",
    "thead",
    "/thead",
    "tbody",
    "/tbody",
    "tfoot",
    "/tfoot",
    "/table",
}
_CELL_ENDS = _ROW_ENDS | {"td", "/td", "th", "/th"}


def parse_first_table(html: Column) -> Column:
    """Return all rows of the first table, header first, each as an array of cell strings."""
    return F.arrow_udf(_tables, "array<array<string>>").asNondeterministic()(html)


def parse_first_table_header(html: Column) -> Column:
    """Return the header row of the first table, or null if the table has no data rows."""
    # Mark the UDF non-deterministic so Catalyst does not re-evaluate it in every filter.
    return F.arrow_udf(_headers, "array<string>").asNondeterministic()(html)


def _tables(pages: pa.Array) -> pa.Array:
    tables = [list(_iter_rows(page.as_py() or "")) for page in pages]
    return pa.array(tables, pa.list_(pa.list_(pa.string())))


def _headers(pages: pa.Array) -> pa.Array:
    leading_rows = (list(islice(_iter_rows(page.as_py() or ""), 2)) for page in pages)
    return pa.array(
        [rows[0] if rows[1:] else None for rows in leading_rows], pa.list_(pa.string())
    )


def _iter_tags(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (preceding text, tag name, attributes) for each tag inside the first table."""
    matches = _MARKUP.finditer(html)
    table_start = next(
        (match for match in matches if (match["tag"] or "").lower() == "table"), None
    )
    if table_start is None:
        return
    position = table_start.end()
    for match in matches:
        tag = (match["tag"] or "").lower()
        if tag in ("table", "/table"):
            yield html[position : match.start()], "/table", ""
            return
        yield html[position : match.start()], tag, match["attributes"]
        position = match.end()
    yield html[position:], "/table", ""


def _iter_rows(html: str) -> Iterator[list[str]]:
    row, cell_parts, colspan = [], [], 0
    for text, tag, attributes in _iter_tags(html):
        if colspan:
            cell_parts.append(text + " " if tag == "br" else text)
            if tag in _CELL_ENDS:
                row += [" ".join(unescape("".join(cell_parts)).split())] * colspan
                cell_parts, colspan = [], 0
        if tag in ("td", "th"):
            colspan = _parse_colspan(attributes) if attributes else 1
        elif row and tag in _ROW_ENDS:
            yield row
            row = []


def _parse_colspan(attributes: str) -> int:
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "colspan" and (digits := _LEADING_DIGITS.match(value)):
            return min(max(int(digits[1]), 1), _MAX_COLSPAN)
    return 1
