"""Pure-Python reference implementation of the parsing rules, using standard library parsers."""

import csv
import datetime
import math
import re
from html.parser import HTMLParser
from types import SimpleNamespace

import pyarrow.parquet as pq

BAR_HEADERS = ["Open", "High", "Low", "Close", "Volume"]
HALTED = "PIPELINE_HALTED"


def load(folder: str, table: str) -> list[SimpleNamespace]:
    """Load the rows of a landing table."""
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def load_responses(folder: str) -> list[SimpleNamespace]:
    """Load and validate the quote responses, oldest first."""
    fetches = _load_fetches(
        folder, "quote_responses", "api", "response_id", "series_id"
    )
    for fetch in fetches:
        missing_headers = set(BAR_HEADERS) - {
            entry and entry["field_name"] for entry in fetch.headers or []
        }
        if fetch.error_text is not None:
            fetch.failure = "API_ERROR"
        elif not fetch.quotes:
            fetch.defect = "EMPTY_RESPONSE"
        elif missing_headers:
            fetch.defect, fetch.missing = "SCHEMA_CHANGE", ",".join(
                sorted(missing_headers)
            )
    return fetches


def pages(folder: str) -> list[SimpleNamespace]:
    """Load and validate the rate pages, oldest first, with their tables and parsed ``rows``."""
    fetches = _load_fetches(folder, "rate_pages", "page", "page_id", "rate_id")
    for page in fetches:
        page.failure = _classify_http_failure(page, "SCRAPE_ERROR")
        table = [] if page.failure else parse_first_table(page.html or "")
        page.headers, page.cells = (table[0], table[1:]) if table[1:] else (None, [])
        if page.headers:
            _parse_decisions(page)
        elif not page.failure:
            page.defect = (
                "EMPTY_RESPONSE" if (page.html or "").strip() else "PARSE_ERROR"
            )
    return fetches


def files(folder: str) -> list[SimpleNamespace]:
    """Load and validate the statistics files, oldest first, with ``lines`` and parsed ``rows``."""
    fetches = _load_fetches(folder, "rate_files", "file", "file_id", "rate_id")
    for file in fetches:
        file.failure = _classify_http_failure(file, "HTTP_ERROR")
        if not file.failure:
            _parse_statistics(file)
    return fetches


def halts(fetch: SimpleNamespace) -> bool:
    """Return whether a fetch halts the pipeline."""
    return bool(fetch.failure or fetch.defect) and fetch.disposition == HALTED


def get_latest_usable_fetches(fetches: list[SimpleNamespace]) -> list[SimpleNamespace]:
    """Return the latest fetch for each subject, ignoring those that halt the pipeline."""
    return list(
        {fetch.subject: fetch for fetch in fetches if not halts(fetch)}.values()
    )


def get_valid_rows(fetches: list[SimpleNamespace]) -> list[tuple]:
    """Return a (fetch, row) pair for every row of ``fetches`` that is not rejected."""
    return [(fetch, row) for fetch in fetches for row in fetch.rows if not row.reason]


def load_csv_rows(folder: str, kind: str) -> list[tuple]:
    """Parse the data rows of the bar or rate CSV files, skipping files that fail validation."""
    required_headers = [
        "date",
        *(BAR_HEADERS if kind == "bars" else ["cash_rate_target"]),
    ]
    rows = []
    for drop in load(folder, "csv_drops"):
        ids = (drop.series_id, drop.rate_id) if kind == "bars" else (drop.rate_id,)
        header_line, *lines = re.split("\r?\n", drop.csv_text or "")
        if (
            drop.file_kind != kind
            or ids[0] is None
            or not set(required_headers) <= set(fields(header_line))
        ):
            continue
        positions = [fields(header_line).index(header) for header in required_headers]
        parsed_rows = []
        for line_no, line in enumerate(lines, 2):
            if line.strip():
                raw_date, *raw_values = (
                    get_item_or_none(fields(line), position) for position in positions
                )
                values = [
                    *map(decimal, raw_values[:4]),
                    *map(_parse_integer, raw_values[4:]),
                ]
                parsed_rows.append(
                    (drop.drop_id, line_no, *ids, _parse_date(raw_date), *values)
                )
        rows += parsed_rows if all(row[2 + len(ids)] for row in parsed_rows) else []
    return rows


def parse_first_table(html: str) -> list[list[str]]:
    """Return the non-empty rows of the first HTML table."""
    parser = _TableParser()
    parser.feed(html)
    parser.close()
    return [
        [
            " ".join("".join(fragments).split())
            for fragments, colspan in row
            for _ in range(colspan)
        ]
        for row in parser.rows
        if row
    ]


def fields(line: str) -> list[str]:
    """Split a CSV line into unquoted, stripped fields."""
    return [
        field.strip() for field in next(csv.reader([line], skipinitialspace=True))
    ] or [""]


def get_item_or_none(items: list[str], index: int) -> str | None:
    """Return the item at ``index``, or None if it is missing or empty."""
    return items[index] or None if index < len(items) else None


def decimal(text: str | None) -> float | None:
    """Parse a finite decimal number, returning None for invalid input."""
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE") else math.nan
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows = [[]]
        self.texts = []
        self.table_tags = 0

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        if tag == "br":
            self.texts.append(" ")
        elif tag in ("td", "th") and self.table_tags == 1:
            colspan = dict(attrs).get("colspan") or ""
            self.rows[-1].append(
                (self.texts, max(int(colspan), 1) if colspan.isdigit() else 1)
            )

    def handle_endtag(self, tag):
        self.table_tags += tag == "table"
        if tag in ("tr", "thead", "tbody", "tfoot"):
            self.rows.append([])
        if tag in ("td", "th", "tr", "thead", "tbody", "tfoot", "table"):
            self.texts = []

    def handle_data(self, data):
        self.texts.append(data)


def _load_fetches(
    folder: str, table: str, kind: str, id_col: str, subject_col: str
) -> list[SimpleNamespace]:
    fetches = load(folder, table)
    for fetch in fetches:
        fetch.kind, fetch.id, fetch.subject = (
            kind,
            getattr(fetch, id_col),
            getattr(fetch, subject_col),
        )
        fetch.failure = fetch.defect = fetch.missing = fetch.layout = None
        fetch.disposition, fetch.rows = HALTED, []
    return sorted(fetches, key=lambda fetch: (fetch.fetched_at, fetch.id))


def _classify_http_failure(fetch: SimpleNamespace, default_failure: str) -> str | None:
    if fetch.error_kind is not None or 400 <= (fetch.http_status or 0) <= 599:
        return "API_TIMEOUT" if fetch.error_kind == "timeout" else default_failure
    return None


def _parse_decisions(page: SimpleNamespace) -> None:
    page.layout = [header.lower() for header in page.headers]
    date_indices = [
        i for i, name in enumerate(page.layout) if re.search("date|effective", name)
    ]
    rate_indices = [
        i for i, name in enumerate(page.layout) if re.match("(?!.*change).*rate", name)
    ]
    page.date_at, page.rate_at = min(date_indices, default=0), min(
        rate_indices, default=2
    )
    page.guessed = not (date_indices and rate_indices)
    for row_no, cells in enumerate(page.cells, 1):
        raw_values = get_item_or_none(cells, page.date_at), get_item_or_none(
            cells, page.rate_at
        )
        date = _parse_date(
            raw_values[0], "%d %b %Y", "%d %B %Y", "%d-%b-%Y", "%d/%m/%Y"
        )
        number_match = re.search("[0-9.]+", raw_values[1] or "")
        rate = number_match and decimal(number_match[0])
        if rate and raw_values[1][: number_match.start()].endswith(("-", "−")):
            rate = -rate
        reason = "BAD_DATE" if date is None else "BAD_RATE" if rate is None else None
        page.rows.append(
            SimpleNamespace(
                no=row_no, day=date, rate=rate, texts=raw_values, reason=reason
            )
        )


def _parse_statistics(file: SimpleNamespace) -> None:
    try:
        lines = re.split("\r?\n", (file.payload or b"").decode())
    except UnicodeDecodeError:
        lines = []
    if len(lines) < 11 or not lines[10].strip():
        file.defect = "PARSE_ERROR"
        return
    file.lines = [fields(line) for line in lines]
    titles, header = file.lines[1], file.lines[10]
    file.layout = [name.lower() for name in header[:1] + titles[1:]]
    rate_header = "Cash Rate Target"
    rate_indices = [
        names.index(rate_header) for names in (header, titles) if rate_header in names
    ]
    if "Series ID" not in header:
        file.defect, file.disposition, rate_indices = (
            "SCHEMA_CHANGE",
            "SCHEMA_FALLBACK_APPLIED",
            [1],
        )
    elif not rate_indices:
        file.defect, rate_indices = "SCHEMA_CHANGE", [1]
    for line_no, (line, cells) in enumerate(zip(lines[11:], file.lines[11:]), 12):
        if line.strip():
            raw_values = get_item_or_none(cells, 0), get_item_or_none(
                cells, min(rate_indices)
            )
            date = _parse_date(raw_values[0], "%d/%m/%Y")
            rate = decimal(raw_values[1])
            reason = None if date else "BAD_DATE"
            row = SimpleNamespace(
                no=line_no, day=date, rate=rate, texts=raw_values, reason=reason
            )
            file.rows.append(row)


def _parse_date(text: str | None, *formats: str) -> datetime.date | None:
    iso_formats = ["%Y-%m-%d"] if len(text or "") == 10 else []
    for pattern in (*formats, *iso_formats) if text and text.isascii() else ():
        try:
            return datetime.datetime.strptime(text, pattern).date()
        except ValueError:
            continue
    return None


def _parse_integer(text: str | None) -> int | None:
    is_int64 = re.fullmatch("[+-]?[0-9]+", text or "") and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None
