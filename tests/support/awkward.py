"""Generate a small landing folder with a high density of edge cases and malformed data.

All names, URLs and corrupted text are synthetic.
"""

import datetime
import math
import random
from pathlib import Path

from tests.support.builders import at, day, write_landing

SERIES_IDS = [
    "^NORVIA60",
    "AAA",
    "aaa",
    'Ünï,"q"',
    " pad ",
    "TWIN1",
    "TWIN2",
    "THIN",
    "FLAT",
    "FEW",
]
SERIES_IDS += ["UNLISTED", "😀", "\uffee"]
RATE_IDS = ["R1", "r1", "R 2", "LATE", "ENDED"]
FIRST, LAST = day("2023-11-20"), day("2025-10-20")
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EVENT_TYPES = ["API_ERROR", "API_TIMEOUT", "PARSE_ERROR", "parse_error ", "NULL_VALUES"]
EVENT_DETAILS = [
    None,
    "",
    " ",
    'a,"b"',
    "c:\\d\\",
    '\\"',
    " x\ny\r\nz\r ",
    '""',
    "#é😀",
    "w" * 5000,
]
DATE_FORMATS = [
    "%d %b %Y",
    "%-d %B %Y",
    "%-d-%b-%Y",
    "%-d/%-m/%Y",
    "%d/%m/%Y",
    "%Y-%m-%d",
]
INVALID_DATES = [
    "31/02/2025",
    "2025-02-30",
    "2025-3-6",
    "6 Sept 2025",
    "6-March-2025",
    "1/1/25",
    "",
]
INVALID_DATES += ["0000-01-01", "6 Mar 2025 (a)", "２０２５-03-06", "13/13/2025"]
EDGE_CASE_NUMBERS = [
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "1e2",
    "+.5",
    "5.",
    "1d",
    "0x10",
    "1_0",
    "-0",
]
EDGE_CASE_RATE_CELLS = [
    "1.50 to 2.00",
    "0.2.5",
    "approx. 3",
    "&minus;0.10%",
    "- 1",
    "hold",
    "",
]
EDGE_CASE_RATE_CELLS += ["9" * 400]


def write_edge_case_landing(folder: Path, seed: int) -> str:
    """Generate all landing tables from ``seed`` and write them to ``folder``."""
    rng = random.Random(seed)
    return write_landing(
        folder,
        bars_raw=_add_duplicates(rng, _add_ingest_seq(rng, _generate_bars(rng))),
        rates_raw=_add_duplicates(rng, _add_ingest_seq(rng, _generate_decisions(rng))),
        instruments=_generate_instruments(rng),
        trading_calendar=_generate_calendar(rng),
        quote_responses=[
            _generate_response(rng, key) for key in rng.sample(range(-9, 999), 60)
        ],
        rate_pages=[
            (key, *_generate_request(rng), _generate_html_page(rng))
            for key in rng.sample(range(999), 50)
        ],
        rate_files=[
            (key, *_generate_request(rng), _generate_statistics_file(rng))
            for key in rng.sample(range(999), 50)
        ],
        csv_drops=[
            _generate_csv_drop(rng, key) for key in rng.sample(range(-20, 99), 40)
        ],
        quality_log=_add_duplicates(rng, [_generate_event(rng) for _ in range(400)]),
        bars_as_quoted=_add_duplicates(
            rng, [(*r[:2], *r[3:]) for r in _add_ingest_seq(rng, _generate_bars(rng))]
        ),
        corporate_actions=_add_duplicates(
            rng, [_generate_corporate_action(rng, seq) for seq in range(200)]
        ),
    )


def _maybe_replace(
    rng: random.Random, default, replacements: list, probability: float = 0.05
):
    return rng.choice(replacements) if rng.random() < probability else default


def _date_range(
    first: datetime.date = FIRST, last: datetime.date = LAST
) -> list[datetime.date]:
    return [first + datetime.timedelta(n) for n in range((last - first).days + 1)]


def _add_ingest_seq(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend an ``ingest_seq`` that follows fetch time, with some rows out of order."""
    rows = sorted(
        rows, key=lambda row: row[-1].timestamp() + _maybe_replace(rng, 0, [-4e6, 4e6])
    )
    return [((n - 50) * 90_000, *row) for n, row in enumerate(rows)]


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_bars(rng: random.Random) -> list[tuple]:
    shared_returns = {date: rng.gauss(0, 0.012) for date in _date_range()}
    rows = []
    for series_id in SERIES_IDS:
        is_correlated = series_id.startswith("TWIN")
        is_flat = series_id == "FLAT"
        density = (
            1 if is_correlated else {"THIN": 0.04, "FEW": 0.006}.get(series_id, 0.92)
        )
        error_rate = 0 if is_correlated or is_flat else 0.02
        dates = (
            _date_range()
            if is_correlated
            else _date_range()[rng.choice([0, 0, 200]) : rng.choice([None, -40])]
        )
        price, rate_id, frozen_bars_left = 100.0, rng.choice(RATE_IDS[:3]), 0
        for date in dates:
            if rng.random() >= density * (1 if date.weekday() < 5 else error_rate):
                continue
            frozen_bars_left = _maybe_replace(
                rng, frozen_bars_left - 1, [4, 5, 20], error_rate / 2
            )
            volatility = 0.012 + 0.008 * math.sin(
                date.toordinal() / 25 + len(series_id)
            )
            log_return = (
                shared_returns[date] + rng.gauss(0, 0.001)
                if is_correlated
                else rng.gauss(0, volatility)
            )
            price *= 1 if frozen_bars_left > 0 or is_flat else math.exp(log_return)
            rate_id = _maybe_replace(rng, rate_id, [*RATE_IDS, None, "UNKNOWN"], 0.005)
            for _ in range(_maybe_replace(rng, 1, [2, 3, 9], 0.1)):
                bad_prices = [*NON_FINITE_VALUES, 0.0, -price, price * 100, price + 1]
                prices = [
                    _maybe_replace(rng, price * factor, bad_prices, error_rate)
                    for factor in (1, 1.01, 0.99, 1)
                ]
                volume = _maybe_replace(
                    rng, rng.choice([100, 200]), [None, 0, -1, 10**12]
                )
                hours = _maybe_replace(
                    rng, 18, [-30, 8, 9, 9.5, 9.75, 15.99, 16, 24, 200, 2000], 0.2
                )
                rows.append(
                    (series_id, rate_id, date, *prices, volume, at(date, hours))
                )
    return rows


def _generate_decisions(rng: random.Random) -> list[tuple]:
    date_ranges = {
        "LATE": _date_range(day("2025-06-01")),
        "ENDED": _date_range(last=day("2024-04-30")),
    }
    rows = []
    for rate_id in RATE_IDS:
        level = 1.0
        for date in date_ranges.get(rate_id) or _date_range(
            day("2023-01-31"), day("2025-12-31")
        ):
            if rng.random() < (0.15 if date.day in (1, 30, 31) else 0.04):
                level = round(
                    level + rng.choice([-0.5, -0.25, -0.1, 0, 0.255, 0.25, 0.4]), 3
                )
                for _ in range(_maybe_replace(rng, 1, [2, 3, 8], 0.3)):
                    value = _maybe_replace(
                        rng,
                        level,
                        [*NON_FINITE_VALUES, level + 0.25, level + 0.25],
                        0.15,
                    )
                    hours = _maybe_replace(rng, 3, [-100, 18, 42, 700, 9000], 0.4)
                    rows.append((rate_id, date, value, at(date, hours)))
    return rows


def _generate_corporate_action(rng: random.Random, seq: int) -> tuple:
    ex_date = rng.choice(
        [day("2020-01-01"), day("2025-10-17"), day("2025-10-18"), *_date_range()[::37]]
    )
    split_ratio = _maybe_replace(
        rng, None, [*NON_FINITE_VALUES, 0.0, -2.0, 1.0, 2.0, 3.0, 0.1], 0.5
    )
    dividend = _maybe_replace(
        rng, 1.5, [*NON_FINITE_VALUES, 0.0, -1.0, 100.0, 1e6], 0.4
    )
    return seq, rng.choice([*SERIES_IDS[1:], "NO BARS"]), ex_date, split_ratio, dividend


def _generate_instruments(rng: random.Random) -> list[tuple]:
    return [
        (
            series_id,
            rng.choice([None, f'"{series_id}" & Co']),
            _maybe_replace(rng, "share", [None, "Share", "fund"], 0.3),
            None,
            _maybe_replace(rng, rng.choice(["EAST", "WEST"]), [None, "NOWHERE"], 0.2),
            _maybe_replace(rng, rng.choice(RATE_IDS), [None, "UNKNOWN"], 0.2),
        )
        for series_id in [*SERIES_IDS, "NO_BARS"]
        if series_id != "UNLISTED"
    ]


def _generate_calendar(rng: random.Random) -> list[tuple]:
    date_ranges = {
        "EAST": _date_range(),
        "WEST": _date_range(day("2024-02-01"), day("2025-09-30")),
    }
    return [
        (exchange_id, date, at(date, 9), at(date, 16))
        for exchange_id, dates in date_ranges.items()
        for date in dates
        if date.weekday() < 5 and rng.random() < 0.95
    ]


def _generate_fetch_time(rng: random.Random) -> datetime.datetime:
    return at("2025-10-15", rng.choice([0, 18, 18, 18.01, 23.99, 24, 42, 66]))


def _generate_response(rng: random.Random, response_id: int) -> tuple:
    names = rng.sample(
        ["Open", "High", "Low", "Close", "Volume", "Adj Close", "Close"], 7
    )
    headers = [
        _maybe_replace(rng, (name, None), [None, (name.lower(), "T")], 0.02)
        for name in names
    ]
    quotes = []
    for date in _date_range(day("2025-07-01"), day("2025-10-18")):
        for _ in range(_maybe_replace(rng, int(date.weekday() < 5), [2])):
            timestamp = (
                f"{date}{rng.choice(['', 'T00:00:00+11:00', ' 23:00:00-09:00'])}"
            )
            edge_case_cells = [*NON_FINITE_VALUES, -7.9, 2.0**63, -(2.0**63), 1e30]
            cells = [
                _maybe_replace(rng, round(rng.gauss(50, 0.5), 1), edge_case_cells, 0.02)
                for _ in names
            ]
            cells = _maybe_replace(rng, cells, [None, cells[:3]], 0.02)
            quote = (
                _maybe_replace(
                    rng, timestamp, [None, "NaT", f" {date}", *INVALID_DATES], 0.03
                ),
                cells,
            )
            quotes.append(_maybe_replace(rng, quote, [None], 0.01))
    error = _maybe_replace(rng, None, ["", "too many requests"], 0.1)
    headers, quotes = (
        _maybe_replace(rng, part, [None, []]) for part in (headers, quotes)
    )
    return (
        response_id,
        rng.choice(SERIES_IDS),
        _generate_fetch_time(rng),
        error,
        headers,
        quotes,
    )


def _generate_request(rng: random.Random) -> tuple:
    status = _maybe_replace(rng, 200, [None, 399, 400, 599, 600], 0.2)
    error_kind = _maybe_replace(rng, None, ["timeout", "Timeout", "other", ""], 0.1)
    rate_id = rng.choice([*RATE_IDS, *RATE_IDS, "ONLY_FETCHED"])
    url = f"https://bank.example/{rate_id}?share=100%s"
    return (
        rate_id,
        url,
        _generate_fetch_time(rng),
        status,
        error_kind,
        rng.choice([None, "refused"]),
    )


def _generate_html_page(rng: random.Random) -> str | None:
    headers, date_index, rate_index = rng.choice(
        [
            (["Effective&nbsp;Date", "Rate change", " Cash<br/>RATE "], 0, 2),
            (["rate", "Upd<b>ate</b>d"], 1, 0),
            (["Jour", "&Eacute;cart", "Taux"], 0, 2),
            (["when", "level"], 0, 1),
        ]
    )
    rows = [headers]
    for date in rng.choices(
        _date_range(day("2025-05-01"))[::4], k=rng.choice([0, 9, 25, 25])
    ):
        date_text = rng.choice([str, str.upper, str.lower])(
            f"{date:{rng.choice(DATE_FORMATS)}}"
        )
        cells = ["<a title='a>b' href=x>1 < 2 &amp;lt;</a><!-- <td> -->"] * len(headers)
        cells[date_index] = _maybe_replace(
            rng, f"\n {date_text}&#160;", INVALID_DATES, 0.15
        )
        rate = rng.randint(-2, 9) / 4
        cells[rate_index] = _maybe_replace(
            rng, f"{rate}<sup>*</sup>", EDGE_CASE_RATE_CELLS, 0.2
        )
        rows.append(_maybe_replace(rng, cells, [cells[:1], []]))
    cell_template, row_template = rng.choice(
        [("<td>{}</td> x", "<tr>{}</tr>"), ("<TH class=c>{}", "<TR>{}")]
    )
    body = "".join(
        row_template.format("".join(map(cell_template.format, cells))) for cells in rows
    )
    extra_table = "<table><tr><td>date<td>rate<tr><td>1/1/2020<td>9</table>"
    prefix = rng.choice(
        ["", f"<!-- {extra_table} -->", f"<SCRIPT>x = '{extra_table}'</script >"]
    )
    suffix = rng.choice(
        ["", f"</TABLE>{extra_table}", '<tfoot><td colspan="3">a  note</table>']
    )
    return _maybe_replace(
        rng, f"<p>{prefix}<table>{body}{suffix}", [None, "", " \n", "<p>moved"], 0.15
    )


def _generate_csv_line(rng: random.Random, fields: list[str]) -> str:
    def format_field(field: str) -> str:
        quoted = '"' + field.replace('"', '""') + '"'
        variant = _maybe_replace(
            rng, field, [f" {field}\t", quoted, f'" {field} "', f" {quoted} "], 0.1
        )
        return quoted if set(field) & set(',"') else variant

    return ",".join(map(format_field, fields))


def _generate_statistics_file(rng: random.Random) -> bytes | None:
    target = _maybe_replace(rng, "Cash Rate Target", ["cash rate target"], 0.15)
    titles = _maybe_replace(
        rng, [target, 'Bills, "90"', ""], [["Swaps", "Swaps", target], [target]], 0.4
    )
    codes = _maybe_replace(
        rng, ["A", "B", "B"], [["A", "", "Cash Rate Target"], ["A", "B"]], 0.2
    )
    header_marker = _maybe_replace(rng, "Series ID", ["Date"], 0.15)
    lines = [["\N{BYTE ORDER MARK}Table 1"], ["Title", *titles], ["x"], ["x"], ["x"]]
    lines += [
        ["Units", "% a year", ""],
        [""],
        [""],
        ["x"],
        ["x"],
        [header_marker, *codes],
    ]
    for date in rng.choices(_date_range(day("2022-12-01")), k=30):
        date_text = _maybe_replace(
            rng, f"{date:{rng.choice(DATE_FORMATS[2:])}}", INVALID_DATES
        )
        values = [
            _maybe_replace(rng, str(rng.randint(-8, 8) / 4), EDGE_CASE_NUMBERS, 0.2)
            for _ in range(4)
        ]
        malformed_lines = [[date_text], [" "], ["", ""], ["Note: a, b"]]
        lines.append(_maybe_replace(rng, [date_text, *values], malformed_lines))
    payload = (
        rng.choice(["\n", "\r\n"])
        .join(_generate_csv_line(rng, line) for line in lines)
        .encode()
    )
    return _maybe_replace(
        rng,
        payload,
        [None, b"", b"", payload[:40], payload + b"\xff", b"\n" * 20],
        0.25,
    )


def _generate_csv_drop(rng: random.Random, drop_id: int) -> tuple:
    kind = _maybe_replace(rng, rng.choice(["bars", "bars", "rates"]), ["Bars"])
    names = (
        ["cash_rate_target"]
        if kind == "rates"
        else ["Open", "High", "Low", "Close", "Volume"]
    )
    names = ["date", "extra, one", names[0], *names]
    names = [
        _maybe_replace(rng, name, [name.upper()], 0.01)
        for name in rng.sample(names, len(names))
    ]
    edge_case_values = [*EDGE_CASE_NUMBERS, str(2**63), str(-(2**63)), "+007", "1,000"]
    lines = [names]
    for date in rng.choices(
        _date_range(day("2025-06-01")), k=_maybe_replace(rng, 30, [0])
    ):
        values = [
            _maybe_replace(rng, str(rng.randint(96, 104)), edge_case_values)
            for _ in names
        ]
        date_text = _maybe_replace(rng, str(date), INVALID_DATES, 0.003)
        line = [
            date_text if name == "date" else value for name, value in zip(names, values)
        ]
        lines.append(_maybe_replace(rng, line, [[], line[:-1]], 0.02))
    text = rng.choice(["\n", "\r\n"]).join(
        _generate_csv_line(rng, line) for line in lines
    )
    series_id, rate_id = (
        _maybe_replace(rng, rng.choice(ids[:5]), [None])
        for ids in (SERIES_IDS, RATE_IDS)
    )
    text = _maybe_replace(rng, text, [None, "", "\n" + text, text + "\n \n"], 0.2)
    return drop_id, kind, series_id, rate_id, text


def _generate_event(rng: random.Random) -> tuple:
    timestamp = at("2025-01-31", rng.randint(0, 200) / 4)
    timestamp += datetime.timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    subject = _maybe_replace(rng, "AAA", [None, None, None, *SERIES_IDS], 0.5)
    disposition = _maybe_replace(
        rng, "PIPELINE_HALTED", ["pipeline_halted", "RETAINED_FOR_REVIEW"], 0.3
    )
    source = _maybe_replace(rng, "quotes", ["rates", "Quotes "], 0.3)
    return (
        timestamp,
        source,
        subject,
        rng.choice(EVENT_TYPES),
        rng.choice(EVENT_DETAILS),
        disposition,
    )
