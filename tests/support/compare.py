"""Compare results as multisets of rows, with a tolerance for floating-point error."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Result = DataFrame | pa.Table


def run_duckdb_sql(sql: str, folder: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in ``folder``; ``tables`` adds to or overrides them."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            if path.stem not in tables:
                connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: Result) -> list[tuple]:
    """Collect rows as tuples in a canonical order, with timezone-aware UTC timestamps."""
    table = _to_arrow(result)
    return sorted(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns)),
        key=_order,
    )


def assert_rows_equal(actual: Result, expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicate counts, ignoring order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_order)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    unmatched = actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :]
    assert (
        not unmatched
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; unmatched: {unmatched[:3]}"


def assert_matches_sql(
    actual: Result, sql: str, folder: str, **tables: pa.Table
) -> None:
    """Assert that column names, types and rows match the DuckDB result for ``sql``."""
    actual_table = _to_arrow(actual)
    expected_table = run_duckdb_sql(sql, folder, **tables)
    assert actual_table.column_names == expected_table.column_names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected_table.schema.types
    ]
    assert_rows_equal(actual_table, collect_sorted_rows(expected_table))


def _to_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value):
    return (
        value.astimezone(datetime.UTC)
        if isinstance(value, datetime.datetime)
        else value
    )


def _order(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so float error cannot reorder distinct keys."""
    exact_key = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    return exact_key, [
        round(value, 7) for value in row if isinstance(value, float) and value == value
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other
