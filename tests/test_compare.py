"""Verify that the row comparison helper used by all other tests detects mismatches."""

import math

import pyarrow as pa
import pytest

from tests.support.compare import assert_rows_equal

TABLE = pa.table({"key": ["a", "a", "b"], "value": [1.0, 1.0, None]})


def test_ignores_row_order_and_floating_point_error():
    assert_rows_equal(TABLE, [("b", None), ("a", 1 + 1e-13), ("a", 1.0)])


@pytest.mark.parametrize(
    "rows",
    [
        [("a", 1.0), ("b", None)],
        [("a", 1.0), ("a", 1.0), ("b", None), ("c", None)],
        [("a", 1.0), ("a", 1.000001), ("b", None)],
        [("a", 1.0), ("a", 1.0), ("b", math.nan)],
        [("a", 1.0), ("A", 1.0), ("b", None)],
        [],
    ],
)
def test_raises_on_mismatched_rows(rows):
    with pytest.raises(AssertionError):
        assert_rows_equal(TABLE, rows)
