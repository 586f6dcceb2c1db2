"""Every query must run on empty input tables and return no rows, except for fixed threshold rows."""

import pytest

from tickframe import catalog


@pytest.mark.parametrize("folder", ["empty"], indirect=True)
@pytest.mark.parametrize("name", catalog.get_all_queries())
def test_query_runs_on_empty_tables(result, name):
    expected_row_count = 7 if name == "threshold_backtest" else 0
    assert len(result) == expected_row_count
