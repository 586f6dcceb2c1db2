"""Tests for parsing the first table from raw HTML. The malformed pages are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support.builders import column, make_df, settings
from tickframe import schemas
from tickframe.sources import html_tables
from tickframe.sources.html_tables import parse_first_table, parse_first_table_header
from tickframe.sources.pages import check, describe, table_rows

CASES = {
    "<table><tr><th>a</th></tr><tr><td>1</td></tr></table><table><tr><td>2": [
        ["a"],
        ["1"],
    ],
    "<TABLE BORDER=1><TR><TD>a<TD>b<TR><TR><TD>1": [["a", "b"], ["1"]],
    "<!-- <table><td>x</table> --><script>'<table><td>y'</script><table><td>z": [["z"]],
    "<table><td>a<!-- </table> --><script>'</td>'</script>b<td>": [["ab", ""]],
    "<table><td> a<br>b\n<b>c</b>d&nbsp; &lt;i&gt; &#x2212;1 < 2": [
        ["a b cd <i> −1 < 2"]
    ],
    "<table><td colspan=2>a<td COLSPAN='0'>b<td data-colspan=3>c": [
        ["a", "a", "b", "c"]
    ],
    '<table><td title="colspan=3 > 2">a<td title="x" colspan="2">b': [["a", "b", "b"]],
    "<table><caption>c</caption><thead><th>a</th> stray <tbody><td>1": [["a"], ["1"]],
    "<table><tr><td>a</td></tr><table><tr><td>b": [["a"]],
    "<table><td>a<tr><td>cut off<a href='x": [["a"], ["cut off"]],
    "<tablet><td>a</td></tablet>": [],
    "": [],
    None: [],
}


def test_parses_rows_and_header_of_first_table(spark):
    html = F.col("html")
    pages = make_df(spark, "n INT, html STRING", enumerate(CASES))
    parsed = pages.withColumns(
        {"rows": parse_first_table(html), "head": parse_first_table_header(html)}
    )
    assert dict(zip(CASES, column(parsed, "rows", "n"))) == CASES
    assert column(parsed, "head", "n") == [
        rows[0] if rows[1:] else None for rows in CASES.values()
    ]


@pytest.mark.parametrize("step", [check, table_rows])
def test_arrow_batch_size_is_bounded_for_large_pages(spark, monkeypatch, step):
    def report_batch_size_as_tables(pages: pa.Array) -> pa.Array:
        return pa.array([[[str(pages.nbytes)], []]] * len(pages))

    def report_batch_size_as_headers(pages: pa.Array) -> pa.Array:
        return pa.array([[str(pages.nbytes)]] * len(pages))

    monkeypatch.setattr(html_tables, "_tables", report_batch_size_as_tables)
    monkeypatch.setattr(html_tables, "_headers", report_batch_size_as_headers)
    fetches = make_df(
        spark, schemas.RATE_PAGES, [{"page_id": n} for n in range(100, 220)]
    )
    pages = fetches.repartition(1).withColumn(
        "html", F.repeat(F.hex("page_id"), 50_000)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        sizes = column(
            step(describe(pages)).select("page_id", "headers"), "headers", "page_id"
        )
    assert len(sizes) == 120 and max(int(size) for (size,) in sizes) < 3_000_000
