"""Apply allowlists and blocklists of any size to URLs using a sort-merge range join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.corpus import ascii_lower
from tickframe.llm.partitioning import (
    over_earlier_blocks,
    assign_range_blocks,
    with_running_totals,
)
from tickframe.runtime import Materializer, materialize, scratch_tables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by
    the longer host, then by ``block`` over ``allow``. Unmatched URLs get the ``default`` verdict.

    Reversing the domain labels maps a host and its subdomains to one contiguous key range, as is
    already true of paths with a common prefix. One range join matches URLs to rule hosts and a
    second to those hosts' path rules, so a host may have any number of pages and rules.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Every row is
    classified, including rows with null or duplicate ids. Rules without a host or verdict are
    ignored, and a null path matches every path. Either input may be empty. URLs are never
    truncated, and extra columns are ignored regardless of their names.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed = pages.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    with scratch_tables(pages.sparkSession) as materializer:
        urls, rules = materializer(parsed), materializer(_normalize_rules(rules))
        host_matches = _join_enclosing_intervals(
            urls.select("row", "path", _reverse_host("host").alias("key")),
            rules.select(_reverse_host("host").alias("prefix")).distinct(),
            materializer,
        )
        rule_matches = _join_enclosing_intervals(
            host_matches.select(
                "row", F.concat_ws("#", "interval.prefix", "path").alias("key")
            ),
            rules.withColumn("prefix", F.concat_ws("#", _reverse_host("host"), "path")),
            materializer,
        ).select("row", "interval.*")
        rule = F.concat("host", "path")
        outcome = F.struct(rule.alias("rule"), "verdict")
        best_matches = rule_matches.groupBy("row").agg(
            F.max_by(outcome, F.struct(F.length(rule), F.length("host"))).alias(
                "winner"
            )
        )
        verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
        classified = urls.join(best_matches, "row", "left")
        return materialize(
            classified.select("page_id", "host", "path", "winner.rule", verdict), "urls"
        )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host")).alias("host")
    path = F.coalesce("path", F.lit("")).alias("path")
    valid_rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    return valid_rules.groupBy(host, path).agg(F.max("verdict").alias("verdict"))


def _reverse_host(host_col: str) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``; the final dot prevents partial matches."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _join_enclosing_intervals(
    points: DataFrame, intervals: DataFrame, materializer: Materializer
) -> DataFrame:
    """Join each point to every ``interval`` whose ``prefix`` is a prefix of the point's ``key``.

    Prefixes are distinct, so intervals are either nested or disjoint. A sweep over the sorted union
    of both sides keeps a stack with the last interval opened at each depth; at each point, closed
    intervals are filtered out. Rows are range-partitioned by key and ``row``, so a skewed key can
    span many tasks, and each partition starts with the stack carried over from the preceding ones.
    """
    interval_starts = materializer(_with_nesting_depth(intervals, materializer))
    depths = range(
        interval_starts.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0] + 1
    )
    merged = points.unionByName(interval_starts, allowMissingColumns=True)
    events = assign_range_blocks(merged, ["key", "row"], materializer)

    interval_by_depth = [
        F.when(F.col("depth") == depth, F.col("interval")) for depth in depths
    ]
    block_stacks = events.groupBy("block").agg(
        F.array(*map(F.max, interval_by_depth)).alias("stack")
    )
    carried_slots = (
        over_earlier_blocks(F.max(F.col("stack")[depth])) for depth in depths
    )
    initial_stacks = block_stacks.select(
        "block", F.array(*carried_slots).alias("inherited")
    )

    block_window = Window.partitionBy("block").orderBy("key", "row")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    stack_slots = (
        F.coalesce(
            F.last(interval_by_depth[depth], ignorenulls=True).over(running_window),
            F.col("inherited")[depth],
        )
        for depth in depths
    )
    with_stack = events.join(F.broadcast(initial_stacks), "block").withColumn(
        "stack", F.array(*stack_slots)
    )
    active = F.filter(
        "stack", lambda interval: F.col("key").startswith(interval["prefix"])
    )
    point_events = with_stack.filter(F.col("row").isNotNull())
    return materializer(
        point_events.select(*points.columns, F.explode(active).alias("interval"))
    )


def _with_nesting_depth(intervals: DataFrame, materializer: Materializer) -> DataFrame:
    """Return a start event for each interval, with its ``key`` and nesting ``depth``."""
    lower_bound = F.col("prefix").cast("binary")
    # 0xFF never occurs in UTF-8, so the range covers exactly the keys with this prefix.
    upper_bound = F.concat(lower_bound, F.unhex(F.lit("FF")))
    bounds = intervals.select(
        F.struct("prefix", *(c for c in intervals.columns if c != "prefix")).alias(
            "interval"
        ),
        F.stack(F.lit(2), lower_bound, F.lit(1), upper_bound, F.lit(-1)).alias(
            "bound", "step"
        ),
    )
    interval_starts = with_running_totals(
        bounds, ["bound"], "step", materializer
    ).filter("step = 1")
    key = F.col("interval.prefix").alias("key")
    depth = F.col("before").alias("depth")
    return interval_starts.select(key, "interval", depth)
