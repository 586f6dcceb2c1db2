"""Size-balanced sharding that never splits a group, using a minimax contiguous partition."""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.partitioning import with_running_totals
from tickframe.runtime import materialize, scratch_tables

_FAN_OUT = 512


class _BoundaryRange(NamedTuple):
    """The first and last group start offsets within ``width`` consecutive rows."""

    first: int
    last: int
    width: int
    index: int


def assign_balanced_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``shard`` and consecutive ``slot`` within the shard.

    A row's size is the UTF-8 byte length of its text plus one. Rows with the same ``group`` go to
    the same shard, and group order is preserved. The default group is a hash of the text, which
    co-locates duplicates and shuffles the corpus. The ordered groups are split into at most
    ``shards`` contiguous ranges that minimize the largest shard size. ``carry`` lists additional
    columns to include in the output.

    Null text is treated as empty, and null group keys form a single group. Rows with null or
    duplicate ids are retained, and rows within a group are ordered by id. Trailing shards may be
    empty if groups are few or very large. Empty input produces an empty result. Texts are never
    split, regardless of length, and columns not in ``carry`` cannot cause name collisions.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized_df = docs.select(
        F.struct("doc_id", *carry).alias("carried"),
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        (F.xxhash64(text) if group is None else group).alias("group"),
    )
    with scratch_tables(docs.sparkSession) as store:
        ranked_df = store(
            with_running_totals(store(sized_df), ["group", "doc_id"], "size", store)
        )
        group_starts_df = ranked_df.groupBy("group").agg(
            *(F.min(c).alias(c) for c in ("rank", "before"))
        )
        row_count, total_bytes = ranked_df.agg(
            F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
        ).first()
        cuts = _find_optimal_cuts(
            store(group_starts_df.drop("group")), row_count, total_bytes, shards
        )
        sharded_df = _apply_shard_cuts(ranked_df, cuts).select(
            "carried.*", "size", "shard", "slot"
        )
        return materialize(sharded_df, "shards")


def write_shards(
    docs: DataFrame, path: str, shards: int, rows_per_file: int = 100_000
) -> None:
    """Write the texts as Parquet, with one directory per shard and consecutive slots per file."""
    sharded_df = assign_balanced_shards(docs, shards, carry=["text"])
    parts_df = sharded_df.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def _find_optimal_cuts(
    group_starts_df: DataFrame, row_count: int, total_bytes: int, shards: int
) -> list[int]:
    """Return the start byte offset of each shard under the minimum feasible capacity.

    There are too many groups to collect to the driver, so the binary search runs on ranges of
    group boundaries (cells) and assumes that a cell can be cut anywhere. The resulting capacity is
    therefore a lower bound, which is attained if every cut falls on an actual group boundary.
    Otherwise Spark refines only the cells that were cut, at most one per shard, and the search
    repeats.
    """
    width = _FAN_OUT
    while width < row_count:
        width *= _FAN_OUT
    cells = [
        _BoundaryRange(0, total_bytes, width, 0),
        _BoundaryRange(total_bytes, total_bytes, 1, row_count),
    ]
    while True:
        capacity = bisect_left(
            range(total_bytes + 1), True, key=partial(_is_feasible, cells, shards)
        )
        ends = _balance_shard_ends(cells, shards, capacity)
        cut_cells = ((end, _find_range_at(cells, end)) for end in ends)
        cells_to_split = {
            cell for end, cell in cut_cells if cell.first < end < cell.last
        }
        if not cells_to_split:
            return sorted({0, *(end for end in ends if end < total_bytes)})
        unchanged_cells = [cell for cell in cells if cell not in cells_to_split]
        cells = sorted(
            [*unchanged_cells, *_split_ranges(group_starts_df, cells_to_split)]
        )


def _is_feasible(cells: list[_BoundaryRange], shards: int, capacity: int) -> bool:
    """Return whether all groups fit when shards are filled greedily up to ``capacity``."""
    end = 0
    for _ in range(shards):
        end = _cut_before(cells, end + capacity)
    return end == cells[-1].last


def _balance_shard_ends(
    cells: list[_BoundaryRange], shards: int, capacity: int
) -> list[int]:
    """Choose shard end offsets that split the remaining bytes as evenly as ``capacity`` allows.

    Greedy cuts would also be valid, but they leave all unused capacity in the last shards.
    """
    total_bytes = cells[-1].last
    min_ends, ends = [total_bytes], [0]
    for _ in range(shards - 1):
        min_ends.append(_cut_after(cells, min_ends[-1] - capacity))
    while (start := ends[-1]) < total_bytes:
        target = start + (total_bytes - start) // len(min_ends)
        lower_bound = max(min_ends.pop(), _cut_after(cells, start + 1))
        target = min(max(target, lower_bound), _cut_before(cells, start + capacity))
        prev_cut = _cut_before(cells, target)
        next_cut = _cut_after(cells, target)
        ends.append(prev_cut if target - prev_cut <= next_cut - target else next_cut)
    return ends


def _find_range_at(cells: list[_BoundaryRange], position: int) -> _BoundaryRange:
    return cells[bisect_right(cells, position, key=lambda cell: cell.first) - 1]


def _cut_before(cells: list[_BoundaryRange], position: int) -> int:
    return min(position, _find_range_at(cells, position).last)


def _cut_after(cells: list[_BoundaryRange], position: int) -> int:
    return max(
        position, cells[bisect_left(cells, position, key=lambda cell: cell.last)].first
    )


def _split_ranges(
    group_starts_df: DataFrame, cells: set[_BoundaryRange]
) -> list[_BoundaryRange]:
    subranges = []
    for width in {cell.width for cell in cells}:
        is_selected = F.expr(f"rank div {width}").isin(
            [c.index for c in cells if c.width == width]
        )
        sub_width = width // _FAN_OUT
        grouped = group_starts_df.filter(is_selected).groupBy(
            F.expr(f"rank div {sub_width}")
        )
        bounds = grouped.agg(F.min("before"), F.max("before")).collect()
        subranges += [
            _BoundaryRange(first, last, sub_width, index)
            for index, first, last in bounds
        ]
    return subranges


def _apply_shard_cuts(ranked_df: DataFrame, cuts: list[int]) -> DataFrame:
    """Add ``shard`` and ``slot`` by joining a broadcast lookup with at most two rows per shard."""
    bucket_size = cuts[-1] // len(cuts) + 1
    ranges = [
        {"shard": shard, "low": low, "high": high, "stretch": bucket}
        for shard, (low, high) in enumerate(pairwise([*cuts, cuts[-1] + 1]))
        for bucket in range(low // bucket_size, (high - 1) // bucket_size + 1)
    ]
    schema = "ARRAY<STRUCT<shard: INT, low: BIGINT, high: BIGINT, stretch: BIGINT>>"
    range_rows = F.inline(F.from_json(F.lit(json.dumps(ranges)), schema))
    first_rows_df = ranked_df.filter(F.col("before").isin(cuts)).select(
        F.col("before").alias("low"), F.col("rank").alias("first_rank")
    )
    lookup_df = (
        ranked_df.sparkSession.range(1)
        .select(range_rows)
        .join(F.broadcast(first_rows_df), "low")
    )
    return (
        ranked_df.withColumn("position", F.least("before", F.lit(cuts[-1])))
        .withColumn("stretch", F.expr(f"position div {bucket_size}"))
        .join(F.broadcast(lookup_df), "stretch")
        .filter("position >= low AND position < high")
        .withColumn("slot", F.col("rank") - F.col("first_rank"))
    )
