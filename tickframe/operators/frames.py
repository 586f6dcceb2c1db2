"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_SLOTS = 1 << 18


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_distinct(one: DataFrame, other: DataFrame) -> DataFrame:
    """Union two DataFrames by column name and remove duplicate rows."""
    return one.unionByName(other).distinct()


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Also use this to join skewed data to an aggregate grouped by the same key. A plain join would
    reuse the aggregate's partitioning, which prevents adaptive query execution (AQE) from splitting
    skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_hashed_key_bound(
    rows: DataFrame, source: DataFrame, key: str, bound: Column
) -> DataFrame:
    """Add the aggregate ``bound``, computed over the ``source`` rows in each key's hash bucket.

    Keys are hashed into ``SUMMARY_SLOTS`` buckets, which caps the broadcast size and avoids
    shuffling ``rows``. Colliding keys share a bound, so use this only where a looser bound affects
    performance but not correctness. The bound is null for an empty bucket.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(SUMMARY_SLOTS))
    bucket_bounds = source.groupBy(bucket.alias("_slot")).agg(bound)
    return rows.join(F.broadcast(bucket_bounds), bucket == F.col("_slot"), "left").drop(
        "_slot"
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Catalyst inlines a regular column's expression into every filter that it pushes down, but it
    does not push filters through a generator.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(row)))
