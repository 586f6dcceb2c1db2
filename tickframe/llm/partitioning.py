"""Skew-resistant helpers for global ordering and joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.runtime import Materializer

_MAX_BROADCAST_IDS = 4_000_000
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 500


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, which is also the most salts worth using."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` without AQE partition coalescing, for small but compute-heavy groups."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def assign_range_blocks(
    df: DataFrame, order_by: Sequence[str], materializer: Materializer
) -> DataFrame:
    """Range-partition by ``order_by`` into similar-sized partitions and add their id as ``block``.

    Range boundaries are sampled, so the result is materialized to give all readers the same blocks.
    """
    return materializer(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def over_earlier_blocks(aggregate: Column) -> Column:
    """Evaluate ``aggregate`` over the preceding rows of a summary with one row per ``block``."""
    return aggregate.over(
        Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], weight_col: str, materializer: Materializer
) -> DataFrame:
    """Add a zero-based ``rank`` by ``order_by``, and ``before``, the total weight of prior rows."""
    blocks = assign_range_blocks(df, order_by, materializer)
    totals = blocks.groupBy("block").agg(
        F.count("*").alias("rows"), F.sum(weight_col).alias("weight")
    )
    offsets = totals.select(
        "block",
        F.coalesce(over_earlier_blocks(F.sum("rows")), F.lit(0)).alias("earlier_rows"),
        F.coalesce(over_earlier_blocks(F.sum("weight")), F.lit(0)).alias(
            "earlier_weight"
        ),
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks.join(F.broadcast(offsets), "block").select(
        *df.columns,
        (F.col("earlier_rows") + F.row_number().over(running_window) - 1).alias("rank"),
        (
            F.col("earlier_weight")
            + F.sum(weight_col).over(running_window)
            - F.col(weight_col)
        ).alias("before"),
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents with a materialized table of ``doc_id``.

    The ids are counted and, up to a fixed limit, broadcast to avoid shuffling the texts. Above the
    limit a shuffle hash join is used, which still avoids sorting them.
    """
    ids = ids.select("doc_id")
    build_side = ids.hint(
        "broadcast" if ids.count() <= _MAX_BROADCAST_IDS else "shuffle_hash"
    )
    return docs.join(build_side, docs["doc_id"] == build_side["doc_id"], how)


def salted_join(
    rows: DataFrame,
    key_counts: DataFrame,
    key: str,
    count_col: str,
    salt_cols: Sequence[str],
    right: DataFrame | None = None,
) -> DataFrame:
    """Inner-join ``rows`` with ``key_counts``, a materialized table with one row per ``key``.

    Its ``count_col`` column holds the number of rows with each key. Hot keys are salted with a hash
    of ``salt_cols`` to spread their rows across tasks. Only a bounded number of hot keys is
    broadcast; any key beyond that limit accounts for at most 1/10,000 of the rows.

    If ``right`` is given, it is joined instead of ``key_counts`` and may have many rows per key.
    """
    right = key_counts if right is None else right
    max_salts = F.lit(get_shuffle_partitions(rows.sparkSession))
    hot_keys = F.broadcast(
        key_counts.filter(F.col(count_col) > _ROWS_PER_SALT)
        .orderBy(F.desc(count_col), key)
        .limit(_MAX_HOT_KEYS)
        .select(
            key,
            F.least(F.ceil(F.col(count_col) / _ROWS_PER_SALT), max_salts).alias(
                "salts"
            ),
        )
    )
    n_salts = F.coalesce("salts", F.lit(1)).cast("int")
    salted = rows.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.hash(*salt_cols), n_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated = right.join(hot_keys, key, "left").withColumn("salt", all_salts)
    return (
        salted.drop("salts").join(replicated.drop("salts"), [key, "salt"]).drop("salt")
    )
