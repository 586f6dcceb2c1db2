"""Track rate corrections as an SCD Type 2 history, with a validity interval per version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.dedup import nullify_non_finite
from tickframe.operators.frames import union_all
from tickframe.operators.sequences import chunked_arrival_order
from tickframe.runtime import materialize
from tickframe.schemas import RATE_KEY
from tickframe.sources.lake import Lake


def update_rate_versions(deliveries: DataFrame, lake: Lake) -> None:
    """Update the version table: a changed value closes the open version and starts a new one.

    Batches must be loaded in arrival order. They may overlap, because deliveries at or below the
    last ``ingest_seq`` recorded for their decision are skipped.
    """
    lake.rate_versions.merge(nullify_non_finite(deliveries).distinct(), _merge_versions)


def _merge_versions(versions: DataFrame, deliveries: DataFrame) -> DataFrame:
    is_open = F.col("known_until").isNull()
    # Each open version becomes one row that summarizes its deliveries and sorts before new ones.
    open_versions = versions.filter(is_open).select(
        *RATE_KEY,
        "cash_rate_target",
        "delivery_count",
        F.col("last_ingest_seq").alias("ingest_seq"),
        F.col("known_from").alias("fetched_at"),
        F.col("version_no").alias("head_version_no"),
    )
    watermarks = open_versions.select(
        *RATE_KEY, F.col("ingest_seq").alias("recorded_seq")
    )
    new_deliveries = (
        deliveries.join(watermarks, list(RATE_KEY), "left")
        .filter(F.coalesce(F.col("ingest_seq") > F.col("recorded_seq"), F.lit(True)))
        .withColumn("delivery_count", F.lit(1))
    )
    return versions.filter(~is_open).unionByName(
        _build_versions(union_all([open_versions, new_deliveries]))
    )


def _build_versions(deliveries: DataFrame) -> DataFrame:
    arrival_order = chunked_arrival_order(*RATE_KEY)
    is_unchanged = F.col("previous").eqNullSafe(F.struct("cash_rate_target"))
    version_increment = F.coalesce("head_version_no", (~is_unchanged).cast("int"))
    with_increments = arrival_order.with_previous(
        deliveries, "cash_rate_target"
    ).withColumn("step", version_increment)
    versioned = arrival_order.with_running_sum(
        materialize(with_increments, "steps"), "own_no", F.col("step")
    )

    # A delivery that starts a version is also grouped with the previous one to set its known_until.
    own_version_no = F.col("own_no")
    closes_previous = F.col("previous").isNotNull() & (F.col("step") > 0)
    affected_versions = F.when(
        closes_previous, F.array(own_version_no, own_version_no - 1)
    ).otherwise(F.array(own_version_no))
    is_own_version = F.col("version_no") == own_version_no
    return (
        versioned.withColumn("version_no", F.explode(affected_versions))
        .groupBy(*RATE_KEY, "version_no")
        .agg(
            F.min_by("cash_rate_target", "ingest_seq").alias("cash_rate_target"),
            F.min_by("fetched_at", "ingest_seq").alias("known_from"),
            F.max(F.when(~is_own_version, F.col("fetched_at"))).alias("known_until"),
            F.sum(F.when(is_own_version, F.col("delivery_count"))).alias(
                "delivery_count"
            ),
            F.max(F.when(is_own_version, F.col("ingest_seq"))).alias("last_ingest_seq"),
        )
    )
