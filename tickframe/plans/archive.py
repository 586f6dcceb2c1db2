"""Archive raw payloads so that statistics files can be reparsed without refetching them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.sequences import chunked_fetch_order
from tickframe.sources import statistics_files
from tickframe.sources.lake import Lake


def archive_files(files: DataFrame, lake: Lake) -> None:
    """Append each downloaded payload that is not yet archived, unmodified, even if unparseable."""
    archive = lake.payload_archive
    has_payload = F.col("failure").isNull() & F.col("payload").isNotNull()
    downloaded = statistics_files.describe(files).filter(has_payload)
    archived_ids = archive.read_or_empty().select("file_id")
    archive.append(downloaded.join(archived_ids, "file_id", "left_anti"))


def describe_archive(archived: DataFrame) -> DataFrame:
    """Return each file's size and digest, and whether it differs from the rate's previous file."""
    digests = archived.select(
        "file_id",
        "rate_id",
        "fetched_at",
        F.octet_length("payload").cast("bigint").alias("byte_count"),
        F.sha2("payload", 256).alias("sha256"),
    )
    lagged = chunked_fetch_order("rate_id", then="file_id").with_previous(
        digests, "sha256"
    )
    is_changed = ~F.col("sha256").eqNullSafe(F.col("previous.sha256"))
    return lagged.withColumn("is_changed", is_changed).drop("previous")
