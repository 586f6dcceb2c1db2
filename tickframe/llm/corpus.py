"""Corpus table readers, and the null and duplicate handling shared by all operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 50_000
WHITESPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents with one another.

    Rows with a null id are dropped. For duplicate ids, a row with the lexicographically greatest
    text is kept. The ids are checked first, to avoid shuffling full rows when they are unique.
    """
    non_null_docs = docs.filter(F.col("doc_id").isNotNull())
    if non_null_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return non_null_docs
    rows = non_null_docs.select(F.struct("*").alias("row"))
    max_text_row = F.max_by("row", F.struct("row.text")).alias("row")
    return rows.groupBy("row.doc_id").agg(max_text_row).select("row.*")


def sample_labels(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` ids with their 0/1 ``label``, deterministically by id hash.

    Rows with a null id or label are dropped. An id with multiple labels takes the maximum.
    """
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("label") > 0).cast("int").alias("label"))
    )
    # Downsample first so the top-k does not collect ``max_rows`` rows from every partition.
    modulus = max(1, labels.filter(F.col(label).isNotNull()).count() // (2 * max_rows))
    id_hash = F.xxhash64("doc_id")
    return (
        valid_labels.filter(id_hash % modulus == 0)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)
