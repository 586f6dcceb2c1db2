"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the documents and the directory of auxiliary tables. All stages
except the last preserve the input columns. Rows with a null id are dropped and duplicate ids are
reduced to one row, as in ``deduplicate_by_id``. Null text is treated as empty, and empty input
produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.corpus import deduplicate_by_id, read_table
from tickframe.llm.decontamination import find_contamination
from tickframe.llm.jaccard import jaccard_join
from tickframe.llm.line_dedup import dedup_lines
from tickframe.llm.packing import pack_sequences
from tickframe.llm.partitioning import filter_by_ids
from tickframe.llm.quality import fit_quality_model, quality_verdict
from tickframe.llm.tokenizing import tokenize_documents, resolve_tokenizer_path

SEQUENCE_TOKENS = 1024
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fit a model on the ``labels`` table and keep the documents that pass ``quality_verdict``."""
    docs = deduplicate_by_id(docs)
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality_verdict(F.col("text"), model)["kept"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines seen in earlier documents, updating ``n_chars`` where the text changes."""
    is_changed = F.col("n_dropped") > 0
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    document = (
        F.when(is_changed, updated_doc).otherwise(F.col("document")).alias("document")
    )
    return dedup_lines(docs).select(document).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (word 5-gram Jaccard >= 0.8)."""
    docs = deduplicate_by_id(docs)
    duplicates_df = jaccard_join(docs, count_links=False).filter(
        "doc_id <> component_id"
    )
    return filter_by_ids(docs, duplicates_df, "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a question from the ``benchmark`` table."""
    docs = deduplicate_by_id(docs)
    benchmark_df = read_table(spark, folder, "benchmark")
    contaminated_df = find_contamination(docs, benchmark_df).filter("contaminated")
    return filter_by_ids(docs, contaminated_df, "left_anti")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each document chunk with its token ids and placement, for ``assemble_sequences``."""
    return pack_sequences(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Run ``tokenize_documents`` with the pipeline's settings and add an ``ids_crc32`` checksum."""
    chunks_df = tokenize_documents(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))
