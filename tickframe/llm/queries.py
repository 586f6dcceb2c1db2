"""Queries that run the corpus operators on full tables and return digests instead of texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.corpus import read_table
from tickframe.llm.decontamination import find_contamination
from tickframe.llm.jaccard import jaccard_join
from tickframe.llm.lexicon import learn_lexicon
from tickframe.llm.line_dedup import dedup_lines
from tickframe.llm.packing import pack_sequences
from tickframe.llm.pii import detect_pii
from tickframe.llm.quality import score_quality
from tickframe.llm.sharding import assign_balanced_shards
from tickframe.llm.stages import SEQUENCE_TOKENS, tokenize_with_checksums
from tickframe.llm.substring_dedup import remove_duplicate_substrings
from tickframe.llm.toxicity import score_toxicity
from tickframe.llm.url_filter import apply_url_rules

SHARDS = 16
TOXIC_SCORE = 0.3
URL_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow') AS rules (host, path, verdict)
"""


def minimax_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return assign_balanced_shards(
        _read_documents(spark, data_dir), SHARDS, carry=[checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def template_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark question, verbatim or with different values."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def boosted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the quality model."""
    scored = score_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality_score")


def genetic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document chunk a position in a sequence of 1,024 tokens."""
    return pack_sequences(
        tokenize_with_checksums(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def prefix_tree_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and links (3-word shingles, Jaccard >= 0.9)."""
    return jaccard_join(_read_documents(spark, data_dir), width=3, threshold=0.9)


def weak_supervision_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as counts and as ``kind:start:end`` spans."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def fuzzy_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "n_terms",
        "n_misspelled",
        "n_quoted",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings repeated anywhere in the corpus."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bitmap_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that occur in earlier documents."""
    return dedup_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def range_join_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and the verdict for each page's URL."""
    return apply_url_rules(read_table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
