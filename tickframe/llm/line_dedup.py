"""Cross-document line deduplication: keep each shared line only in the first document with it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.corpus import (
    WHITESPACE,
    ascii_lower,
    deduplicate_by_id,
    select_texts,
)
from tickframe.llm.partitioning import get_shuffle_partitions
from tickframe.runtime import materialize, scratch_tables

MIN_KEY_LENGTH = 10

_WORD_BITS = 64


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return bitmaps of the lines to keep, as ``doc_id``, ``keep_bitmap`` and ``n_dropped``.

    Texts are split on line feeds. A line's deduplication key is the line with surrounding
    whitespace trimmed and A-Z lowercased. For keys of at least ``min_length`` code points, all
    occurrences in the document with the smallest id are kept, and all others are dropped.

    The bitmap maps ``line // 64`` to a word whose bit ``line % 64`` is set if the line is kept. It
    is sparse: words with no dropped lines are omitted, and a document with no dropped lines has no
    row. Only hashes and positions are shuffled, never text.

    A null or empty text counts as one empty line. Rows with a null id are dropped and duplicate ids
    count once, as in ``deduplicate_by_id``. Empty input returns an empty result. Texts are never
    truncated, and other columns are ignored regardless of their names.
    """
    return _build_keep_bitmaps(deduplicate_by_id(select_texts(docs)), min_length)


def dedup_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Remove duplicate lines according to the rules of ``keep_bitmaps``.

    Returns ``document`` (the input row as a struct), ``text`` (its remaining lines), ``n_lines``
    and ``n_dropped``. A document whose lines are all dropped is returned with an empty text.
    """
    docs = deduplicate_by_id(docs)
    # Never broadcast the bitmaps: they grow with the corpus and are far larger in memory than on
    # disk. A shuffle hash join also avoids sorting the texts.
    bitmaps = _build_keep_bitmaps(select_texts(docs), min_length).hint("shuffle_hash")
    joined = docs.select("doc_id", F.struct("*").alias("document")).join(
        bitmaps, "doc_id", "left"
    )
    lines = F.split(F.coalesce("document.text", F.lit("")), "\n")
    last_word_index = ((F.size("lines") - 1) / _WORD_BITS).cast("int")
    bitmap_words = F.transform(
        F.sequence(F.lit(0), last_word_index),
        lambda index: F.coalesce(
            F.try_element_at("keep_bitmap", index), F.lit(-1).cast("long")
        ),
    )
    kept_lines = F.transform(
        bitmap_words,
        lambda word, index: F.filter(
            F.slice("lines", index * _WORD_BITS + 1, _WORD_BITS),
            lambda _, bit: F.getbit(word, bit) == 1,
        ),
    )
    return joined.withColumn("lines", lines).select(
        "document",
        F.array_join(F.flatten(kept_lines), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    )


def _build_keep_bitmaps(texts: DataFrame, min_length: int) -> DataFrame:
    spark = texts.sparkSession
    with scratch_tables(spark) as materializer:
        # A line may occur in most documents. To avoid skew, salt by document id and deduplicate
        # within each band, then compare only the first document of each band globally.
        salt = F.pmod(F.hash("doc_id"), F.lit(get_shuffle_partitions(spark)))
        lines = materializer(_hash_lines(texts, min_length).withColumn("band", salt))
        marked_per_band = materializer(_mark_first_document(lines, "hash", "band"))
        marked_globally = _mark_first_document(
            marked_per_band.filter("is_first"), "hash"
        )
        dropped_lines = marked_per_band.unionByName(marked_globally).filter(
            "NOT is_first"
        )
        return materialize(_aggregate_bitmaps(dropped_lines), "keep-bitmaps")


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
    digest = F.unhex(F.substring(F.sha2(ascii_lower(F.col("line")), 256), 1, 32))
    eligible_lines = stripped.filter(F.length("line") >= min_length)
    return eligible_lines.select(digest.alias("hash"), "doc_id", "position")


def _mark_first_document(lines: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` and flag the lines of each key's first document in one pass."""
    window = Window.partitionBy(*keys).orderBy("doc_id", "position")
    first_doc_id = F.first("doc_id").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return lines.repartitionByRange(*keys).withColumn(
        "is_first", F.col("doc_id") == first_doc_id
    )


def _aggregate_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    word_index = (F.col("position") / _WORD_BITS).cast("int").alias("index")
    bitmap_words = dropped_lines.groupBy("doc_id", word_index).agg(
        F.expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS}))").alias("word")
    )
    return bitmap_words.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("index", "word"))).alias(
            "keep_bitmap"
        ),
        F.sum(_WORD_BITS - F.bit_count("word")).alias("n_dropped"),
    )
