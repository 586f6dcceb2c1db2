"""Near-duplicate detection by an exact Jaccard self-join of word n-gram sets, using prefix trees."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.corpus import deduplicate_by_id, select_texts
from tickframe.llm.partitioning import filter_by_ids, salted_join
from tickframe.llm.shingles import build_shingle_sets
from tickframe.llm.tile_join import TileJoin, min_required_overlap
from tickframe.operators.components import connected_components
from tickframe.runtime import (
    Materializer,
    materialize,
    scratch_tables,
    repartition_scan,
)

_PREFILTER_MARGIN = 0.12


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    tile_shingles: int = 1 << 17,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``n_links`` per document. No link is missed, and document pairs are never materialized as rows.

    Identical sets from ``build_shingle_sets`` are deduplicated, and sets with too many unique
    shingles are pruned. The rest are sorted rarest shingle first and indexed in tries of about
    ``tile_shingles`` shingles. By prefix filtering, a set only needs to probe the tries that share
    one of its first shingles.

    In a cluster of distinct near duplicates, both the number of links and the time to count them
    are quadratic in the cluster size. Disabling ``count_links`` omits ``n_links`` and finds the
    same components while skipping links between documents that are already connected.

    Null, empty or blank texts have no shingles and no links. Null ids are dropped and duplicate
    ids count once, as in ``deduplicate_by_id``. An empty table gives an empty result. Texts are
    never truncated, and extra columns are ignored regardless of their names.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = deduplicate_by_id(select_texts(docs))
    with scratch_tables(docs.sparkSession) as store:
        members, classes = _prefilter_candidates(texts, width, ratio, store)
        candidates = classes.filter("is_hopeful").select(
            F.col("leader").alias("doc_id"), "copies"
        )
        shingle_sets = store(
            build_shingle_sets(filter_by_ids(texts, candidates, "left_semi"), width)
        )
        paths = store(
            _order_shingles_by_frequency(shingle_sets, ratio, store).join(
                candidates, "doc_id"
            )
        )
        tile_join = TileJoin(ratio, tile_shingles, store)
        find_links = tile_join.all_links if count_links else tile_join.spanning_links
        components = _find_class_components(paths, ratio, find_links, store)
        class_results = classes.join(components, "leader", "left").select(
            "digest",
            "copies",
            F.coalesce("root", "leader").alias("root"),
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        is_empty = F.col("size") == 0
        result = salted_join(
            members, store(class_results), "digest", "copies", ["doc_id"]
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(is_empty, F.col("doc_id"))
            .otherwise(F.col("root"))
            .alias("component_id"),
            F.when(is_empty, 0).otherwise(F.col("n_links")).alias("n_links"),
        )
        return materialize(result if count_links else result.drop("n_links"), "jaccard")


def _prefilter_candidates(
    texts: DataFrame, width: int, ratio: Fraction, store: Materializer
) -> tuple[DataFrame, ...]:
    """Group documents into classes of identical sets, and flag the classes that could match.

    A class cannot match if too many of its shingles occur in no other document. For most texts a
    single hash range holds enough of those to prove it, so only that range is counted across the
    corpus. Shingling the texts twice uses less disk than storing their shingles.
    """
    unique_counts = (
        build_shingle_sets(
            repartition_scan(texts), width, 1 - ratio + _PREFILTER_MARGIN
        )
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("leader")
        .agg(F.count("*").alias("own"))
    )
    members = store(
        build_shingle_sets(repartition_scan(texts), width, share=0).drop("shingles")
    )
    classes = members.groupBy("digest", "size").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("copies")
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    is_candidate = (max_overlap >= min_required_overlap(F.col("size"), ratio)).alias(
        "is_hopeful"
    )
    class_stats = classes.join(unique_counts, "leader", "left")
    return members, store(
        class_stats.select("digest", "leader", "copies", is_candidate)
    )


def _order_shingles_by_frequency(
    shingle_sets: DataFrame, ratio: Fraction, store: Materializer
) -> DataFrame:
    """Build each set's ``path``: the shingles it shares with any other set, rarest first.

    The top byte of each shingle hash is replaced with its log frequency, so that sorting ascending
    gives a consistent global order across the corpus.
    """
    doc_shingles = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shared_shingles = store(doc_shingles.groupBy("shingle").count().filter("count > 1"))
    frequency_bucket = F.least(F.floor(4 * F.log2("count")), F.lit(127))
    sort_key = F.shiftleft(frequency_bucket, 56).bitwiseOR(
        F.col("shingle").bitwiseAND(2**56 - 1)
    )
    paths = (
        salted_join(doc_shingles, shared_shingles, "shingle", "count", ["doc_id"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("path"))
        .join(shingle_sets.select("doc_id", "size"), "doc_id")
    )
    return paths.filter(F.size("path") >= min_required_overlap(F.col("size"), ratio))


def _find_class_components(
    paths: DataFrame,
    ratio: Fraction,
    find_links: Callable[[DataFrame], DataFrame],
    store: Materializer,
) -> DataFrame:
    """Return each class ``leader``'s component ``root`` and count of ``linked`` outside documents.

    Sets with the same size and path, such as form letters with different serial numbers, overlap
    equally with any other set. They share one profile, keyed by the smallest id and probed once.
    """
    profile_key = F.struct(
        "size", F.xxhash64("path").alias("a"), F.hash("path").alias("b")
    )
    keyed_classes = paths.select(
        "doc_id", "copies", profile_key.alias("shape"), F.size("path").alias("shared")
    )
    keyed_classes = store(keyed_classes)
    profiles = keyed_classes.groupBy("shape", "shared").agg(
        F.min("doc_id").alias("profile"),
        F.count("*").alias("classes"),
        F.sum("copies").alias("docs"),
    )
    profiles = store(profiles)
    profile_paths = paths.select(F.col("doc_id").alias("profile"), "size", "path")
    links = find_links(
        profile_paths.join(profiles.select("profile", "docs"), "profile")
    )

    roots = connected_components(links.select("profile", "root")).toDF(
        "profile", "root"
    )
    external_links = links.groupBy("profile").agg(F.sum("linked").alias("outside"))
    profiles = store(
        profiles.join(external_links, "profile", "left").join(roots, "profile", "left")
    )

    union_size = 2 * F.col("shape.size") - F.col("shared")
    members_match = (
        F.col("shared").cast("long") * ratio.denominator >= union_size * ratio.numerator
    )
    internal_links = F.when(members_match, F.col("docs") - F.col("copies")).otherwise(0)
    return salted_join(
        keyed_classes.drop("shared"), profiles, "shape", "classes", ["doc_id"]
    ).select(
        F.col("doc_id").alias("leader"),
        F.when(
            members_match | F.col("outside").isNotNull(), F.coalesce("root", "profile")
        ).alias("root"),
        (internal_links + F.coalesce("outside", F.lit(0))).alias("linked"),
    )
