"""Distributed similarity self-join of ordered sets, with one bounded-size trie per task."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.partitioning import (
    group_without_coalescing,
    with_running_totals,
    salted_join,
)
from tickframe.llm.prefix_tree import PrefixTree
from tickframe.operators.components import connected_components
from tickframe.runtime import Materializer

_LARGE_GROUP_TILES = 4
_PROBE_TILES_PER_TASK = 8
_SET_OVERHEAD = 32
_LINKS_SCHEMA = "profile BIGINT, root BIGINT, linked BIGINT"


def min_required_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of elements a set must share with another to meet ``threshold``."""
    scaled = size * threshold.numerator + (threshold.denominator - 1)
    return F.call_function("div", scaled, F.lit(threshold.denominator))


@dataclass(frozen=True)
class TileJoin:
    """Self-joins sets given by ``profile`` (the id), ``size``, ``path`` and a ``docs`` count.

    Sets are grouped by their minimum hash, which near duplicates usually share, and partitioned in
    that order into tiles of about ``tile_load`` elements. Each tile is indexed as a trie and probed
    by its own sets and by sets from later tiles. The result has rows only for sets with a match:
    the ``profile``, a ``root`` in the same connected component, and a count of ``linked``
    documents.
    """

    ratio: Fraction
    tile_load: int
    store: Materializer

    def all_links(self, sets_df: DataFrame) -> DataFrame:
        """Find each matching pair once, so ``linked`` sums to a set's total neighbor count."""
        tiled_df = self._tiles(self._grouped(sets_df))
        return self._search(tiled_df, self._visits(tiled_df))

    def spanning_links(self, sets_df: DataFrame) -> DataFrame:
        """Find enough links to produce the same connected components as ``all_links``.

        In a large group of near duplicates, each set first probes only the tile with the most
        representative sets. Sets connected in that pass are then regrouped by component, so they
        do not need to probe each other's tiles.
        """
        sets_df = self._grouped(sets_df)
        group_loads_df = sets_df.groupBy("group").agg(
            F.sum("load").alias("total"), F.count("*").alias("n")
        )
        large_groups_df = self.store(
            group_loads_df.filter(F.col("total") > _LARGE_GROUP_TILES * self.tile_load)
        )
        if large_groups_df.isEmpty():
            tiled_df = self._tiles(sets_df)
            return self._search(tiled_df, self._visits(tiled_df))

        large_tiled_df = self._tiles(
            salted_join(sets_df, large_groups_df, "group", "n", ["profile"])
        )
        first_tiles_df = large_tiled_df.groupBy("group").agg(
            F.min("tile").alias("tile"), F.count("*").alias("n")
        )
        members_df = large_tiled_df.select(
            "group", "rank", "load", F.col("tile").alias("home")
        )
        initial_probes_df = salted_join(
            members_df, self.store(first_tiles_df), "group", "n", ["rank"]
        )
        initial_links_df = self._search(
            large_tiled_df, initial_probes_df.filter("tile < home")
        )

        roots_df = connected_components(
            initial_links_df.select("profile", "root")
        ).toDF("profile", "root")
        component_key = F.when(
            F.col("root").isNotNull(), _group_key(F.col("root"), is_connected=True)
        )
        regrouped_df = sets_df.join(roots_df, "profile", "left")
        regrouped_df = regrouped_df.withColumn(
            "group", F.coalesce(component_key, "group")
        ).drop("root")
        tiled_df = self._tiles(self.store(regrouped_df))
        return initial_links_df.union(self._search(tiled_df, self._visits(tiled_df)))

    def _grouped(self, sets_df: DataFrame) -> DataFrame:
        """Add ``group``, ``load`` and ``reach``, the maximum size of a matching set."""
        max_overlap = F.size("path").cast("long")
        max_union = F.call_function(
            "div", max_overlap * self.ratio.denominator, F.lit(self.ratio.numerator)
        )
        min_hash = F.array_min(F.transform("path", lambda element: F.xxhash64(element)))
        derived_columns = {
            "group": _group_key(min_hash, is_connected=False),
            "load": max_overlap + _SET_OVERHEAD,
            "reach": max_union + max_overlap - F.col("size"),
        }
        return self.store(sets_df.withColumns(derived_columns))

    def _tiles(self, sets_df: DataFrame) -> DataFrame:
        scored_df = sets_df.withColumn("oddness", F.col("size") - F.col("reach"))
        ranked_df = with_running_totals(
            scored_df, ["group", "oddness", "profile"], "load", self.store
        )
        tile = F.expr(f"before div {self.tile_load}").alias("tile")
        return self.store(ranked_df.select(*sets_df.columns, "rank", tile))

    def _visits(self, tiled_df: DataFrame) -> DataFrame:
        """Pair each set with the earlier tiles that could contain a match.

        Candidates must pass a length filter (neither size exceeds the other set's ``reach``) and a
        prefix filter (the sets share at least one prefix element).
        """
        max_unmatched = F.size("path") - min_required_overlap(
            F.col("size"), self.ratio
        ).cast("int")
        element = F.explode(F.slice("path", 1, max_unmatched + 1))
        prefixes_df = tiled_df.withColumn("element", element).drop("path")
        postings_df = prefixes_df.groupBy("element", "group").agg(
            F.min("tile").alias("first"),
            F.max("tile").alias("last"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.count("*").alias("sets"),
        )
        inverted_index_df = postings_df.groupBy("element").agg(
            F.collect_list(F.struct("group", "first", "last", "size", "reach")).alias(
                "holders"
            ),
            F.sum("sets").alias("sets"),
            (F.min("first") < F.max("last")).alias("spans_tiles"),
        )
        inverted_index_df = self.store(inverted_index_df.filter("spans_tiles"))

        def is_candidate(posting: Column) -> Column:
            is_same_component = (posting["group"] == F.col("group")) & F.col(
                "group.is_connected"
            )
            passes_length_filter = (posting["size"] <= F.col("reach")) & (
                F.col("size") <= posting["reach"]
            )
            return (
                passes_length_filter
                & ~is_same_component
                & (posting["first"] < F.col("tile"))
            )

        candidate = F.explode(F.filter("holders", is_candidate)).alias("other")
        candidate_tiles = F.sequence(
            F.min("other.first"), F.max(F.least("other.last", F.col("tile") - 1))
        )
        return (
            salted_join(prefixes_df, inverted_index_df, "element", "sets", ["rank"])
            .select("rank", "load", "tile", candidate)
            .groupBy("rank", "load", "other.group")
            .agg(candidate_tiles.alias("tiles"))
            .select("rank", "load", F.explode("tiles").alias("tile"))
            .distinct()
        )

    def _search(self, tiled_df: DataFrame, probes_df: DataFrame) -> DataFrame:
        """Probe each tile's trie with its own sets and the sets assigned to it in ``probes_df``.

        A tile with many probes is replicated to bound the work per task. Its own sets probe only
        the first replica.
        """
        threshold = self.ratio
        probes_df = self.store(probes_df.select("rank", "load", "tile"))
        num_replicas = F.ceil(
            F.sum("load") / (_PROBE_TILES_PER_TASK * self.tile_load)
        ).cast("int")
        replica_counts_df = probes_df.groupBy("tile").agg(
            num_replicas.alias("parts"), F.count("*").alias("n")
        )
        # A set larger than a tile leaves gaps in the tile ids, so keep only tiles that exist.
        replica_counts_df = self.store(
            replica_counts_df.join(tiled_df.select("tile").distinct(), "tile")
        )
        sets_df = tiled_df.select("rank", "tile", "profile", "size", "path", "docs")
        probe_side_df = (
            salted_join(probes_df, replica_counts_df, "tile", "n", ["rank"])
            .select("rank", "tile", F.pmod(F.hash("rank"), "parts").alias("part"))
            .join(sets_df.drop("tile"), "rank")
            .withColumn("is_stored", F.lit(False))
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
        build_side_df = sets_df.join(replica_counts_df, "tile", "left").withColumn(
            "part", replica_id
        )
        build_side_df = build_side_df.withColumn("is_stored", F.lit(True)).select(
            probe_side_df.columns
        )
        grouped = group_without_coalescing(
            probe_side_df.union(build_side_df), "tile", "part"
        )
        return self.store(
            grouped.applyInArrow(
                lambda table: _search_tile(table, threshold), _LINKS_SCHEMA
            )
        )


def _group_key(group_id: Column, is_connected: bool) -> Column:
    return F.struct(F.lit(is_connected).alias("is_connected"), group_id.alias("name"))


def _search_tile(table: pa.Table, threshold: Fraction) -> pa.Table:
    elements, offsets = arrays.flatten_lists(table["path"].combine_chunks())
    paths = np.split(elements, offsets[1:-1])
    ids, sizes, ranks, doc_counts = map(
        np.asarray, table.select(["profile", "size", "rank", "docs"])
    )
    is_stored = table["is_stored"].to_numpy()
    build_rows = np.flatnonzero(is_stored)
    trie = PrefixTree([paths[index] for index in build_rows], sizes[build_rows])
    probe_rows = np.flatnonzero(~is_stored | (table["part"].to_numpy() == 0))

    link_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    for trie_index, matches in trie.neighbours(
        [paths[index] for index in probe_rows], sizes[probe_rows], threshold
    ):
        build_row = build_rows[trie_index]
        matches = probe_rows[matches]
        later_matches = matches[ranks[matches] > ranks[build_row]]
        link_counts[build_row] += doc_counts[later_matches].sum()
        link_counts[later_matches] += doc_counts[build_row]
        if (roots[later_matches] != roots[build_row]).any():
            roots_to_merge = np.unique(roots[np.append(later_matches, build_row)])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"profile": ids, "root": roots, "linked": link_counts}).filter(
        link_counts > 0
    )
