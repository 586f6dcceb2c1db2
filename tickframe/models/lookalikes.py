"""Find series with the same exposure under different tickers, such as trackers and dual listings.

Series are compared by the cosine similarity of their return histories. Both searches share a final
step: candidates are hashed into a few buckets (the ``lane`` column), and each task multiplies a
pair of buckets tile by tile and emits only the matches. The bucket count depends on the cluster's
cores, so shuffle replication per series does not grow with the number of series. The searches
differ in which bucket pairs they compare, and each uses the same algorithm at every data size.
"""

import math
import os
import pickle
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.models.histories import split_batches, to_unit_vectors
from tickframe.operators.components import connected_components
from tickframe.operators.frames import join_null_safe
from tickframe.runtime import limit_arrow_batches, scratch_tables

LOOKALIKE_FROM = 0.95
# False-negative probability for a pair whose similarity is exactly at the threshold.
PAIR_MISS_RATE = 1e-7
TILE_SIZE = 1024

_MEETINGS_PER_CORE = 2
_SPOOL_FROM_BYTES = 1 << 20
_SLABS_IN_REACH = 2
_BAND_BITS = 24
_SKETCH_BANDS = 10
_CROWD_FROM = 32
_BUCKET = ["band", "signature"]
_PAIRS = "series_a STRING, series_b STRING, similarity DOUBLE"

MatchSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
# Series IDs, their unit vectors, and the day for each vector column.
Tile = tuple[pa.Array, np.ndarray, np.ndarray]


def find_lookalike_pairs(
    histories: DataFrame, threshold: float = LOOKALIKE_FROM, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each pair with similarity of at least ``threshold`` once, with the smaller ID first.

    Random-hyperplane locality-sensitive hashing (LSH) generates candidate pairs, shuffling only IDs
    and signatures. Exact similarities are then computed within each connected component of
    candidates. See ``PAIR_MISS_RATE`` for the false-negative rate.
    """
    components = _find_candidate_components(histories, threshold)
    limit_arrow_batches(histories.sparkSession)
    members = components.union(components.select("root", "root").distinct()).toDF(
        "series_id", "block"
    )
    num_buckets = F.least(
        F.ceil(F.count("*") / tile_size), F.lit(_choose_bucket_count(histories))
    )
    blocks = members.groupBy("block").agg(num_buckets.alias("lanes"))
    bucket_assignments = join_null_safe(members, blocks, ["block"]).select(
        "series_id",
        "block",
        F.pmod(F.xxhash64("series_id"), "lanes").alias("lane"),
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("partner"),
    )
    return _compare(histories, bucket_assignments, threshold, np.nonzero, tile_size)


def find_lookalike_groups(
    histories: DataFrame, threshold: float = LOOKALIKE_FROM, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Label each series with the smallest ID and the size of its group of connected lookalikes.

    The search is exact. Similar series have nearly the same angle to any reference vector, so
    series are binned by their angle to the market (the ``slab`` column) and only nearby bins are
    compared. The cost is still quadratic in the bin size. Tasks emit only enough edges to preserve
    connectivity, so a group of duplicates does not produce all of its pairs.
    """
    limit_arrow_batches(histories.sparkSession)
    bin_width = math.acos(threshold) / _SLABS_IN_REACH + 1e-6
    bin_window = Window.orderBy("slab")
    neighbour_window = bin_window.rangeBetween(-_SLABS_IN_REACH, _SLABS_IN_REACH)
    with scratch_tables(histories.sparkSession) as store:
        angle_bin = F.floor(F.col("angle") / bin_width).alias("slab")
        members = store(_angles_to_market(histories).select("series_id", angle_bin))
        bucket_size = max(members.count() / _choose_bucket_count(histories), 1)
        bins = (
            members.groupBy("slab")
            .agg(F.ceil(F.count("*") / bucket_size).alias("lanes"))
            .withColumn("last", F.sum("lanes").over(bin_window) - 1)
            .withColumn(
                "first_partner",
                F.min(F.col("last") - F.col("lanes") + 1).over(neighbour_window),
            )
            .withColumn("last_partner", F.max("last").over(neighbour_window))
        )
        bucket_assignments = members.join(F.broadcast(bins), "slab").select(
            "series_id",
            F.lit("all").alias("block"),
            (F.col("last") - F.pmod(F.xxhash64("series_id"), "lanes")).alias("lane"),
            F.explode(F.sequence("first_partner", "last_partner")).alias("partner"),
        )
        edges = _compare(
            histories, bucket_assignments, threshold, _spanning_matches, tile_size
        )
        return _assign_groups(histories, edges.drop("similarity"))


def _choose_bucket_count(histories: DataFrame) -> int:
    """Return a bucket count that yields enough bucket pairs to keep every core busy."""
    cores = histories.sparkSession.sparkContext.defaultParallelism
    return math.ceil(math.sqrt(2 * _MEETINGS_PER_CORE * cores))


def _angles_to_market(histories: DataFrame) -> DataFrame:
    """Compute each series' ``angle`` to the market vector of daily advances minus declines.

    The market vector has one entry per day, so it is small enough to collect to the driver.
    """
    daily_returns = histories.select(F.inline(F.arrays_zip("days", "returns")))
    breadth = (
        daily_returns.groupBy("days")
        .agg(F.sum(F.signum("returns")) + 0.5)
        .toArrow()
        .sort_by("days")
    )
    days, market_vector = map(np.asarray, breadth)

    def compute_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            cosines = (
                to_unit_vectors(batch, days)[0]
                @ market_vector
                / np.linalg.norm(market_vector)
            )
            angles = np.arccos(cosines.clip(-1, 1))
            yield pa.record_batch({"series_id": batch["series_id"], "angle": angles})

    return histories.mapInArrow(compute_angles, "series_id STRING, angle DOUBLE")


def _find_candidate_components(histories: DataFrame, threshold: float) -> DataFrame:
    """Find connected components of series that share an LSH bucket and have similar sketches.

    A sketch consists of the signatures of the first few bands. In a large bucket, every member is
    linked to the smallest ID without comparing sketches, which avoids a quadratic self-join on
    duplicates.
    """
    bit_flip_prob = math.acos(threshold) / math.pi
    collision_prob = min((1 - bit_flip_prob) ** _BAND_BITS, 0.5)
    bands = math.ceil(math.log(PAIR_MISS_RATE / 2) / math.log1p(-collision_prob))
    signatures = histories.mapInArrow(
        partial(_compute_lsh_signatures, bands),
        "series_id STRING, signatures ARRAY<INT>",
    )
    with scratch_tables(histories.sparkSession) as store:
        sketch = F.slice("signatures", 1, _SKETCH_BANDS).alias("sketch")
        bucket = F.posexplode("signatures").alias(*_BUCKET)
        bucketed = store(signatures).select("series_id", sketch, bucket)
        buckets = bucketed.groupBy(*_BUCKET).count().filter("count > 1")
        collisions = store(join_null_safe(bucketed, buckets, _BUCKET))

        large_buckets = collisions.filter(F.col("count") >= _CROWD_FROM)
        min_ids = large_buckets.groupBy(*_BUCKET).agg(F.min("series_id").alias("first"))
        star_edges = join_null_safe(large_buckets, min_ids, _BUCKET).select(
            "series_id", "first"
        )

        small_buckets = collisions.filter(F.col("count") < _CROWD_FROM)
        hamming_distance = sum(
            F.bit_count(F.col("a.sketch")[band].bitwiseXOR(F.col("b.sketch")[band]))
            for band in range(_SKETCH_BANDS)
        )
        pairs = (
            small_buckets.alias("a")
            .join(small_buckets.alias("b"), _BUCKET)
            .filter("a.series_id < b.series_id")
        )
        candidate_pairs = pairs.filter(
            hamming_distance <= _max_hamming_distance(bit_flip_prob)
        )
        edges = star_edges.union(candidate_pairs.select("a.series_id", "b.series_id"))
        return connected_components(edges.distinct())


def _compute_lsh_signatures(
    bands: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        vectors, days = to_unit_vectors(batch)
        # Seed by day so that every task generates the same hyperplanes without a broadcast.
        generators = (np.random.default_rng(day) for day in days.astype(np.uint32))
        hyperplanes = np.array(
            [rng.standard_normal(bands * _BAND_BITS) for rng in generators]
        )
        sign_bits = (vectors @ hyperplanes > 0).reshape(-1, bands, _BAND_BITS)
        signatures = list(sign_bits @ (1 << np.arange(_BAND_BITS, dtype=np.int32)))
        yield pa.record_batch(
            {"series_id": batch["series_id"], "signatures": signatures}
        )


def _max_hamming_distance(bit_flip_prob: float) -> int:
    """Return the maximum Hamming distance to allow between the sketches of a matching pair.

    Each bit is assumed to differ independently with probability ``bit_flip_prob``.
    """
    num_bits = _BAND_BITS * _SKETCH_BANDS
    tail_prob = 0.0
    for distance in range(num_bits, 0, -1):
        tail_prob += (
            math.comb(num_bits, distance)
            * bit_flip_prob**distance
            * (1 - bit_flip_prob) ** (num_bits - distance)
        )
        if tail_prob > PAIR_MISS_RATE / 2:
            return distance
    return 0


def _compare(
    histories: DataFrame,
    meetings: DataFrame,
    threshold: float,
    pick: MatchSelector,
    tile_size: int,
) -> DataFrame:
    """Compute similarities for each bucket pair and return the matches that ``pick`` selects.

    ``meetings`` maps each series to its own bucket (``lane``) and to every bucket that it is
    compared with (``partner``). Buckets grow with the data, so each task spills processed tiles to
    a temporary file and multiplies two tiles at a time.
    """

    def compare_bucket_pair(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        is_same_bucket = key[-2] == key[-1]
        tile_offsets = []
        with tempfile.SpooledTemporaryFile(_SPOOL_FROM_BYTES) as spill_file:
            for bucket, tile in _tiles(batches, tile_size):
                if is_same_bucket:
                    yield _find_matches(tile, tile, threshold, pick)
                for other_bucket, offset in tile_offsets:
                    if is_same_bucket or other_bucket != bucket:
                        spill_file.seek(offset)
                        yield _find_matches(
                            pickle.load(spill_file), tile, threshold, pick
                        )
                tile_offsets.append((bucket, spill_file.seek(0, os.SEEK_END)))
                pickle.dump(tile, spill_file, pickle.HIGHEST_PROTOCOL)

    num_partitions = _choose_bucket_count(histories) ** 2
    left = F.least("lane", "partner")
    right = F.greatest("lane", "partner")
    # Bucket pairs are few and expensive, so assign them round-robin; hashing would cause skew.
    pair_index = F.hash("block") + F.shiftright(right * (right + 1), 1) + left
    members = meetings.join(histories, "series_id").select(
        F.pmod(pair_index, F.lit(num_partitions)).cast("int").alias("task"),
        "block",
        left.alias("left_lane"),
        right.alias("right_lane"),
        "lane",
        "series_id",
        "days",
        "returns",
    )
    matches = (
        members.repartitionById(num_partitions, "task")
        .groupBy("task", "block", "left_lane", "right_lane")
        .applyInArrow(compare_bucket_pair, _PAIRS)
    )
    return matches.select(
        F.least("series_a", "series_b").alias("series_a"),
        F.greatest("series_a", "series_b").alias("series_b"),
        "similarity",
    )


def _tiles(
    batches: Iterator[pa.RecordBatch], tile_size: int
) -> Iterator[tuple[int, Tile]]:
    """Buffer incoming histories by bucket and yield ``(bucket, tile)`` pairs as tiles fill up."""

    def to_tile(rows: pa.RecordBatch) -> Tile:
        return rows["series_id"], *to_unit_vectors(rows)

    buffers = defaultdict(list)
    for batch in batches:
        for bucket in pc.unique(batch["lane"]).to_pylist():
            buffers[bucket].append(batch.filter(pc.equal(batch["lane"], bucket)))
            while sum(map(len, buffers[bucket])) > tile_size:
                rows = pa.concat_batches(buffers[bucket])
                buffers[bucket] = [rows.slice(tile_size)]
                yield bucket, to_tile(rows.slice(0, tile_size))
    for bucket, remaining in buffers.items():
        yield bucket, to_tile(pa.concat_batches(remaining))


def _find_matches(
    left: Tile, right: Tile, threshold: float, pick: MatchSelector
) -> pa.RecordBatch:
    (left_ids, left_vectors, left_days), (right_ids, right_vectors, right_days) = (
        left,
        right,
    )
    _, left_indices, right_indices = np.intersect1d(
        left_days, right_days, return_indices=True
    )
    similarity = (
        left_vectors.take(left_indices, axis=1)
        @ right_vectors.take(right_indices, axis=1).T
    )
    matches = similarity >= threshold
    rows, columns = pick(np.triu(matches, 1) if left is right else matches)
    arrays = [left_ids.take(rows), right_ids.take(columns), similarity[rows, columns]]
    return pa.record_batch(arrays, ["series_a", "series_b", "similarity"])


def _spanning_matches(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a spanning forest of the bipartite graph ``matches``.

    Each row and each column adds at most one edge.
    """
    unvisited_rows = matches.any(axis=1)
    unvisited_columns = matches.any(axis=0)
    edges = [np.empty((2, 0), dtype=int)]
    while unvisited_rows.any():
        rows = np.array([unvisited_rows.argmax()])
        while len(rows):
            unvisited_rows[rows] = False
            columns = np.flatnonzero(unvisited_columns & matches[rows].any(axis=0))
            if not len(columns):
                break
            unvisited_columns[columns] = False
            edges.append([rows[matches[np.ix_(rows, columns)].argmax(axis=0)], columns])
            rows = np.flatnonzero(unvisited_rows & matches[:, columns].any(axis=1))
            edges.append([rows, columns[matches[np.ix_(rows, columns)].argmax(axis=1)]])
    return tuple(np.concatenate(edges, axis=1))


def _assign_groups(histories: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "series_id")
    members = histories.join(components, "series_id", "left").select(
        "series_id", F.coalesce("root", "series_id").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_null_safe(members, group_sizes, ["group_id"])
