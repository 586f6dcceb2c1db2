"""Bin-pack document chunks into training sequences with an island-model genetic algorithm."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.genetic import Island
from tickframe.llm.partitioning import group_without_coalescing, with_running_totals
from tickframe.runtime import Materializer, materialize, scratch_tables

_PACKINGS_SCHEMA = "pool BIGINT, island INT, lengths ARRAY<INT>, packing ARRAY<INT>, bins BIGINT, slack BIGINT"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``children`` is the number of offspring per island and epoch."""

    pool_size: int = 4096
    islands: int = 4
    population: int = 5
    epochs: int = 3
    children: int = 40
    seed: int = 0


def pack_sequences(
    chunks: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` from its token ``length``.

    A chunk of length ``capacity`` gets its own sequence. The rest are sorted by length and assigned
    round-robin to pools of bounded size, so every pool has the same length distribution as the
    corpus. Each pool evolves on several islands, one task group each, and after every epoch an
    island's best packing migrates to the next. No pool uses more sequences than best-fit decreasing.

    Existing ``sequence_id`` and ``offset`` columns are replaced, and all other columns pass through.
    Duplicate rows are all packed. A length that is null or outside 1 to ``capacity`` raises a
    ``ValueError``. Empty input returns an empty result.
    """
    payload = chunks.drop("sequence_id", "offset")
    with_row_ids = payload.select(
        F.struct("*").alias("piece"),
        F.col("length").cast("int").alias("length"),
        F.xxhash64(F.struct("*")).alias("tie"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialize(with_row_ids, "pieces")
    is_valid = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_invalid, n_partial = rows.agg(
        F.count_if(~is_valid), F.count_if(F.col("length") < capacity)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}")

    with scratch_tables(chunks.sparkSession) as materializer:
        ranked = with_running_totals(
            rows.drop("piece"), ["length", "tie", "row"], "length", materializer
        )
        ranked = materializer(ranked.select("row", "length", "rank"))
        pool_id = (F.col("rank") % max(1, -(-n_partial // config.pool_size))).alias(
            "pool"
        )
        items = F.sort_array(F.collect_list(F.struct("rank", "row", "length"))).alias(
            "items"
        )
        pools = materializer(
            ranked.filter(F.col("length") < capacity).groupBy(pool_id).agg(items)
        )
        partial_chunks = _assign_sequence_offsets(
            pools.join(
                _find_best_packings(pools, capacity, config, materializer), "pool"
            )
        )
        full_chunks = ranked.filter(F.col("length") == capacity).select(
            "row", "rank", F.lit(0)
        )
        assignments = materialize(partial_chunks.union(full_chunks), "places")
    return rows.join(assignments, "row").select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    grouped = packed.groupBy("sequence_id").agg(parts)
    return grouped.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig, materializer: Materializer
) -> DataFrame:
    island_id = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias(
        "island"
    )
    population = pools.select("pool", island_id, F.col("items.length").alias("lengths"))
    for epoch in range(config.epochs):
        islands = group_without_coalescing(population, "pool", "island")
        population = materializer(
            islands.applyInArrow(
                _make_epoch_fn(capacity, config, epoch), _PACKINGS_SCHEMA
            )
        )
    best_packing = F.min(F.struct("bins", "slack", "packing"))["packing"]
    return population.groupBy("pool").agg(best_packing.alias("packing"))


def _make_epoch_fn(capacity: int, config: EvolutionConfig, epoch: int):
    def run_epoch(key: tuple, group: pa.Table) -> pa.Table:
        # Seed by pool, island and epoch so that task retries are deterministic.
        pool_id, island_id = (part.as_py() for part in key)
        lengths = group["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths.astype(np.int64), capacity, rng)
        if epoch == 0:
            packings = island.founders(config.population)
        else:
            packings = sorted(
                (row.values.to_numpy() for row in group["packing"]), key=bytes
            )
        packings = island.evolve(packings, config.population, config.children)
        target_islands = [island_id] * len(packings) + [
            (island_id + 1) % config.islands
        ]
        packings.append(packings[0])
        bins, slack = zip(*map(island.cost, packings))
        return pa.table(
            {
                "pool": [pool_id] * len(target_islands),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": [lengths] * len(target_islands),
                "packing": [packing.astype(np.int32) for packing in packings],
                "bins": bins,
                "slack": slack,
            }
        )

    return run_epoch


def _assign_sequence_offsets(pools: DataFrame) -> DataFrame:
    """Return each chunk's ``row``, ``sequence_id`` and ``offset``.

    A sequence's id is the rank of its first chunk.
    """
    chunks = pools.select("pool", F.inline(F.arrays_zip("items", "packing")))
    longest_first = Window.partitionBy("pool", "packing").orderBy(F.desc("items.rank"))
    return chunks.select(
        "items.row",
        F.first("items.rank").over(longest_first).alias("sequence_id"),
        (F.sum("items.length").over(longest_first) - F.col("items.length")).alias(
            "offset"
        ),
    )
