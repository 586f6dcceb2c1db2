"""Connected components of a graph with string or integer node IDs."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.frames import join_null_safe
from tickframe.runtime import materialize, scratch_tables


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edge_list`` has two columns, the endpoints of each edge. Roots are omitted from the result.

    Each iteration contracts the edges within every partition to stars and then applies pointer
    jumping, so chains of any length converge in a logarithmic number of iterations. Each iteration
    is materialized to truncate the lineage and let the loop survive executor loss.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    with scratch_tables(edge_list.sparkSession) as store:
        while True:
            edges = store(
                edges.hint("rebalance", "node").mapInArrow(
                    _contract_to_stars, edges.schema
                )
            )
            if _has_converged(edges):
                return materialize(edges.distinct(), "components")
            root_parents = edges.groupBy(F.col("node").alias("root")).agg(
                F.min("root").alias("onward")
            )
            new_root = F.coalesce("onward", "root").alias("root")
            edges = join_null_safe(edges, root_parents, ["root"], "left").select(
                "node", new_root
            )
            edges = edges.distinct()


def _find_local_components(edges: Iterable[tuple]) -> dict:
    """Map each non-root node to the smallest node in its component, using in-memory union-find."""
    parents = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: root for node in list(parents) if (root := find_root(node)) != node}


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    roots = _find_local_components(
        edge for batch in batches for edge in zip(*batch.to_pydict().values())
    )
    if roots:
        yield pa.record_batch({"node": list(roots), "root": list(roots.values())})


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root after adding a self-loop for each root."""
    assignments = edges.union(edges.select("root", "root"))
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("is_disputed")
    )
    return conflict_flags.filter("is_disputed").isEmpty()
