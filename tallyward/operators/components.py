"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and the number of iterations is logarithmic even for long chains. Each task also
contracts its own edges locally, like a map-side combiner, which eliminates most iterations.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.joins import lookup_join
from tallyward.runtime import map_batches, materialize, scratch_folder, written

# Bounds per-task memory. The resulting components are the same however the edges are split.
_EDGES_PER_CONTRACTION = 4_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` holds undirected edges as two bigint columns. Root nodes have no row of their own in the result.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        # Unlike a checkpoint, writing a table also resets the size estimate, which every join multiplies.
        paths = (f"{scratch_dir}/{step}" for step in count())
        current_edges = written(
            _contract_partitions(edges.toDF("node", "root")), next(paths)
        )
        while not _is_star_forest(current_edges):
            star_edges = _small_star(written(_large_star(current_edges), next(paths)))
            current_edges = written(
                _contract_partitions(star_edges.hint("rebalance", "root")), next(paths)
            )
        return materialize(current_edges)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        spread_by=["node"],
    )
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges), ["node"], spread_by=["root"]
    )
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no node is both a root and a child."""
    return (
        edges.selectExpr("stack(2, node, false, root, true) AS (node, is_root)")
        .groupBy("node")
        .agg(F.expr("count_if(NOT is_root) + int(any(is_root)) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    return map_batches(edges, _contract_batches, "node bigint, root bigint")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += batch.num_rows
        if edge_count >= _EDGES_PER_CONTRACTION:
            yield _contract_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Replace each connected component in ``edges`` with a star rooted at its smallest node."""
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    left, right = endpoint_indices.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots][is_child]})
