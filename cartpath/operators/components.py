"""Connected components of a graph of any diameter.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014), which turn every component into a star around its smallest node in a number of iterations
polylogarithmic in its size. Between iterations each task also contracts the paths that lie entirely
within its own edges, which saves most iterations on short chains.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cartpath.sources.scratch import Workspace, materialize

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each non-isolated `node` with `component`, the smallest node ID in its connected component.

    `edges` has two bigint columns. A task holds about `edges_per_chunk` edges in memory at a time.
    """
    node_cols = edges.columns
    graph = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("parent")
    )
    graph = graph.filter(col("node") != col("parent"))
    with Workspace() as workspace:
        graph, totals = workspace.write_with_totals(graph, n_edges=count("*"))
        # Fuller chunks contract more per iteration. No step adds edges, so this partition count stays sufficient.
        n_partitions, previous = totals["n_edges"] // edges_per_chunk + 1, (graph,)
        while True:
            graph = workspace.write(
                _collapse_locally(
                    graph.distinct().coalesce(n_partitions), edges_per_chunk
                )
            )
            workspace.release(*previous)
            if _is_star_forest(graph):
                break
            # Materialize these so each join is either a broadcast or a plain shuffle that can split skewed partitions.
            grandparents = workspace.write(_smallest_parents(graph))
            large_star_edges = workspace.write(_large_star(graph, grandparents))
            parents = workspace.write(_smallest_parents(large_star_edges))
            previous, graph = (
                graph,
                grandparents,
                large_star_edges,
                parents,
            ), _small_star(large_star_edges, parents)
        roots = (
            graph.select(col("parent").alias("node"), "parent")
            .distinct()
            .coalesce(n_partitions)
        )
        return materialize(
            graph.unionByName(roots).withColumnRenamed("parent", "component")
        )


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame, smallest_parents: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    grandparents = smallest_parents.withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, smallest_parents: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return edges.join(smallest_parents, "node").select(
        child.alias("node"), col("smallest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a parent appears in exactly one edge."""
    nodes = edges.select(posexplode(array("node", "parent")).alias("role", "end"))
    stats = nodes.groupBy("end").agg(
        bool_or(col("role") == 0).alias("has_parent"), count("*").alias("n_links")
    )
    return stats.filter(col("has_parent") & (col("n_links") > 1)).isEmpty()


def _collapse_locally(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Replace each chunk of edges with a star forest that has the same connected components."""

    def build_star_forest(chunk: pa.Table) -> pa.RecordBatch:
        nodes, indices = np.unique(
            np.concatenate([column.to_numpy() for column in chunk.columns]),
            return_inverse=True,
        )
        left, right = indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        is_leaf = nodes != nodes[root]
        return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root][is_leaf]})

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else ()), batch]
            )
            while len(buffer) >= edges_per_chunk:
                yield build_star_forest(buffer.slice(0, edges_per_chunk))
                buffer = buffer.slice(edges_per_chunk)
        if buffer:
            yield build_star_forest(buffer)

    return edges.mapInArrow(collapse_partition, "node bigint, parent bigint")
