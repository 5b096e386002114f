"""Distributed connected components for graphs too large for a single machine.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn every component into a star rooted at its
smallest node. Each step is a min aggregation and a join, so the edges of a high-degree node are pre-aggregated or
split, never collected in one task. Between steps each task contracts its local edges, which eliminates most steps.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from cityloom.operators.relational import explode_entries, materialize_lookup
from cityloom.runtime import materialize

EDGES_PER_CONTRACTION = 2**20


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each non-root node to the smallest node in its component (``root``)."""
    edges = _contract_edges(input_edges.select("node", col("other").alias("root")))
    while not _is_star_forest(edges):
        edges = _contract_edges(_large_star(edges))
        if _is_star_forest(edges):
            break
        edges = _contract_edges(_small_star(edges))
    return edges


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``connected_components`` in memory, returning the non-root nodes and their roots."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(buffer)
        return pa.record_batch(
            list(local_connected_components(batch[0].to_numpy(), batch[1].to_numpy())),
            ["node", "root"],
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= EDGES_PER_CONTRACTION:
                yield contract_buffer(buffer)
                buffer = []
        if buffer:
            yield contract_buffer(buffer)

    return materialize(
        edges.hint("rebalance", "node").mapInArrow(
            contract_partition, "node bigint, root bigint"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.select(
        explode_entries([{"end": col("node"), "up": 1}, {"end": col("root"), "up": 0}])
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("up").alias("up"), count("*").alias("all")
    )
    return not degrees.filter((col("up") > 0) & (col("all") > 1)).count()


def _smallest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return materialize_lookup(
        edges.groupBy(col("node").alias(join_key)).agg(
            F.min(edges["root"]).alias("smallest")
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_smallest_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_smallest_neighbours(edges, "node"), "node")
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(source_node.alias("node"), col("smallest").alias("root"))
