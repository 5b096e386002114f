"""Compute totals for every subtree of a forest using centroid decomposition.

The centroid of a component is the deepest node whose subtree holds more than half of the component's weight. Removing
it leaves subcomponents of at most half that weight. The values in the centroid's subtree are summed and added to
every node on the path from the centroid to the component root, and the process repeats on each subcomponent. The
number of iterations is therefore logarithmic in the weight, regardless of tree depth or width.

Large components are split with joins and aggregations. Once components are small enough, their remaining
iterations run in vectorized batches within tasks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cityloom.llm.batches import map_groups
from cityloom.operators.relational import (
    estimate_memory_bytes,
    join_null_safe,
    with_join_hint,
    materialize_lookup,
    union_all,
)
from cityloom.runtime import materialize, materialize_with_metrics


def subtree_totals(
    nodes: DataFrame, walks: DataFrame, values: Sequence[str], max_task_nodes: int
) -> DataFrame:
    """Replace each integer column in ``values`` with its sum over the node and all its descendants.

    Each node has an id (``node``), a ``parent``, its tree's root (``component``), and a ``weight`` greater than the
    sum of its children's weights, such as its subtree size. ``walk`` identifies a path from the root through the node;
    ``walks`` lists every edge (``walk``, ``parent``, ``node``) of those paths. Other columns pass through.
    """
    if max_task_nodes < 1:
        raise ValueError("A task must be allowed at least one node")
    pending = nodes.withColumns(
        {_below(name): lit(0).cast("bigint") for name in values}
    )
    small_dfs = []
    while True:
        sizes = pending.groupBy("component").agg(
            count("*").alias("size"), F.max("weight").alias("whole")
        )
        large_df = sizes.filter(col("size") > max_task_nodes).drop("size")
        large_df, metrics = materialize_with_metrics(
            large_df, bytes=estimate_memory_bytes(large_df.schema)
        )
        if not metrics["bytes"]:
            break
        large_df = with_join_hint(large_df, metrics["bytes"])
        small_dfs.append(pending.join(large_df, "component", "anti"))
        pending = _split(pending.join(large_df, "component"), walks, values)

    def compute_totals(
        components: pa.RecordBatch, _: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        totals = dict(zip(values, _decomposed_totals(components, values)))
        yield pa.record_batch(
            {name: totals.get(name, components[name]) for name in output_schema.names}
        )

    output_schema = nodes.drop("component", "weight", "walk").schema
    grouped = union_all([pending, *small_dfs]).withColumn(
        "group", xxhash64("component")
    )
    return map_groups(grouped, ["group"], compute_totals, output_schema)


def _below(name: str) -> str:
    """Return the name of the column that accumulates totals from a node's detached descendants."""
    return f"{name}_below"


def _split(members: DataFrame, walks: DataFrame, values: Sequence[str]) -> DataFrame:
    """Split each component (total weight ``whole``) at its centroid. Subcomponents are keyed by their root node."""
    weight = col("weight")
    is_centroid = col("node") == col("centroid")
    on_path = weight * 2 > col("whole")
    deepest = (
        members.filter(on_path)
        .groupBy("component")
        .agg(F.min(struct("weight", "node")).alias("lowest"))
    )
    centroids = materialize_lookup(
        deepest.select("component", "lowest.*").toDF(
            "component", "cut_weight", "centroid"
        )
    )

    # A lower-weight node whose walk visits the centroid is its descendant, in the subtree of the child visited next.
    child_edges = walks.select(
        "walk", col("parent").alias("centroid"), col("node").alias("exit")
    )
    child_edges = materialize_lookup(child_edges.join(centroids, "centroid", "semi"))
    assigned = join_null_safe(
        members.join(centroids, "component"), child_edges, ["walk", "centroid"], "left"
    )
    subcomponent = when(is_centroid, col("node")).when(~on_path, col("exit"))
    split_cols = {"part": subcomponent, "is_centroid": is_centroid, "on_path": on_path}
    assigned = materialize(
        assigned.withColumns(split_cols).drop("centroid", "exit", "whole")
    )

    sums = struct(*(F.sum(name).alias(name) for name in values))
    detached_totals = (
        assigned.dropna(subset="part").groupBy("component").agg(sums.alias("cut"))
    )
    is_ancestor = col("on_path") & ~col("is_centroid")
    remaining_weight = when(is_ancestor, weight - col("cut_weight")).otherwise(weight)
    updates = {"component": coalesce("part", "component"), "weight": remaining_weight}
    for name in values:
        delta = when(is_ancestor, col("cut")[name]).when(
            col("is_centroid"), col("cut")[name] - col(name)
        )
        updates[_below(name)] = col(_below(name)) + zeroifnull(delta)
    return (
        assigned.join(materialize_lookup(detached_totals), "component")
        .withColumns(updates)
        .select(members.drop("whole").columns)
    )


def _decomposed_totals(components: pa.RecordBatch, values: Sequence[str]) -> np.ndarray:
    """Finish decomposing a batch of complete components and return one row of totals per column in ``values``."""
    indices = np.arange(len(components))
    weights = components["weight"].to_numpy().copy()
    node_values = np.column_stack([components[name].to_numpy() for name in values])
    totals = np.column_stack([components[_below(name)].to_numpy() for name in values])
    is_root = pc.equal(components["node"], components["component"])
    parents = pc.index_in(
        pc.if_else(is_root, components["node"], components["parent"]),
        components["node"],
    )
    parents = parents.to_numpy().astype(np.int64)
    is_pending = np.ones(len(indices), bool)

    roots = _find_roots(parents)
    while is_pending.any():
        on_path = is_pending & (weights * 2 > weights[roots])
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != indices)]] = False
        parents = np.where(is_centroid | is_centroid[parents], indices, parents)
        new_roots = _find_roots(parents)

        is_detached = is_centroid | (new_roots != roots)
        detached_totals = np.zeros_like(node_values)
        detached_weights = np.zeros_like(weights)
        np.add.at(detached_totals, roots[is_detached], node_values[is_detached])
        detached_weights[roots[is_centroid]] = weights[is_centroid]
        totals[on_path] += detached_totals[roots[on_path]]
        weights[on_path] -= detached_weights[roots[on_path]]
        roots = new_roots
        is_pending = is_pending & ~is_centroid
    return totals.T


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's component root by pointer doubling. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
