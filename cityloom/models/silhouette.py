"""Euclidean silhouette scores over all rows of a table, computed on a tiled distance matrix.

A row's score ranges from -1 to 1 and compares its mean distance to its own group with that to the nearest other
group. Rows in singleton groups score 0, and the score is null if there is only one group.

Groups are sorted along a Z-order curve and split into blocks. The mean distance to a group is bounded below by the
distance to its mean, and above by the RMS distance, derived from its mean and variance. These bounds prune block
pairs: a block is compared only with blocks that share one of its groups or could contain the nearest other group.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_overlap,
    asinh,
    avg,
    col,
    count,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cityloom.functions.numbers import has_variation
from cityloom.models.seeding import squared_distances
from cityloom.operators.relational import (
    estimate_memory_bytes,
    with_join_hint,
    materialize_lookup,
)
from cityloom.runtime import (
    materialize,
    materialize_with_metrics,
    spread,
    get_compute_partition_count,
)

_CELLS_PER_BLOCK = 1000
_ROWS_PER_BATCH = 64
# Approximate width of a group's dense core, in mean radii, and the target number of grid cells covering it.
_BULK_SPAN, _BULK_CELLS = 2.6, 2000
_Z_ORDER_BITS = 40

# A bounding box lists the min and max of each axis. `reach` is an upper bound on the squared distance from any
# cell in the block to its nearest other group.
_BOUNDING_BOX_TYPE = pa.list_(pa.struct({"low": pa.float64(), "high": pa.float64()}))
_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(("labelling", "first_label", "last_label"), pa.int64())
    | dict.fromkeys(("spread", "variance", "reach"), pa.float64())
    | {
        "cell_box": _BOUNDING_BOX_TYPE,
        "mean_box": _BOUNDING_BOX_TYPE,
        "cells": pa.binary(),
    }
)
_PARTIAL_DISTANCE_SCHEMA = """
    label bigint, block bigint, cell bigint, weight bigint, row_count bigint,
    other bigint, other_rows bigint, met_rows bigint, mean double
"""


def exact_silhouettes(
    rows: DataFrame, features: Sequence[Column], group: Column, labelling: Column
) -> DataFrame:
    """Return the ``row_count`` and exact mean ``silhouette`` per integer ``labelling`` and ``group``.

    The cost is quadratic within a group and its neighbours, but a task compares only two blocks at a time.
    """
    cell_columns = (
        array(*features).alias("centre"),
        lit(1).cast("bigint").alias("weight"),
        lit(0.0).alias("spread"),
    )
    return _score_cells(
        rows.select(labelling.alias("labelling"), group.alias("group"), *cell_columns),
        len(features),
    )


def estimated_silhouettes(
    rows: DataFrame, features: Sequence[Column], group: Column
) -> DataFrame:
    """Return the ``row_count`` and approximate mean ``silhouette`` per ``group`` by binning rows into grid cells.

    Each group has its own grid centred on its mean, with cells that widen further out. Cell size is thus a fixed
    fraction of the distances being measured, so the error (about 0.01) is independent of the number of rows
    or groups, and outliers do not increase it.
    """
    axes = [f"x{i}" for i in range(len(features))]
    points = materialize(spread(rows.select(group, *features).toDF("group", *axes)))
    means_df = points.groupBy("group").agg(
        *(avg(axis).alias(f"{axis}_mean") for axis in axes)
    )
    points = points.join(materialize_lookup(means_df), "group")
    offsets = [col(axis) - col(f"{axis}_mean") for axis in axes]
    radii_df = points.groupBy("group").agg(
        avg(sqrt(sum(offset * offset for offset in offsets))).alias("radius")
    )

    bin_width = _BULK_SPAN / _BULK_CELLS ** (1 / len(axes))
    bins = (
        floor(asinh(try_divide(offset, col("radius"))) / bin_width)
        for offset in offsets
    )
    cells = (
        points.join(materialize_lookup(radii_df), "group")
        .groupBy(lit(0).alias("labelling"), "group", *bins)
        .agg(
            array(
                *(
                    when(has_variation(axis), avg(axis)).otherwise(F.min(axis))
                    for axis in axes
                )
            ).alias("centre"),
            count("*").alias("weight"),
            sum(
                when(has_variation(axis), var_pop(axis)).otherwise(0.0) for axis in axes
            ).alias("spread"),
        )
    )
    return _score_cells(
        cells.select("labelling", "group", "centre", "weight", "spread"), len(features)
    ).drop("labelling")


def overall_silhouette() -> Column:
    """Return an aggregate expression for the mean silhouette across groups, weighted by row count."""
    return F.sum(col("row_count") * col("silhouette")) / F.sum("row_count")


def _score_cells(cells: DataFrame, num_features: int) -> DataFrame:
    cells = materialize(cells)
    groups_df = materialize_lookup(_summarize_groups(cells, num_features))
    sort_keys = "labelling", "place", "label", "centre"
    partitioned_df = (
        cells.join(groups_df, ["labelling", "group"])
        .drop("group")
        .repartitionByRange(*sort_keys)
    )
    blocks_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        _split_into_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )
    blocks_df = blocks_df.withColumn("block", monotonically_increasing_id())
    sizes = {
        "outlines": estimate_memory_bytes(blocks_df.drop("cells").schema),
        "whole": estimate_memory_bytes(blocks_df.schema),
    }
    blocks_df, sizes = materialize_with_metrics(blocks_df, **sizes)

    tiles_df = _needed_tiles(blocks_df.drop("cells"), sizes["outlines"])
    for side in ("low", "high"):
        payloads_df = with_join_hint(blocks_df.select("block", "cells"), sizes["whole"])
        tiles_df = tiles_df.join(payloads_df.toDF(side, f"{side}_cells"), side)
    partials_df = tiles_df.mapInArrow(_tile_distances, _PARTIAL_DISTANCE_SCHEMA)

    cell_keys = ("label", "block", "cell", "weight", "row_count")
    group_size = col("row_count")
    is_same_group = col("other") == col("label")
    distance = col("distance")
    within = try_divide(
        F.max(when(is_same_group, distance)) * group_size, group_size - 1
    )
    between = F.min(when(~is_same_group, distance))
    score = when(
        between.isNotNull(),
        zeroifnull(try_divide(between - within, greatest(within, between))),
    )
    # Ignore partially compared groups: some of their blocks were pruned, so they cannot be the nearest.
    group_distances = partials_df.repartition("block", "cell").groupBy(
        *cell_keys, "other", "other_rows"
    )
    group_distances = group_distances.agg(
        when(F.sum("met_rows") == col("other_rows"), F.sum("mean")).alias("distance")
    )
    scores_df = group_distances.groupBy(*cell_keys).agg(score.alias("score"))
    means_df = scores_df.groupBy("label").agg(
        (F.sum(col("weight") * col("score")) / F.sum("weight")).alias("silhouette")
    )
    return means_df.join(groups_df, "label").select(
        "labelling", "group", "row_count", "silhouette"
    )


def _summarize_groups(cells: DataFrame, num_features: int) -> DataFrame:
    """Return each group's ``label``, ``row_count``, ``mean``, ``variance`` and Z-order key (``place``)."""

    def weighted_avg(value: Column) -> Column:
        return F.sum(col("weight") * value) / F.sum("weight")

    axes = [col("centre")[i] for i in range(num_features)]
    # Add a small margin so that rounding errors never underestimate the variance.
    mean_square = weighted_avg(sum(axis * axis for axis in axes) + col("spread")) * (
        1 + 1e-12
    )
    groups_df = cells.groupBy("labelling", "group").agg(
        F.sum("weight").alias("row_count"),
        array(*map(weighted_avg, axes)).alias("mean"),
        (mean_square - sum(weighted_avg(axis) ** 2 for axis in axes)).alias("variance"),
    )
    quantized = f"transform(mean, at -> floor((atan(at) / pi() + 0.5) * {2**_Z_ORDER_BITS - 1}))"
    bits = f"transform(sequence({_Z_ORDER_BITS - 1}, 0), bit -> transform(steps, step -> bit_get(step, bit)))"
    z_order_df = groups_df.withColumn("steps", expr(quantized)).withColumn(
        "place", array_join(flatten(expr(bits)), "")
    )
    return z_order_df.drop("steps").withColumn("label", monotonically_increasing_id())


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted cells into single-labelling blocks, each packed into one row with its pruning metadata."""
    for batch in filter(len, batches):
        for indices in np.split(
            np.arange(len(batch)),
            np.flatnonzero(np.diff(batch["labelling"].to_numpy())) + 1,
        ):
            for rows in np.array_split(
                indices, math.ceil(len(indices) / _CELLS_PER_BLOCK)
            ):
                yield _pack_block(batch.take(rows))


def _pack_block(cells: pa.RecordBatch) -> pa.RecordBatch:
    def get_bounding_box(points: np.ndarray) -> list[dict]:
        return [
            {"low": low, "high": high}
            for low, high in zip(points.min(axis=0), points.max(axis=0))
        ]

    labels, spreads, variances = (
        cells[name].to_numpy() for name in ("label", "spread", "variance")
    )
    centres = _to_matrix(cells["centre"])
    group_offsets = _group_starts(labels)
    means = _to_matrix(cells["mean"])[group_offsets]
    upper_bounds = (
        squared_distances(centres, means) + variances[group_offsets] + spreads[:, None]
    )
    sink = pa.BufferOutputStream()
    payload = cells.select(["label", "weight", "row_count", "spread", "centre"])
    with pa.ipc.new_stream(sink, payload.schema) as writer:
        writer.write(payload)
    block = {
        "labelling": cells["labelling"][0].as_py(),
        "first_label": labels[0],
        "last_label": labels[-1],
        "cell_box": get_bounding_box(centres),
        "mean_box": get_bounding_box(means),
        "spread": spreads.max(),
        "variance": variances.max(),
        "reach": np.where(
            labels[:, None] == labels[group_offsets], np.inf, upper_bounds
        )
        .min(axis=1)
        .max(),
        "cells": sink.getvalue().to_pybytes(),
    }
    return pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)


def _needed_tiles(outlines: DataFrame, size: int) -> DataFrame:
    """Return the block pairs (``low``, ``high``) that survive pruning in either direction. Distances are squared."""

    def box_distance(offset_fn: Callable[[Column, Column], Column]) -> Column:
        offsets = zip_with("own.cell_box", "other.mean_box", offset_fn)
        return aggregate(offsets, lit(0.0), lambda acc, x: acc + x * x)

    num_partitions = get_compute_partition_count(outlines.sparkSession)
    left_df = outlines.select(
        "labelling", "block", struct("*").alias("own")
    ).repartition(num_partitions, "block")
    pairs_df = left_df.join(
        with_join_hint(outlines.select("labelling", struct("*").alias("other")), size),
        "labelling",
    )
    labels, other_labels = (
        array(f"{side}.first_label", f"{side}.last_label") for side in ("own", "other")
    )
    shares_group = arrays_overlap(labels, other_labels)
    lower_bound = box_distance(
        lambda box, means: greatest(
            box.low - means.high, means.low - box.high, lit(0.0)
        )
    )
    upper_bound = box_distance(
        lambda box, means: greatest(box.high - means.low, means.high - box.low)
    )
    upper_bound = when(
        ~shares_group, upper_bound + col("own.spread") + col("other.variance")
    )
    bounds_df = pairs_df.select(
        "block",
        col("other.block").alias("opposite"),
        when(shares_group, 0.0).otherwise(lower_bound).alias("at_least"),
        least("own.reach", upper_bound).alias("reach"),
    )
    threshold = F.min("reach").over(Window.partitionBy("block")) * (1 + 1e-9)
    candidates_df = bounds_df.withColumn("reach", threshold).where(
        col("at_least") <= col("reach")
    )
    tiles_df = candidates_df.select(
        least("block", "opposite").alias("low"),
        greatest("block", "opposite").alias("high"),
    )
    return tiles_df.repartition(num_partitions, "low", "high").distinct()


def _tile_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_pylist()):
        low, high = (
            pa.ipc.open_stream(tile[f"{side}_cells"]).read_next_batch()
            for side in ("low", "high")
        )
        distances = np.add.outer(low["spread"].to_numpy(), high["spread"].to_numpy())
        low_centres = _to_matrix(low["centre"])
        high_centres = _to_matrix(high["centre"])
        for rows in (
            slice(start, start + _ROWS_PER_BATCH)
            for start in range(0, len(low), _ROWS_PER_BATCH)
        ):
            np.sqrt(
                distances[rows] + squared_distances(low_centres[rows], high_centres),
                out=distances[rows],
            )
        if tile["low"] == tile["high"]:
            # Correct within-cell distances for each row's zero distance to itself.
            np.fill_diagonal(
                distances,
                distances.diagonal() * np.sqrt(1 - 1 / low["weight"].to_numpy()),
            )
        else:
            yield _partial_mean_distances(tile["high"], high, low, distances.T)
        yield _partial_mean_distances(tile["low"], low, high, distances)


def _partial_mean_distances(
    block: int,
    cells: pa.RecordBatch,
    other_cells: pa.RecordBatch,
    distances: np.ndarray,
) -> pa.RecordBatch:
    """Return partial ``mean`` distances from ``cells`` to the groups in ``other_cells``, with the row counts covered.

    Only a block's first and last groups can span other blocks. Of the remaining groups, only the cell's own and
    the nearest other group are needed.
    """
    labels, weights, sizes = (
        other_cells[name].to_numpy() for name in ("label", "weight", "row_count")
    )
    group_offsets = _group_starts(labels)
    labels = labels[group_offsets]
    means = np.add.reduceat(distances * (weights / sizes), group_offsets, axis=1)
    mask = cells["label"].to_numpy()[:, None] == labels
    candidate_means = np.where(mask, np.inf, means)
    candidate_means[:, [0, -1]] = np.inf
    mask[:, [0, -1]] = mask[np.arange(len(cells)), candidate_means.argmin(axis=1)] = (
        True
    )
    rows, columns = np.nonzero(mask)
    label, weight, row_count = (
        cells[name].to_numpy()[rows] for name in ("label", "weight", "row_count")
    )
    cell = {
        "label": label,
        "block": np.full(len(rows), block),
        "cell": rows,
        "weight": weight,
        "row_count": row_count,
    }
    group = {
        "other": labels,
        "other_rows": sizes[group_offsets],
        "met_rows": np.add.reduceat(weights, group_offsets),
    }
    return pa.record_batch(
        cell
        | {name: values[columns] for name, values in group.items()}
        | {"mean": means[mask]}
    )


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)


def _group_starts(labels: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(labels, prepend=-1))
