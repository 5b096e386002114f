"""Histogram-based random forest regression that trains each level of all trees in a single scan of the data.

Tasks aggregate weights and targets by tree, node, feature and bin, and a shuffle by tree merges the partial sums. Only
one child of each split is aggregated; its sibling is derived by histogram subtraction. Bootstrap weights are computed
from a row hash, so no state is stored per row and tree, and memory use is independent of the row count. The rows are
materialized once as blocks of arrays, which scans pass to their tasks without per-row conversion.

A cell is a group of rows with the same bin in every feature, which no split can separate. Dense cells are therefore
pre-aggregated once per tree, and scans read these sums instead of the individual rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from cityloom.functions.columns import column
from cityloom.models.features import Examples
from cityloom.operators.sampling import SEED
from cityloom.runtime import (
    to_isolated_session,
    has_fewer_splits_than_cores,
    materialize_with_metrics,
    scratch_scope,
    create_local_df,
)

FOREST_PARAMS = {
    "numTrees": 50,
    "maxDepth": 10,
    "featureSubsetStrategy": "all",
    "seed": SEED,
}
# Memory limit for the histograms of one scan. With many features, the trees are trained in batches.
MAX_HISTOGRAM_BYTES = 64 * 2**20

_TREES = FOREST_PARAMS["numTrees"]
_DEPTH = FOREST_PARAMS["maxDepth"]
# As in MLlib, candidate thresholds divide a 10,000-row sample into 32 bins. Splits and leaf values use all rows.
_BINS, _THRESHOLD_ROWS = 32, 10_000
# Roughly the number of rows that fit in the CPU cache.
_BLOCK_ROWS = 50_000
# Tasks search for dense cells in chunks of this size. Pre-aggregation only pays off for cells with enough rows.
_SORTED_BYTES = 2**25
_CROWDED_ROWS = 16
_BLOCK_CELLS = 4096
# Each task emits histograms of the same size regardless of its row count, so small partitions are coalesced.
_ROWS_PER_TASK = 4_000_000
# A block is one record of a few megabytes. Spark's defaults would buffer thousands of them at a time.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**21),
    "spark.sql.parquet.columnarReaderBatchSize": "2",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}
# Shallow levels have few enough nodes to route rows with bitsets and build joint histograms for feature pairs.
_BIT_SET_DEPTH, _PAIRED_DEPTH = 6, 4
# Lookup table from a 16-bit hash to a Poisson(1) weight: the number of times a row occurs in a bootstrap sample.
_POISSON_DRAWS = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(2**16) + 0.5,
)
_FIRST_DRAWN = int(np.argmax(_POISSON_DRAWS > 0))
_BYTE_DRAWS = _POISSON_DRAWS.astype(np.uint8)

_BLOCK_SCHEMA = """
    rows bigint, lowest double, highest double, total double, bins binary, keys binary, targets binary, sums binary
"""
_HISTOGRAM_SCHEMA = "tree bigint, sums binary"
_TREE_SCHEMA = "tree int, feature array<bigint>, last_left array<smallint>, value array<double>, gain array<double>"


@dataclass(frozen=True)
class _Tree:
    """A regression tree stored as arrays indexed by node, with the root at index 1.

    Rows at node n go to 2n if their bin is at most ``last_left``, otherwise to 2n + 1. An unsplit node passes all its
    rows and its value to the left child. ``gain`` is the square root of a split's reduction in squared error.
    """

    feature: np.ndarray
    last_left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def unsplit(cls, value: float) -> "_Tree":
        leaf_offset = 2**_DEPTH
        return cls(
            np.zeros(leaf_offset, np.intp),
            np.full(leaf_offset, _BINS),
            np.full(2 * leaf_offset, value),
            np.zeros(leaf_offset),
        )

    def nodes(
        self, bins: np.ndarray, above: np.ndarray, rows: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each row's node at ``depth``, given ``bins`` by feature and row and their ``_above`` bitsets."""
        node_masks = ~np.zeros_like(above[0, :1])
        node_ids = np.ones(8 * above.shape[2], np.uint8)
        for _ in range(min(depth, _BIT_SET_DEPTH)):
            level = slice(len(node_masks), 2 * len(node_masks))
            right_masks = above[self.feature[level], self.last_left[level]] & node_masks
            node_ids += node_ids
            node_ids += np.unpackbits(np.bitwise_or.reduce(right_masks))
            node_masks = np.concatenate(
                [node_masks ^ right_masks, right_masks], axis=1
            ).reshape(level.stop, above.shape[2])
        feature_offsets = self.feature * bins.shape[1]
        last_left = self.last_left.astype(np.uint8)
        node_ids = node_ids.take(rows, mode="wrap").astype(np.intp)
        for _ in range(_BIT_SET_DEPTH, depth):
            flat_indices = feature_offsets.take(node_ids, mode="wrap")
            flat_indices += rows
            goes_right = bins.take(flat_indices, mode="wrap") > last_left.take(
                node_ids, mode="wrap"
            )
            node_ids += node_ids
            node_ids += goes_right
        return node_ids

    def split(self, sums: np.ndarray) -> np.ndarray:
        """Split one level's nodes using their histograms, and return which child of each to aggregate next.

        The child with the smaller absolute target sum is chosen, so deriving its sibling by subtraction keeps precision.
        """
        num_nodes = len(sums)
        node_indices = np.arange(num_nodes)
        level = slice(num_nodes, 2 * num_nodes)
        left_sums = sums.cumsum(axis=2)[:, :, :-1]
        right_sums = sums[:, :, ::-1].cumsum(axis=2)[:, :, -2::-1]
        child_sums = np.stack([left_sums, right_sums]).reshape(2, num_nodes, -1)
        weights = child_sums.real
        means = child_sums.imag / np.maximum(weights, 1)
        gains = np.sqrt(
            weights[0] * weights[1] / np.maximum(weights[0] + weights[1], 1)
        ) * abs(means[0] - means[1])
        # Treat gains that differ only by rounding error as ties, so the chosen split does not depend on row order.
        best_splits = np.argmax(
            gains >= gains.max(axis=1, keepdims=True) * (1 - 1e-9), axis=1
        )
        gains = gains[node_indices, best_splits]
        means = means[:, node_indices, best_splits]
        totals = abs(child_sums.imag[:, node_indices, best_splits])
        should_split = (gains > 0) & ~np.isclose(*means, rtol=1e-12, atol=0)
        self.feature[level] = best_splits // (_BINS - 1)
        self.last_left[level] = np.where(should_split, best_splits % (_BINS - 1), _BINS)
        self.gain[level] = np.where(should_split, gains, 0)
        if num_nodes == 1 and (root_sum := sums[0, 0].sum()).real:
            self.value[1] = root_sum.imag / root_sum.real
        self.value[2 * num_nodes : 4 * num_nodes] = child_values = np.where(
            should_split, means, self.value[level]
        ).T.ravel()
        # Propagate values to the leaves now, as this may be the last level that is split.
        self.value[2**_DEPTH :] = child_values.repeat(2**_DEPTH // len(child_values))
        return (~should_split | (totals[1] < totals[0])).astype(np.intp)


@dataclass(frozen=True)
class _RowBlock:
    """A block of individual rows, with their hash keys and their targets encoded as 1 + i * target."""

    keys: np.ndarray
    targets: np.ndarray

    def drawn(self, number: int, salt: np.uint64) -> tuple[np.ndarray, Callable]:
        """Return the row indices in a tree's bootstrap sample, and a function mapping indices to weighted terms."""
        draw_indices = _draw_indices(self.keys, salt)

        def get_weighted_terms(rows: np.ndarray) -> np.ndarray:
            terms = self.targets.take(rows, mode="wrap")
            terms *= _BYTE_DRAWS.take(draw_indices.take(rows, mode="wrap"), mode="wrap")
            return terms

        return np.flatnonzero(draw_indices >= _FIRST_DRAWN), get_weighted_terms


@dataclass(frozen=True)
class _CellBlock:
    """A block of dense cells, pre-aggregated by ``_cell_sums``."""

    sums: np.ndarray

    def drawn(self, number: int, salt: np.uint64) -> tuple[np.ndarray, Callable]:
        """Like ``_RowBlock.drawn``, but for cells instead of rows."""
        return np.flatnonzero(self.sums[number].real > 0), self.sums[number].take


@dataclass(frozen=True)
class HistogramForest:
    """A random forest trained with ``FOREST_PARAMS``, along with the range of its training targets."""

    trees: Sequence[_Tree]
    thresholds: Sequence[Sequence[float]]
    features: Sequence[str]
    lowest: float
    highest: float

    @classmethod
    def fit(cls, examples: Examples) -> "HistogramForest":
        """Fit on all rows. Bagging is independent of row order and partitioning."""
        df, row_id, features, target, _ = examples
        feature_cols = [
            column(name).cast("double").alias(f"feature_{i}")
            for i, name in enumerate(features)
        ]
        hash_key = xxhash64(lit(SEED), *map(column, [row_id, *features])).alias("key")
        training_df = df.select(
            hash_key, column(target).cast("double").alias("target"), *feature_cols
        )
        sample = training_df.orderBy("key").limit(_THRESHOLD_ROWS).toArrow()
        if not features or not len(sample):
            raise ValueError("A forest needs at least one feature and one row")
        thresholds = [
            _split_thresholds(feature.to_numpy()) for feature in sample.columns[2:]
        ]
        trees_per_batch = max(
            1, MAX_HISTOGRAM_BYTES // (2 ** (_DEPTH - 2) * len(features) * _BINS * 16)
        )
        salts = np.random.default_rng(SEED).integers(
            2**64, size=_TREES, dtype=np.uint64
        ) | np.uint64(1)
        with scratch_scope():
            aggregations = {
                "lowest": F.min,
                "highest": F.max,
                "total": F.sum,
                "rows": F.sum,
            }
            blocks_df = _build_binned_blocks(
                to_isolated_session(training_df, _SMALL_BATCH_CONF), thresholds, salts
            )
            blocks_df, metrics = materialize_with_metrics(
                blocks_df,
                **{name: agg_fn(name) for name, agg_fn in aggregations.items()},
            )
            num_cores = df.sparkSession.sparkContext.defaultParallelism
            binned_df = blocks_df.coalesce(
                num_cores * math.ceil(metrics["rows"] / _ROWS_PER_TASK / num_cores)
            )
            trees = [
                _Tree.unsplit(metrics["total"] / metrics["rows"]) for _ in range(_TREES)
            ]
            for start in range(0, _TREES, trees_per_batch):
                tree_slice = slice(start, start + trees_per_batch)
                _grow(
                    binned_df,
                    trees[tree_slice],
                    list(enumerate(salts))[tree_slice],
                    len(features),
                )
        return cls(trees, thresholds, features, metrics["lowest"], metrics["highest"])

    def save(self, folder: str) -> dict:
        """Write the trees to a new folder, and return the remaining arguments for ``load``."""
        tree_rows = [
            (i, *(array.tolist() for array in vars(tree).values()))
            for i, tree in enumerate(self.trees)
        ]
        create_local_df(SparkSession.active(), tree_rows, _TREE_SCHEMA).write.parquet(
            folder
        )
        return {name: value for name, value in vars(self).items() if name != "trees"}

    @classmethod
    def load(
        cls,
        folder: str,
        thresholds: Sequence,
        features: Sequence[str],
        lowest: float,
        highest: float,
    ) -> "HistogramForest":
        """Load a forest written by ``save``."""
        tree_rows = sorted(SparkSession.active().read.parquet(folder).collect())
        return cls(
            [_Tree(*map(np.array, row[1:])) for row in tree_rows],
            thresholds,
            features,
            lowest,
            highest,
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, resolving feature columns by name."""
        trees = self.trees
        thresholds = self.thresholds
        target_range = (self.lowest, self.highest)

        def predict_batch(*features: pa.Array) -> pa.Array:
            bins = _bin_features(features, thresholds)
            row_indices = np.arange(len(features[0]))
            above = _above(bins)
            total = sum(
                tree.value[tree.nodes(bins, above, row_indices, _DEPTH)]
                for tree in trees
            )
            # Clip because rounding error can push the average outside the target range.
            return pa.array(np.clip(total / len(trees), *target_range))

        feature_cols = (column(name).cast("double") for name in self.features)
        return rows.withColumn(
            "predicted", arrow_udf(predict_batch, "double")(*feature_cols)
        )

    def describe(self) -> dict:
        """Return the hyperparameters and normalised feature importances, weighting the trees equally."""
        importances = np.zeros(len(self.features))
        trees_with_splits = [tree for tree in self.trees if tree.gain.any()]
        for tree in trees_with_splits:
            error_reduction = (tree.gain / tree.gain.max()) ** 2
            importances += np.bincount(
                tree.feature,
                error_reduction / error_reduction.sum() / len(trees_with_splits),
                len(importances),
            )
        return FOREST_PARAMS | {
            "importances": dict(zip(self.features, importances.tolist()))
        }


def _split_thresholds(values: np.ndarray) -> list[float]:
    """Return midpoints between adjacent distinct values, keeping those nearest the quantiles if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > _BINS:
        cdf = counts.cumsum()[:-1, None] / len(values)
        midpoints = midpoints[
            np.unique(abs(cdf - np.arange(1, _BINS) / _BINS).argmin(axis=0))
        ]
    return midpoints.tolist()


def _bin_features(
    features: Sequence[pa.Array], thresholds: Sequence[Sequence[float]]
) -> np.ndarray:
    values = (feature.to_numpy(zero_copy_only=False) for feature in features)
    return np.array(list(map(np.searchsorted, thresholds, values)), np.uint8)


def _above(bins: np.ndarray) -> np.ndarray:
    """For each feature and bin, build a bitset of the rows that fall in a higher bin."""
    bin_ids = np.arange(_BINS + 1, dtype=np.uint8)[:, None]
    return np.stack(
        [np.packbits(feature_bins > bin_ids, axis=1) for feature_bins in bins]
    )


def _draw_indices(keys: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Hash each row key with a tree's salt to get its index into ``_POISSON_DRAWS``."""
    return ((keys * salt) >> np.uint64(48)).astype(np.uint16)


def _build_binned_blocks(
    numbers: DataFrame, thresholds: Sequence[Sequence[float]], salts: np.ndarray
) -> DataFrame:
    """Pack rows into blocks of ``bins``, one byte per feature, with at least one partition per core.

    A block holds either individual rows, with their ``keys`` and ``targets``, or dense cells, with per-tree ``sums``.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0)
        for keys, targets, bins in _iter_binned_batches(
            batches, thresholds, _SORTED_BYTES // (16 + len(thresholds))
        ):
            sparse_rows, dense_rows, cell_bounds = _find_dense_cells(bins)
            for start in range(0, len(sparse_rows), _BLOCK_ROWS):
                rows = sparse_rows[start : start + _BLOCK_ROWS]
                yield _block(
                    targets[rows],
                    bins=bins[:, rows],
                    keys=keys[rows],
                    targets=targets[rows],
                    sums=empty,
                )
            for start in range(0, len(cell_bounds) - 1, _BLOCK_CELLS):
                bounds = cell_bounds[start : start + _BLOCK_CELLS + 1]
                rows = dense_rows[bounds[0] : bounds[-1]]
                cell_offsets = bounds[:-1] - bounds[0]
                sums = _cell_sums(keys[rows], targets[rows], cell_offsets, salts)
                yield _block(
                    targets[rows],
                    bins=bins[:, rows[cell_offsets]],
                    keys=empty,
                    targets=empty,
                    sums=sums,
                )

    blocks_df = numbers.mapInArrow(pack_blocks, _BLOCK_SCHEMA)
    num_cores = numbers.sparkSession.sparkContext.defaultParallelism
    return (
        blocks_df.repartition(num_cores)
        if has_fewer_splits_than_cores(numbers)
        else blocks_df
    )


def _iter_binned_batches(
    batches: Iterator[pa.RecordBatch], thresholds: Sequence[Sequence[float]], size: int
) -> Iterator[list[np.ndarray]]:
    """Iterate over keys, targets and bins in chunks of about ``size`` rows."""

    def read_chunk() -> list[np.ndarray]:
        buffered, row_count = [], 0
        for batch in filter(len, batches):
            keys, targets, *features = batch.columns
            buffered.append(
                (
                    keys.to_numpy().astype(np.uint64),
                    targets.to_numpy().copy(),
                    _bin_features(features, thresholds),
                )
            )
            if (row_count := row_count + len(batch)) >= size:
                break
        return [np.concatenate(arrays, axis=-1) for arrays in zip(*buffered)]

    return iter(read_chunk, [])


def _find_dense_cells(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of sparse cells, those of dense cells grouped by cell, and the dense cells' boundaries."""
    order = np.lexsort(bins)
    sorted_bins = bins.take(order, axis=1)
    cell_sizes = np.diff(
        np.flatnonzero(
            np.r_[True, (sorted_bins[:, 1:] != sorted_bins[:, :-1]).any(axis=0), True]
        )
    )
    is_dense = cell_sizes >= _CROWDED_ROWS
    in_dense_cell = is_dense.repeat(cell_sizes)
    return (
        order[~in_dense_cell],
        order[in_dense_cell],
        np.r_[0, cell_sizes[is_dense].cumsum()],
    )


def _cell_sums(
    keys: np.ndarray, targets: np.ndarray, cell_offsets: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Sum weight + i * weighted target by tree and cell, for rows grouped into cells starting at ``cell_offsets``."""
    sums = np.empty((len(salts), len(cell_offsets)), complex)
    weight_lookup = _POISSON_DRAWS.astype(float)
    for tree_sums, salt in zip(sums, salts):
        weights = weight_lookup.take(_draw_indices(keys, salt), mode="wrap")
        tree_sums.real = np.add.reduceat(weights, cell_offsets)
        weights *= targets
        tree_sums.imag = np.add.reduceat(weights, cell_offsets)
    return sums


def _block(block_targets: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize the arrays into one record, with the count, min, max and sum of the targets they represent."""
    summary = {
        "rows": [len(block_targets)],
        "lowest": [block_targets.min()],
        "highest": [block_targets.max()],
        "total": [block_targets.sum()],
    }
    return pa.record_batch(
        summary | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _grow(
    binned_df: DataFrame,
    trees: Sequence[_Tree],
    bootstrap_params: Sequence[tuple],
    num_features: int,
) -> None:
    """Grow the trees level by level. ``bootstrap_params`` holds each tree's index in the forest and its salt."""
    parent_sums = [None] * len(trees)
    sides = [None] * len(trees)
    for depth in range(_DEPTH):
        for tree_idx, sums in _compute_histograms(
            binned_df, trees, bootstrap_params, sides, depth, num_features
        ):
            if depth:
                child_sums = np.empty((len(sums), 2, num_features, _BINS), complex)
                parent_indices = np.arange(len(sums))
                sibling_sums = parent_sums[tree_idx] - sums
                (
                    child_sums[parent_indices, sides[tree_idx]],
                    child_sums[parent_indices, 1 - sides[tree_idx]],
                ) = sums, np.where(sibling_sums.real > 0, sibling_sums, 0)
                sums = child_sums.reshape(-1, num_features, _BINS)
            parent_sums[tree_idx], sides[tree_idx] = (
                sums if depth + 1 < _DEPTH else None
            ), trees[tree_idx].split(sums)
        if not any(tree.gain[2**depth :].any() for tree in trees):
            break


def _compute_histograms(
    binned_df: DataFrame,
    trees: Sequence[_Tree],
    bootstrap_params: Sequence[tuple],
    sides: Sequence,
    depth: int,
    num_features: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each tree's index and sums by node, feature and bin, for the root or the ``sides`` children at ``depth``.

    Sums are complex numbers, weight + i * weighted target, so that one scatter-add updates both.
    """
    num_parents = max(1, 2**depth // 2)

    def serialize_histogram(tree_idx: int, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"tree": [tree_idx], "sums": [sums.tobytes()]})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return iter(())
        pair_features = depth <= _PAIRED_DEPTH
        num_groups, bins_per_group = (
            ((num_features + 1) // 2, _BINS**2)
            if pair_features
            else (num_features, _BINS)
        )
        sums = np.zeros((len(trees), num_groups, num_parents * bins_per_group), complex)
        node_offsets = (
            np.arange(2 ** (depth + 1)) // 2 % num_parents * bins_per_group
        ).astype(np.uint16)
        should_aggregate = np.zeros((len(trees), 2 ** (depth + 1)), bool)
        for tree_idx, side in enumerate(sides):
            should_aggregate[
                tree_idx,
                2 * np.arange(num_parents, 2 * num_parents) + side if depth else 1,
            ] = True
        for bins, block in _iter_blocks(chain([first_batch], batches), num_features):
            above = _above(bins)
            bin_codes = (
                bins[:num_groups] * np.uint16(_BINS) + bins[-num_groups:]
                if pair_features
                else bins
            )
            for tree_idx, tree in enumerate(trees):
                rows, get_weighted_terms = block.drawn(*bootstrap_params[tree_idx])
                node_ids = tree.nodes(bins, above, rows, depth)
                selected = np.flatnonzero(
                    should_aggregate[tree_idx].take(node_ids, mode="wrap")
                )
                rows = rows.take(selected, mode="wrap")
                offsets = node_offsets[node_ids.take(selected, mode="wrap")]
                terms = get_weighted_terms(rows)
                for group_sums, group_codes in zip(sums[tree_idx], bin_codes):
                    np.add.at(
                        group_sums,
                        (offsets + group_codes.take(rows, mode="wrap")).astype(np.intp),
                        terms,
                    )
        if pair_features:
            joint_sums = sums.reshape(len(trees), num_groups, num_parents, _BINS, _BINS)
            sums = np.concatenate(
                [joint_sums.sum(axis=4), joint_sums.sum(axis=3)[:, num_features % 2 :]],
                axis=1,
            )
        return (
            serialize_histogram(tree_idx, tree_sums)
            for tree_idx, tree_sums in enumerate(sums)
        )

    def merge_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums_by_tree = {}
        for batch in batches:
            for tree_idx, sums in _unpacked(batch):
                sums_by_tree[tree_idx] = sums_by_tree.get(tree_idx, 0) + sums
        return (
            serialize_histogram(tree_idx, sums)
            for tree_idx, sums in sums_by_tree.items()
        )

    num_cores = binned_df.sparkSession.sparkContext.defaultParallelism
    partial_df = binned_df.mapInArrow(
        aggregate_partition, _HISTOGRAM_SCHEMA
    ).repartition(min(num_cores, len(trees)), "tree")
    histograms = partial_df.mapInArrow(merge_histograms, _HISTOGRAM_SCHEMA).toArrow()
    return (
        (tree_idx, sums.reshape(num_features, num_parents, _BINS).swapaxes(0, 1))
        for tree_idx, sums in _unpacked(histograms)
    )


def _unpacked(
    histograms: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for tree_idx, sums in zip(histograms["tree"].to_pylist(), histograms["sums"]):
        yield tree_idx, np.frombuffer(sums.as_py(), complex)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], num_features: int
) -> Iterator[tuple[np.ndarray, _RowBlock | _CellBlock]]:
    """Deserialize each stored block, yielding its bins and the corresponding rows or cells."""
    for batch in batches:
        for block in batch.to_pylist():
            bins = np.frombuffer(block["bins"], np.uint8).reshape(num_features, -1)
            if block["sums"]:
                yield bins, _CellBlock(
                    np.frombuffer(block["sums"], complex).reshape(_TREES, -1)
                )
            else:
                yield bins, _RowBlock(
                    np.frombuffer(block["keys"], np.uint64),
                    1 + 1j * np.frombuffer(block["targets"]),
                )
