"""Near-duplicate embedding detection using random-hyperplane LSH, exact cosine similarity and connected components."""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
    posexplode,
    substring,
    xxhash64,
    zeroifnull,
)

from cityloom.functions.columns import column
from cityloom.llm.arrays import run_offsets, run_start_mask
from cityloom.llm.batches import binary_array, flatten_bytes, list_array, struct_array
from cityloom.llm.components import local_connected_components
from cityloom.llm.rows import row_key, with_lookup
from cityloom.llm.similarity import (
    CoarseScreen,
    SketchDeduplicator,
    pair_with_centres,
    compare_in_tiles,
    assign_blocks,
)
from cityloom.operators.relational import materialize_lookup
from cityloom.runtime import materialize, stores_result

# Shuffling one hash table entry costs about as much as screening this many pairs.
PAIRS_PER_ENTRY = 512
# At the default threshold, MAX_BITS requires about 650 tables and 26,000 hyperplanes.
MIN_BITS, MAX_BITS = 8, 40
TUNING_ROWS = 1000
# Maximum size of the sketch prefix stored with each hash table entry.
SHORT_SKETCH_BYTES = 32
# A pair is verified unless its Hamming distance is this many standard deviations above the mean at the threshold.
SCREEN_DEVIATIONS = 6
ROUNDING_MARGIN = 1e-9

_SIGNS_PER_BATCH = 2**22


def with_embedding_groups(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with a double-precision cosine similarity of at least ``threshold`` into connected components.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest id in the component,
    including the row's own) and ``kept`` (whether the row has that id). Pairs below the threshold are never linked.
    A pair exactly at the threshold is missed with probability ``miss_rate`` regardless of input size, and more
    similar pairs are missed far less often.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. Duplicate rows link to each other and get the same result. A null id is the ``component_id``
    only if the component has no other id. Empty input gives empty output, and existing columns with the output names
    are replaced.

    Buckets are compared in blocks of about ``block_size`` vectors. A dense cluster within half the threshold angle of
    one of its members takes linear time; counting links in a looser one takes quadratic time, distributed over tiles.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The cosine threshold must be above 0 and at most 1, not {threshold}"
        )
    vector = column(vector_column)
    key = row_key(id_column, vector)
    tables = SignTables.tuned_to(
        vectors.select(vector.alias("vector"), key.alias("key")),
        threshold,
        miss_rate,
        seed,
    )
    groups = _find_duplicate_groups(
        vectors.select(key.alias("key"), vector.alias("content")), tables, block_size
    )

    def build_output_columns(group: Column) -> dict[str, Column]:
        component_id = coalesce(group["group_id"], key["id"])
        n_links = zeroifnull(group["n_links"])
        return {
            "n_links": n_links,
            "component_id": component_id,
            "kept": component_id.eqNullSafe(key["id"]),
        }

    return with_lookup(vectors, key, groups, build_output_columns)


@dataclass(frozen=True)
class SignTables:
    """``count`` LSH tables, each keyed by the signs of ``bits`` random projections of a vector."""

    bits: int
    count: int
    threshold: float
    seed: int

    @classmethod
    def tuned_to(
        cls, rows: DataFrame, threshold: float, miss_rate: float, seed: int
    ) -> "SignTables":
        """Call ``sized_for`` with the pairwise cosines of ``TUNING_ROWS`` sampled rows. Affects cost, not results."""

        def compute_cosines(matrix: np.ndarray) -> pa.Array:
            normalised = matrix / np.maximum(
                np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
            )
            return list_array(
                (normalised @ normalised.T).ravel(),
                np.arange(len(normalised) + 1) * len(normalised),
            )

        n_rows = rows.count()
        sampled = (
            rows.filter(pmod(xxhash64("key"), max(n_rows, 1)) < TUNING_ROWS)
            .orderBy("key")
            .limit(TUNING_ROWS)
        )
        vectors = sampled.toArrow()["vector"].combine_chunks()
        cosines = (
            _apply_by_dimension(compute_cosines, vectors).flatten().to_numpy()
            if len(vectors)
            else [0.0]
        )
        return cls.sized_for(n_rows, threshold, miss_rate, seed, cosines)

    @classmethod
    def sized_for(
        cls,
        rows: int,
        threshold: float,
        miss_rate: float,
        seed: int,
        cosines: Sequence[float] = (0.0,),
    ) -> "SignTables":
        """Return the cheapest configuration that meets ``miss_rate``, given the ``cosines`` of random row pairs.

        Vectors that share a direction agree on more signs by chance, so more bits are needed to separate them.
        """
        counts, bin_edges = np.histogram(
            cosines, 200, (-1, threshold - ROUNDING_MARGIN)
        )
        fractions = counts / len(cosines)
        bit_match_prob = 1 - np.arccos((bin_edges[:-1] + bin_edges[1:]) / 2) / np.pi

        def make_tables(bits: int) -> SignTables:
            miss_per_table = 1 - (1 - math.acos(threshold) / math.pi) ** bits
            return cls(
                bits,
                math.ceil(
                    math.log(miss_rate) / math.log(max(miss_per_table, miss_rate))
                ),
                threshold,
                seed,
            )

        def estimate_cost(tables: SignTables) -> float:
            return tables.count * (
                PAIRS_PER_ENTRY + rows * (fractions @ bit_match_prob**tables.bits)
            )

        best = make_tables(MIN_BITS)
        for tables in map(make_tables, range(MIN_BITS + 1, MAX_BITS + 1)):
            if tables.count * PAIRS_PER_ENTRY >= estimate_cost(best):
                break
            best = min(best, tables, key=estimate_cost)
        return best

    def sketch(self, vector: Column) -> Column:
        """Compute a vector's ``digest`` (null if invalid), ``dimension``, packed ``signs`` and per-table ``codes``."""

        def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            max_rows = max(1, _SIGNS_PER_BATCH // (self.bits * self.count))
            chunks = (
                batch[start : start + max_rows]
                for batch in batches
                for start in range(0, len(batch), max_rows)
            )
            get_planes = lru_cache(4)(self._planes)
            return (
                _apply_by_dimension(
                    lambda matrix: self._sketch_matrix(matrix, get_planes), chunk
                )
                for chunk in chunks
            )

        return arrow_udf(
            sketch_batches,
            "digest binary, dimension int, signs binary, codes array<bigint>",
        )(vector)

    def coarse_screen(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the pairs whose ``first_signs`` are close in Hamming distance."""
        return self._differ_little(self._unpacked(tile["first_signs"]))

    def screen(self, tile: pa.RecordBatch) -> np.ndarray:
        """Select pairs by Hamming distance, skipping those that collide in an earlier table so each is counted once."""
        signs = self._unpacked(tile["signs"])
        candidate_mask = self._differ_little(signs)
        paired_rows = np.flatnonzero(candidate_mask.sum(axis=1) > 1)
        is_new_pair = candidate_mask[np.ix_(paired_rows, paired_rows)]
        for codes in self._codes(signs[paired_rows]).T[: tile["table"][0].as_py()]:
            is_new_pair &= codes[:, None] != codes
        candidate_mask[np.ix_(paired_rows, paired_rows)] = is_new_pair
        return candidate_mask

    def verify(
        self, tile: pa.RecordBatch, candidate_mask: np.ndarray
    ) -> pa.RecordBatch:
        """Verify pairs by exact cosine. Return each linked node's link count and root (``other``) within the tile."""
        matrix = _scaled_matrix(tile["content"], tile["dimension"][0].as_py())
        sq_norms = np.vecdot(matrix, matrix)
        adjacency = candidate_mask & (
            matrix @ matrix.T / np.sqrt(np.outer(sq_norms, sq_norms)) >= self.threshold
        )
        nodes = tile["node"].to_numpy()
        roots = np.arange(len(tile))
        non_roots, component_roots = local_connected_components(*np.nonzero(adjacency))
        roots[non_roots] = component_roots
        n_links = (adjacency | adjacency.T) @ tile["copies"].to_numpy()
        return pa.record_batch(
            {"node": nodes, "other": nodes[roots], "n_links": n_links}
        ).filter(n_links > 0)

    def verify_family(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the pairs within half the threshold angle. Any two vectors that close to the same centre are linked."""
        min_cosine = math.sqrt((1 + self.threshold) / 2) + ROUNDING_MARGIN

        def is_close(vectors: np.ndarray, centres: np.ndarray) -> pa.Array:
            sq_norm_products = np.vecdot(vectors, vectors) * np.vecdot(centres, centres)
            return pa.array(
                np.vecdot(vectors, centres) / np.sqrt(sq_norm_products) >= min_cosine
            )

        for pairs in filter(len, batches):
            close_mask = _apply_by_dimension(
                is_close, pairs["content"], pairs["other_content"]
            )
            yield pairs.select(["node", "other"]).filter(close_mask)

    def _unpacked(self, signs: pa.Array) -> np.ndarray:
        return np.unpackbits(flatten_bytes(signs)[0].reshape(len(signs), -1), axis=1)[
            :, : self.bits * self.count
        ]

    def _differ_little(self, signs: np.ndarray) -> np.ndarray:
        n_bits = signs.shape[1]
        flip_prob = math.acos(self.threshold) / math.pi
        max_distance = (
            n_bits * flip_prob
            + SCREEN_DEVIATIONS * math.sqrt(n_bits * flip_prob * (1 - flip_prob))
            + 1
        )
        sign_vectors = signs.astype(np.float32) * 2 - 1
        return sign_vectors @ sign_vectors.T >= n_bits - 2 * max_distance

    def _planes(self, dimension: int) -> np.ndarray:
        return np.random.default_rng([self.seed, dimension]).standard_normal(
            (dimension, self.bits * self.count)
        )

    def _sketch_matrix(
        self, matrix: np.ndarray, get_planes: Callable[[int], np.ndarray]
    ) -> pa.Array:
        n_rows, dimension = matrix.shape
        signs = matrix @ get_planes(dimension) > 0
        packed = np.packbits(signs, axis=1)
        row_offsets = np.arange(n_rows + 1)
        digests = [
            hashlib.blake2b(vector.tobytes(), digest_size=16).digest()
            for vector in matrix
        ]
        return struct_array(
            digest=pa.array(digests, pa.binary(), mask=~matrix.any(axis=1)),
            dimension=np.full(n_rows, dimension, np.int32),
            signs=binary_array(packed, row_offsets * packed.shape[1]),
            codes=list_array(self._codes(signs).ravel(), row_offsets * self.count),
        )

    def _codes(self, signs: np.ndarray) -> np.ndarray:
        return signs.reshape(len(signs), self.count, self.bits) @ (
            1 << np.arange(self.bits)
        )


def _apply_by_dimension(func: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply a matrix function to vector columns once per distinct dimension, preserving row order."""
    dimensions = columns[0].value_lengths().fill_null(0).to_numpy()
    order = np.argsort(dimensions, kind="stable")
    results = [
        func(
            *(
                _scaled_matrix(vectors.take(indices), dimensions[indices[0]])
                for vectors in columns
            )
        )
        for indices in np.split(
            order, run_offsets(run_start_mask(dimensions[order]))[1:-1]
        )
    ]
    return pa.concat_arrays(results).take(np.argsort(order))


def _scaled_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to float64 rows, zeroing invalid ones. Power-of-two scaling is exact and prevents overflow."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), dimension)
    )
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


@stores_result
def _find_duplicate_groups(
    rows: DataFrame, tables: SignTables, block_size: int
) -> DataFrame:
    deduped = SketchDeduplicator(rows, tables.sketch)
    bucket_key = ["dimension", "table", "code"]

    def explode_codes(nodes: DataFrame, *columns: Column | str) -> DataFrame:
        return nodes.select(
            "node", *columns, "dimension", posexplode("codes").alias("table", "code")
        )

    hot_keys = materialize_lookup(
        explode_codes(deduped.nodes)
        .groupBy(*bucket_key)
        .count()
        .filter(col("count") > block_size)
    )
    hot_entries = materialize(explode_codes(deduped.nodes).join(hot_keys, bucket_key))
    candidates = pair_with_centres(
        hot_entries, bucket_key, deduped.contents(hot_entries)
    )
    centre_edges = materialize_lookup(
        candidates.mapInArrow(tables.verify_family, "node bigint, other bigint")
    )
    nodes = deduped.nodes.join(centre_edges, "node", "left").withColumn(
        "family", coalesce("other", "node")
    )

    prefilter, signs = None, col("signs")
    if tables.bits * tables.count > 8 * SHORT_SKETCH_BYTES:
        prefilter = CoarseScreen(
            tables.coarse_screen, deduped.nodes.select("node", "signs")
        )
        signs = substring("signs", 1, SHORT_SKETCH_BYTES).alias("first_signs")
    entries = explode_codes(nodes, "family", signs)
    one = lit(1).cast("bigint")
    single_block = entries.join(hot_keys, bucket_key, "anti").withColumns(
        {"block": one - 1, "open_blocks": one, "blocks": one}
    )
    multi_block = assign_blocks(
        entries.join(hot_keys, bucket_key, "semi").withColumn("weight", one),
        bucket_key,
        block_size,
    )
    schema = "node bigint, other bigint, n_links bigint"
    entries = single_block.unionByName(multi_block)
    matches = compare_in_tiles(
        entries,
        bucket_key,
        tables.screen,
        deduped.contents,
        tables.verify,
        schema,
        prefilter,
    )
    matches = materialize(matches)

    family_degrees = (
        nodes.groupBy("family")
        .agg((F.sum("copies") - 1).alias("n_links"))
        .filter(col("n_links") > 0)
    )
    link_counts = (
        nodes.join(materialize_lookup(family_degrees), "family")
        .select("node", "n_links")
        .union(matches.drop("other"))
    )
    degrees = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = materialize(deduped.groups(matches.drop("n_links").union(centre_edges)))
    return groups.join(materialize_lookup(degrees), "node").select(
        "key", "group_id", "n_links"
    )
