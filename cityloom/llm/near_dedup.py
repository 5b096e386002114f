"""Detect near-duplicates by weighted Jaccard similarity using BagMinHash, LSH banding and exact multiset overlap.

Every pair of texts that shares a band and has similar signatures is either verified directly or connected through
verified edges. Bucket sizes are not capped; see ``similarity`` for how skewed buckets are handled.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    substring,
    xxhash64,
)

from cityloom.llm.bag_minhash import (
    WeightedJaccard,
    exact_shingle_bags,
    shingle_bags,
    minhash_signatures,
)
from cityloom.llm.batches import (
    binary_array,
    flatten_bytes,
    struct_array,
    make_text_udf,
    text_slices,
)
from cityloom.llm.hashing import RollingHasher
from cityloom.llm.rows import row_key, text_of, with_sparse_lookup
from cityloom.llm.similarity import (
    SketchDeduplicator,
    pair_with_centres,
    compare_in_tiles,
    assign_blocks,
)
from cityloom.operators.relational import materialize_lookup
from cityloom.runtime import materialize, stores_result

# Minimum size assumed for a text when packing blocks, which also limits the number of texts per block.
MIN_TEXT_BYTES = 8192
# Skip pairs whose signature agreement is over this many standard deviations below that expected at the threshold.
SCREEN_DEVIATIONS = 5

_EDGE_SCHEMA = "node bigint, other bigint"
_SCREEN_BATCH_SIZE = 64


def with_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_size: int = 5,
    block_bytes: int = 2**21,
    seed: int = 0,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a similarity of at least ``threshold``.

    Similarity is the weighted Jaccard index over multisets of shingles of ``shingle_words`` consecutive words, after
    lowercasing and splitting on whitespace. Adds ``group_id`` (the group's smallest id), ``group_size`` and ``kept``
    (whether the document's id equals ``group_id``). Pairs below the threshold are never linked directly. With the
    default bands, the false negative rate is 1 in 20,000 at a similarity of 0.8 and 1 in 2 million at 0.85.

    Text shorter than ``shingle_words`` is a single shingle, so null, empty and blank texts form one group. Duplicate
    rows count towards the group size and get the same result. ``group_id`` is null only if every id in the group is
    null. Pairs are verified against the words of the full texts. Empty input produces empty output, and existing
    columns with the output names are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    text = text_of(text_column)
    key = row_key(id_column, text)
    banding = LshBanding(threshold, shingle_words, bands, band_size, seed)
    groups = _find_duplicate_groups(
        docs.select(key.alias("key"), text.alias("content")), banding, block_bytes
    )

    def build_columns(group: Column) -> dict[str, Column]:
        group_id = coalesce(group["group_id"], key["id"])
        group_size = coalesce(group["group_size"], lit(1))
        return {
            "group_id": group_id,
            "group_size": group_size,
            "kept": group_id.eqNullSafe(key["id"]),
        }

    return with_sparse_lookup(docs, key, groups, build_columns)


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters and executor-side logic for sketching texts and for filtering and verifying candidate pairs."""

    threshold: float
    shingle_words: int
    bands: int
    band_size: int
    seed: int

    def sketch(self, text: Column) -> Column:
        """Return a struct of the lowercased text's ``digest``, its BagMinHash ``signature`` and size in ``bytes``."""

        def make_sketcher() -> Callable[[pa.Array], pa.Array]:
            hasher = RollingHasher()
            return lambda texts: self._sketches(texts, hasher)

        return make_text_udf(
            make_sketcher, "digest binary, signature binary, bytes bigint"
        )(text)

    def buckets(self, signature: Column) -> Column:
        """Explode a signature into one row per LSH band, with the ``band`` index and its hash ``code``."""
        width = 2 * self.band_size
        band_hashes = (
            xxhash64(substring(signature, band * width + 1, width))
            for band in range(self.bands)
        )
        return posexplode(array(*band_hashes)).alias("band", "code")

    def verify_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the edges whose ``content`` and ``other_content`` meet the similarity threshold."""
        for batch in batches:
            for row_slice in text_slices(batch["content"], batch["other_content"]):
                pairs = batch[row_slice]
                texts = pa.concat_arrays([pairs["content"], pairs["other_content"]])
                jaccard = WeightedJaccard(exact_shingle_bags(texts, self.shingle_words))
                scores = [
                    jaccard.similarities(row, np.array([row + len(pairs)]))
                    for row in range(len(pairs))
                ]
                yield pairs.select(["node", "other"]).filter(
                    np.concatenate(scores) >= self.threshold
                )

    def screen(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the candidate pairs that have similar signatures and share no earlier band."""
        signatures = (
            flatten_bytes(tile["signature"])[0].view(np.uint16).reshape(len(tile), -1)
        )
        size = signatures.shape[1]
        current_band = tile["band"][0].as_py()
        cutoff = size * self.threshold - SCREEN_DEVIATIONS * math.sqrt(
            size * self.threshold * (1 - self.threshold)
        )
        candidates = np.empty((len(tile), len(tile)), bool)
        for start in range(0, len(tile), _SCREEN_BATCH_SIZE):
            row_slice = slice(start, start + _SCREEN_BATCH_SIZE)
            matches = signatures[row_slice, None] == signatures
            candidates[row_slice] = matches.sum(axis=2, dtype=np.uint16) >= cutoff
            similar_pairs = np.nonzero(candidates[row_slice])
            shared_bands = (
                matches[similar_pairs]
                .reshape(-1, self.bands, self.band_size)
                .all(axis=2)
            )
            candidates[row_slice][similar_pairs] = ~shared_bands[:, :current_band].any(
                axis=1
            )
        return candidates

    def verify(self, tile: pa.RecordBatch, candidates: np.ndarray) -> pa.RecordBatch:
        """Return edges that connect the tile's similar pairs, skipping pairs already in the same component."""
        jaccard = WeightedJaccard(
            exact_shingle_bags(tile["content"], self.shingle_words)
        )
        initial_components = tile["family"].to_numpy()
        components = initial_components.copy()
        for row in np.flatnonzero(candidates.any(axis=1)):
            candidate_rows = np.flatnonzero(
                candidates[row] & (components != components[row])
            )
            if len(candidate_rows):
                similar_rows = candidate_rows[
                    jaccard.similarities(row, candidate_rows) >= self.threshold
                ]
                components[np.isin(components, components[similar_rows])] = components[
                    row
                ]
        return pa.record_batch(
            {"node": initial_components, "other": components}
        ).filter(components != initial_components)

    def _sketches(self, texts: pa.Array, hasher: RollingHasher) -> pa.Array:
        bags = shingle_bags(texts, self.shingle_words, hasher)
        signatures = minhash_signatures(bags, self.bands * self.band_size, self.seed)
        digests = [
            hashlib.sha256(text).digest()[:16]
            for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        ]
        return struct_array(
            digest=pa.array(digests, pa.binary()),
            signature=binary_array(
                signatures, np.arange(len(signatures) + 1) * signatures[0].nbytes
            ),
            bytes=pc.binary_length(texts),
        )


@stores_result
def _find_duplicate_groups(
    rows: DataFrame, banding: LshBanding, block_bytes: int
) -> DataFrame:
    deduplicator = SketchDeduplicator(rows, banding.sketch)
    bucket_keys = ["band", "code"]
    node_buckets = deduplicator.nodes.select("node", banding.buckets(col("signature")))
    shared_buckets = materialize_lookup(
        node_buckets.groupBy(*bucket_keys).count().filter(col("count") > 1)
    )
    members = materialize(node_buckets.join(shared_buckets, bucket_keys))
    texts = deduplicator.contents(members)
    centre_edges = materialize(
        pair_with_centres(members, bucket_keys, texts).mapInArrow(
            banding.verify_pairs, _EDGE_SCHEMA
        )
    )

    weight = least(greatest("bytes", lit(MIN_TEXT_BYTES)), lit(block_bytes))
    node_attrs = deduplicator.nodes.join(centre_edges, "node", "left").select(
        "node",
        "signature",
        coalesce("other", "node").alias("family"),
        weight.alias("weight"),
    )
    blocks = assign_blocks(
        materialize(members.drop("count").join(node_attrs, "node")),
        bucket_keys,
        block_bytes,
    )
    tile_edges = compare_in_tiles(
        blocks,
        bucket_keys,
        banding.screen,
        lambda _: texts,
        banding.verify,
        _EDGE_SCHEMA,
    )
    return deduplicator.groups(centre_edges.unionByName(tile_edges)).select(
        "key", "group_id", "group_size"
    )
