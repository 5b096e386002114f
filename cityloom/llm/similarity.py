"""Shared helpers for near-duplicate detection: exact deduplication into nodes and tiled comparison within buckets.

Candidate pairs exist only inside a task, as cells of a bounded matrix, and are never materialized as rows. To keep
the cost linear for large clusters of near-duplicates, each node is first compared with one centre node. Nodes that
match form that centre's family, and comparisons within a family are skipped.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cityloom.llm.batches import map_groups
from cityloom.llm.components import connected_components
from cityloom.llm.sparse_joins import left_join_sparse
from cityloom.operators.relational import with_join_hint, materialize_lookup
from cityloom.runtime import materialize, spread

Screen = Callable[[pa.RecordBatch], np.ndarray]


class CoarseScreen(NamedTuple):
    """A prefilter that needs only a short sketch. Members that pass it are joined to their ``full_sketches``."""

    screen: Screen
    full_sketches: DataFrame


class SketchDeduplicator:
    """Computes a sketch for each (``key``, ``content``) row and deduplicates by the sketch's ``digest``.

    ``nodes`` has one row per digest: a ``node`` id, the sketch fields, the row count (``copies``) and the minimum id
    (``first_id``). Rows with a null digest are excluded.
    """

    def __init__(self, rows: DataFrame, sketch: Callable[[Column], Column]):
        self._rows = rows
        sketched = (
            spread(rows)
            .select("key", sketch(col("content")).alias("sketch"))
            .select("key", "sketch.*")
        )
        self._sketches = materialize(sketched).filter(col("digest").isNotNull())
        deduplicated = self._sketches.groupBy("digest").agg(
            *(
                any_value(name).alias(name)
                for name in sketched.columns
                if name != "digest"
            ),
            count("*").alias("copies"),
            F.min("key.id").alias("first_id"),
        )
        self.nodes = materialize(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )

    def contents(self, requested: DataFrame) -> DataFrame:
        """Return a materialized table of ``node``, ``copies`` and ``content`` for the nodes in ``requested``."""
        keys = self.nodes.select("node", "key", "copies").join(
            requested.select("node").distinct(), "node"
        )
        matched = left_join_sparse(
            self._rows, "key", materialize(keys), "found"
        ).filter(col("found").isNotNull())
        return materialize(
            matched.select("content", "found.node", "found.copies").dropDuplicates(
                ["node"]
            )
        )

    def groups(self, edges: DataFrame) -> DataFrame:
        """Return ``key``, ``node``, ``copies``, ``group_id`` and ``group_size`` for each key that has duplicates."""
        nodes = self.nodes.select("node", "digest", "copies", "first_id")
        labelled = nodes.join(connected_components(edges), "node", "left")
        labelled = materialize(labelled.withColumn("root", coalesce("root", "node")))
        groups = labelled.groupBy("root").agg(
            F.min("first_id").alias("group_id"), F.sum("copies").alias("group_size")
        )
        grouped = labelled.join(
            materialize_lookup(groups.filter(col("group_size") > 1)), "root"
        ).drop("root", "first_id")
        return (
            self._sketches.select("key", "digest")
            .join(materialize_lookup(grouped), "digest")
            .drop("digest")
            .distinct()
        )


def pair_with_centres(
    members: DataFrame, bucket_keys: Sequence[str], contents: DataFrame
) -> DataFrame:
    """Pair each ``node`` with the most central node in its buckets (``other``), excluding self-pairs.

    ``members`` must include the bucket size as ``count``; a node's centrality is the sum of its bucket sizes. Each
    pair includes ``content`` and ``other_content``.
    """
    centrality = F.sum("count").over(Window.partitionBy("node"))
    scored = members.withColumn(
        "centre", struct(centrality.alias("centrality"), "node")
    )
    candidates = members.join(
        materialize_lookup(
            scored.groupBy(*bucket_keys).agg(F.max("centre").alias("centre"))
        ),
        bucket_keys,
    )
    pairs = (
        candidates.groupBy("node")
        .agg(F.max("centre")["node"].alias("other"))
        .filter(col("node") != col("other"))
    )
    contents = contents.select("node", "content")
    return pairs.join(contents, "node").join(
        with_join_hint(contents).toDF("other", "other_content"), "other"
    )


def assign_blocks(
    members: DataFrame, bucket_keys: Sequence[str], capacity: int
) -> DataFrame:
    """Assign bucket members to blocks for ``compare_in_tiles``, dropping buckets with only one ``family``.

    Each block has a total ``weight`` of about ``capacity``. If a bucket needs multiple blocks, its largest family by
    weight is assigned to the trailing blocks, which are not compared with each other.
    """
    families = members.groupBy(*bucket_keys, "family").agg(
        F.sum("weight").alias("weight")
    )
    buckets = families.groupBy(*bucket_keys).agg(
        F.sum("weight").alias("total"),
        F.max(struct("weight", "family")).alias("heaviest"),
    )
    largest = when(col("total") > capacity, col("heaviest"))
    buckets = buckets.filter(col("total") > col("heaviest.weight")).select(
        *bucket_keys,
        largest["family"].alias("settled_family"),
        ceil(zeroifnull(largest["weight"]) / capacity).alias("settled_blocks"),
        ceil((col("total") - zeroifnull(largest["weight"])) / capacity).alias(
            "open_blocks"
        ),
    )
    node_hash = xxhash64("node")
    open_blocks = col("open_blocks")
    tail_block = when(
        col("family") == col("settled_family"),
        open_blocks + pmod(node_hash, col("settled_blocks")),
    )
    layout = {
        "block": tail_block.otherwise(pmod(node_hash, open_blocks)),
        "blocks": open_blocks + col("settled_blocks"),
    }
    assigned = members.join(materialize_lookup(buckets), bucket_keys).withColumns(
        layout
    )
    return assigned.drop("weight", "settled_family", "settled_blocks")


def compare_in_tiles(
    members: DataFrame,
    bucket_keys: Sequence[str],
    screen: Screen,
    load_contents: Callable[[DataFrame], DataFrame],
    verify: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    coarse: CoarseScreen | None = None,
) -> DataFrame:
    """Compare the members of each bucket pairwise, keeping task size bounded regardless of bucket size.

    Each member (``node``, ``family``) belongs to one ``block`` of its bucket's ``blocks``. A tile is a pair of blocks,
    at least one of which is among the first ``open_blocks``. The first pass shuffles only sketches: ``screen`` returns
    a tile's candidate pair matrix. Only members of cross-family candidate pairs are joined to their content from
    ``load_contents``, and ``verify`` then checks those pairs. The optional ``coarse`` prefilter runs before both steps.
    """
    block = col("block")
    other_block = col("opposite")
    tile_count = when(block < col("open_blocks"), col("blocks")).otherwise(
        col("open_blocks")
    )
    tiled = (
        members.withColumn("opposite", explode(sequence(lit(0), tile_count - 1)))
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        .drop("opposite", "blocks", "open_blocks")
    )

    def build_pair_mask(tile: pa.RecordBatch, screen_fn: Screen) -> np.ndarray:
        families = tile["family"].to_numpy()
        pair_mask = np.triu(screen_fn(tile) & (families[:, None] != families), 1)
        if tile["low"][0] != tile["high"][0]:
            blocks = tile["block"].to_numpy()
            pair_mask &= blocks[:, None] != blocks
        return pair_mask

    def filter_candidates(rows: DataFrame, screen_fn: Screen) -> DataFrame:
        def filter_batch(
            batch: pa.RecordBatch, offsets: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            is_candidate = np.zeros(len(batch), bool)
            for start, end in pairwise(offsets):
                if end - start > 1:
                    pair_mask = build_pair_mask(batch[start:end], screen_fn)
                    is_candidate[start:end] = pair_mask.any(axis=0) | pair_mask.any(
                        axis=1
                    )
            yield batch.filter(is_candidate)

        return map_groups(rows, tile_keys, filter_batch, rows.schema)

    def verify_tiles(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        tiles = (batch[start:end] for start, end in pairwise(offsets))
        yield pa.concat_batches(
            [verify(tile, build_pair_mask(tile, screen)) for tile in tiles]
        )

    tile_keys = [*bucket_keys, "low", "high"]
    if coarse:
        tiled = filter_candidates(tiled, coarse.screen).join(
            with_join_hint(coarse.full_sketches), "node"
        )
    candidates = materialize(filter_candidates(tiled, screen))
    return map_groups(
        candidates.join(load_contents(candidates), "node"),
        tile_keys,
        verify_tiles,
        schema,
    )
