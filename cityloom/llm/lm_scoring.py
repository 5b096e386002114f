"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models with the same order, smoothing and vocabulary are estimated, one from the target documents and one
from the whole corpus. Both stay distributed. The corpus is stored as blocks of word ids. Each block sends its
distinct n-grams and their counts to shards, each shard aggregates them and returns the corpus totals, and each block
then scores its own documents. An n-gram is sent once per block regardless of its frequency. For large corpora,
requests and responses are routed through ``relays``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from cityloom.functions.columns import column
from cityloom.llm.arrays import run_offsets, run_start_mask
from cityloom.llm.relays import relay_requests, partition_keys, fan_outs
from cityloom.llm.rows import text_of
from cityloom.llm.varints import pack, pack_rising, unpack, unpack_rising
from cityloom.llm.word_ids import BOUNDARY, word_id_blocks

# An n-gram key encodes its word ids as digits. Keys that overflow 63 bits wrap around and act as hashes.
_KEY_MASK = 2**63 - 1


def cross_entropy_differences(
    docs: DataFrame,
    is_target: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    order: int = 2,
    min_count: int = 2,
    smoothing: float = 500.0,
    block_tokens: int = 2**20,
) -> DataFrame:
    """Score each document by its similarity to the ``is_target`` rows relative to the whole corpus.

    Returns the id, ``in_target``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits per token, and
    ``score`` (``target_loss - background_loss``). Lower scores are closer to the target. Both models use
    leave-one-out counts that exclude the document being scored, so target membership does not bias its score.

    Text is lowercased and split on whitespace and ASCII punctuation, and an end-of-text token is appended; null or
    empty text has only that token. The vocabulary has no size limit and contains every word that occurs at least
    ``min_count`` times in the target. All other words map to a single unknown token. Each order backs off to the next
    lower order with a weight of ``smoothing`` tokens, and background counts are scaled to the target's size.

    Rows are scored and counted individually, even if they share an id. A null ``is_target`` is treated as false. With
    no target rows, the target model is uniform. Texts are never truncated. Empty input produces empty output. Other
    input columns are not read, so their names cannot conflict.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("The order and the smoothing must be positive")
    input_df = docs.select(
        column(id_column).cast("bigint").alias("id"),
        coalesce(is_target, lit(False)).alias("in_target"),
        text_of(text_column).alias("text"),
    )
    blocks = word_id_blocks(input_df, min_count, block_tokens)
    sum_exprs = (
        zeroifnull(F.sum(name)) for name in ("new_words", "target_tokens", "all_tokens")
    )
    max_id, vocab_size, target_tokens, all_tokens = blocks.agg(
        zeroifnull(F.max("top_id")), *sum_exprs
    ).first()
    num_shards, *relay_fan_outs = fan_outs(
        math.ceil(all_tokens * max(1, order - 1) / block_tokens)
    )
    # Use an odd base so that no bits are lost when a key wraps around.
    scorer = _NgramScorer(
        order,
        (max_id + 1) | 1,
        vocab_size,
        smoothing,
        num_shards,
        target_tokens,
        all_tokens,
    )

    count_ddl = "target binary, background binary"
    requests = blocks.mapInArrow(
        scorer.ask, f"block bigint, shard bigint, keys binary, {count_ddl}"
    )
    responses = relay_requests(
        requests,
        relay_fan_outs,
        _compute_shard_totals,
        f"block bigint, shard bigint, {count_ddl}",
    )
    schema = "id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    losses_df = cogrouped.applyInArrow(
        lambda block, totals: scorer.score(block, totals), schema
    )
    scored_df = losses_df.withColumn(
        "score", col("target_loss") - col("background_loss")
    )
    return scored_df.withColumnRenamed("id", id_column)


def _compute_shard_totals(questions: pa.Table) -> pa.Table:
    """Return one response per request to a shard, replacing per-block n-gram counts with corpus totals."""
    keys, offsets = unpack_rising(questions["keys"].combine_chunks())
    key_indices = pd.factorize(keys)[0]
    responses = questions.select(["block", "shard"])
    for model in ("target", "background"):
        totals = np.bincount(
            key_indices, unpack(questions[model].combine_chunks())[0]
        ).astype(np.int64)
        responses = responses.append_column(model, pack(totals[key_indices], offsets))
    return responses


class _TokenBlock:
    """A decoded block holding each token's word id, document index and target flag."""

    def __init__(self, encoded: pa.RecordBatch):
        self.tokens = unpack(encoded["tokens"])[0]
        self.bounds = np.append(0, np.flatnonzero(self.tokens == BOUNDARY) + 1)
        self.owners = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        self.in_target = (
            encoded["in_target"].flatten().to_numpy(zero_copy_only=False)[self.owners]
        )

    def before(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int, base: int) -> Iterator[np.ndarray]:
        """Yield the n-gram keys ending at each token for orders 1 to ``order``, left-padded with ``BOUNDARY``."""
        keys, padding = np.zeros_like(self.tokens), 0
        for _ in range(order):
            keys = (self.before(keys, padding) * base + self.tokens) & _KEY_MASK
            padding = (padding * base + BOUNDARY) & _KEY_MASK
            yield keys


@dataclass(frozen=True)
class _NgramScorer:
    """Requests the corpus totals of a block's n-grams and uses them to score its documents under both models."""

    order: int
    base: int
    words: int
    smoothing: float
    shards: int
    target_tokens: int
    all_tokens: int

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct n-grams and their local counts as one request row per shard."""
        for encoded in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            block = _TokenBlock(encoded)
            keys_by_order = np.stack(list(block.ngrams(self.order, self.base)))
            keys, background = np.unique(keys_by_order, return_counts=True)
            target_keys, target_counts = np.unique(
                keys_by_order[:, block.in_target], return_counts=True
            )
            target = np.zeros_like(background)
            target[np.searchsorted(keys, target_keys)] = target_counts

            shard_ids, shard_order = partition_keys(keys, self.shards)
            offsets = run_offsets(run_start_mask(shard_ids))
            yield pa.record_batch(
                {
                    "block": np.repeat(encoded["block"].to_numpy(), len(offsets) - 1),
                    "shard": shard_ids[offsets[:-1]].astype(np.int64),
                    "keys": pack_rising(keys[shard_order], offsets),
                    "target": pack(target[shard_order], offsets),
                    "background": pack(background[shard_order], offsets),
                }
            )

    def score(self, encoded: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute the mean per-token loss of each document in a block under both models."""
        encoded = encoded.combine_chunks().to_batches()[0]
        responses = responses.sort_by("shard")
        block = _TokenBlock(encoded)
        keys, key_indices = np.unique(
            np.concatenate(list(block.ngrams(self.order, self.base))),
            return_inverse=True,
        )
        key_indices, shard_order = (
            key_indices.reshape(self.order, -1),
            partition_keys(keys, self.shards)[1],
        )
        doc_ngram_codes = (
            pd.factorize(block.owners * len(keys) + indices)[0]
            for indices in key_indices
        )
        per_doc_counts = [np.bincount(codes)[codes] for codes in doc_ngram_codes]

        lengths = np.diff(block.bounds)
        result = {
            "id": encoded["id"].flatten(),
            "in_target": encoded["in_target"].flatten(),
            "n_tokens": lengths,
        }
        for model, size, mask in ("target", self.target_tokens, block.in_target), (
            "background",
            self.all_tokens,
            1,
        ):
            totals = np.empty(len(shard_order), np.int64)
            totals[shard_order] = unpack(responses[model].combine_chunks())[0]
            leave_one_out = (
                totals[indices] - counts * mask
                for indices, counts in zip(key_indices, per_doc_counts)
            )
            likelihoods = self._likelihoods(
                block, leave_one_out, size - lengths[block.owners] * mask, size
            )
            result[f"{model}_loss"] = (
                -np.add.reduceat(np.log2(likelihoods), block.bounds[:-1]) / lengths
            )
        return pa.table(result)

    def _likelihoods(
        self,
        block: _TokenBlock,
        counts: Iterator[np.ndarray],
        context_counts: np.ndarray,
        size: int,
    ) -> np.ndarray:
        """Compute token likelihoods by interpolating from the uniform model up to the highest order.

        Each order's context count is the count of the next lower-order n-gram ending at the previous token.
        """
        prior_weight = self.smoothing * max(size, 1) / max(self.target_tokens, 1)
        # Add 2 to the vocabulary size for the unknown and end-of-text tokens.
        likelihoods, num_docs = 1 / (self.words + 2), None
        for ngram_counts in counts:
            likelihoods = (ngram_counts + prior_weight * likelihoods) / (
                context_counts + prior_weight
            )
            num_docs = (
                ngram_counts[block.bounds[1:] - 1] if num_docs is None else num_docs
            )
            context_counts = block.before(ngram_counts, num_docs)
        return likelihoods
