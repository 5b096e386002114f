"""Encode a corpus as blocks of word ids, using a sharded vocabulary that need not fit on one machine.

Each block assigns local ids to its words, then sends the words and their target counts to the shards. Each shard sums
the counts, assigns a global id to every word that meets the minimum count, and returns the ids to each block.
A word is shuffled only once per block, regardless of its frequency.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, zeroifnull

from cityloom.llm.arrays import run_offsets, run_start_mask
from cityloom.llm.batches import list_array, text_slices
from cityloom.llm.hashing import WHITESPACE, siphash_words
from cityloom.llm.relays import relay_requests, fan_outs
from cityloom.llm.varints import pack, pack_rising, unpack, unpack_rising
from cityloom.runtime import materialize_with_metrics, stores_result

SEPARATORS = WHITESPACE + string.punctuation.encode()

# Ids for end of text, out-of-vocabulary words, and the first vocabulary word.
BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3

_BLOCK_SCHEMA = "id array<bigint>, in_target array<boolean>, target_tokens bigint, all_tokens bigint, tokens binary"


@stores_result
def word_id_blocks(rows: DataFrame, min_count: int, block_tokens: int) -> DataFrame:
    """Encode the rows (``id``, ``in_target``, ``text``) as one row per ``block`` of about ``block_tokens`` tokens.

    Each block holds its documents' ``id`` and ``in_target``, their packed ``tokens`` with ``BOUNDARY`` after each text,
    the counts ``target_tokens`` and ``all_tokens``, and its maximum token id ``top_id``. Every word that occurs at least
    ``min_count`` times in the target gets a unique id and is counted in the ``new_words`` of exactly one block.
    """
    schema = f"{_BLOCK_SCHEMA}, word_gaps binary, uses binary, target_uses binary, distinct_words bigint"
    local_blocks = rows.mapInArrow(
        lambda batches: _assign_local_ids(batches, block_tokens), schema
    )
    local_blocks, metrics = materialize_with_metrics(
        local_blocks.withColumn("block", monotonically_increasing_id()),
        words=zeroifnull(F.sum("distinct_words")),
    )
    levels = fan_outs(math.ceil(metrics["words"] / block_tokens))
    vocabulary = _Vocabulary(levels[0], math.prod(levels), min_count)

    dictionaries = local_blocks.where(col("distinct_words") > 0).select(
        "block", "word_gaps", "target_uses"
    )
    requests = dictionaries.mapInArrow(
        vocabulary.ask, "block bigint, shard bigint, keys binary, target_uses binary"
    )
    schema = "block bigint, shard bigint, ids binary, new_words bigint"
    responses = relay_requests(requests, levels[1:], vocabulary.answer, schema)
    blocks = local_blocks.drop("word_gaps", "target_uses", "distinct_words").groupBy(
        "block"
    )
    schema = f"{_BLOCK_SCHEMA}, block bigint, new_words bigint, top_id bigint"
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        _remap_token_ids, schema
    )


def _iter_word_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, word hashes, document lengths) for whole-document blocks of about ``block_tokens`` tokens."""
    buffer, num_tokens = [], 0

    def build_block() -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        documents, hashes, lengths = zip(*buffer)
        return (
            pa.concat_batches(documents),
            (np.concatenate(hashes) >> 1).view(np.int64),
            np.concatenate(lengths),
        )

    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            hashes, lengths = siphash_words(batch["text"][row_slice], SEPARATORS)
            buffer.append((batch[row_slice].drop_columns("text"), hashes, lengths))
            num_tokens += len(hashes) + len(lengths)
            if num_tokens >= block_tokens:
                yield build_block()
                buffer, num_tokens = [], 0
    if buffer:
        yield build_block()


def _assign_local_ids(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with local token ids: 0 for end of text, otherwise the word's frequency rank within the block."""
    for documents, hashes, lengths in _iter_word_blocks(batches, block_tokens):
        codes, words = pd.factorize(hashes, sort=True)
        counts = np.bincount(codes)
        in_target = documents["in_target"].to_numpy(zero_copy_only=False)
        ranks = np.empty(len(words), np.int64)
        ranks[_argsort_by_frequency(counts)] = np.arange(1, len(words) + 1)
        yield pa.record_batch(
            {
                **{
                    name: list_array(documents[name], np.array([0, len(lengths)]))
                    for name in ("id", "in_target")
                },
                "target_tokens": [int((lengths + 1)[in_target].sum())],
                "all_tokens": [len(codes) + len(lengths)],
                "tokens": _pack_values(np.insert(ranks[codes], np.cumsum(lengths), 0)),
                "word_gaps": _pack_values(np.diff(words, prepend=0)),
                "uses": _pack_values(counts),
                "target_uses": _pack_values(
                    np.bincount(
                        codes[np.repeat(in_target, lengths)], minlength=len(words)
                    )
                ),
                "distinct_words": [len(words)],
            }
        )


@dataclass(frozen=True)
class _Vocabulary:
    """A vocabulary range-partitioned by hash, so a block's responses match its word order when sorted by shard."""

    shards: int
    final_shards: int
    min_count: int

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one request row per block and shard, with the word hashes and their counts in target documents."""
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            hashes = np.cumsum(unpack(block["word_gaps"])[0])
            shard_ids = ((hashes >> 32) * self.shards) >> 31
            offsets = run_offsets(run_start_mask(shard_ids))
            yield pa.record_batch(
                {
                    "block": np.repeat(block["block"].to_numpy(), len(offsets) - 1),
                    "shard": shard_ids[offsets[:-1]],
                    "keys": pack_rising(hashes, offsets),
                    "target_uses": pack(unpack(block["target_uses"])[0], offsets),
                }
            )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Assign word ids for one shard's requests. Ids interleave across shards so common words get short varints."""
        hashes, offsets = unpack_rising(requests["keys"].combine_chunks())
        codes = pd.factorize(hashes, sort=True)[0]
        counts = np.bincount(codes, _unpacked(requests["target_uses"]))
        frequent = np.flatnonzero(counts >= self.min_count)
        ids = np.full(len(counts), UNKNOWN)
        first_id = FIRST_WORD + requests["shard"][0].as_py()
        ids[frequent[_argsort_by_frequency(counts[frequent])]] = (
            first_id + self.final_shards * np.arange(len(frequent))
        )

        block_ids = requests["block"].to_numpy()
        responses = requests.select(["block", "shard"]).append_column(
            "ids", pack(ids[codes], offsets)
        )
        return responses.append_column(
            "new_words",
            pa.array(np.where(block_ids == block_ids.min(), len(frequent), 0)),
        )


def _remap_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    ids = _unpacked(answers.sort_by("shard")["ids"])
    local_to_global = np.append(
        BOUNDARY, ids[_argsort_by_frequency(_unpacked(block["uses"]))]
    )
    return (
        block.drop_columns(["tokens", "uses"])
        .append_column(
            "tokens", _pack_values(local_to_global[_unpacked(block["tokens"])])
        )
        .append_column("new_words", pa.array([answers["new_words"].to_numpy().sum()]))
        .append_column("top_id", pa.array([local_to_global.max()]))
    )


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")


def _pack_values(values: np.ndarray) -> pa.Array:
    return pack(values, np.array([0, len(values)]))


def _unpacked(packed: pa.ChunkedArray) -> np.ndarray:
    return unpack(packed.combine_chunks())[0]
