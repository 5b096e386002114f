"""Vectorised 64-bit hashing of sliding windows and words over batches of texts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cityloom.llm.arrays import offsets_from_sizes, find_true_runs
from cityloom.llm.batches import binary_array, flatten_bytes

WHITESPACE = b" \t\n\v\f\r"

# 2^64 divided by the golden ratio. It is odd, so it has an inverse modulo 2^64.
STRIDE = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values with pseudorandom output."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHasher:
    """Computes position-independent polynomial hashes of byte strings as differences of prefix sums."""

    def __init__(self):
        self._byte_codes = splitmix64_mix(np.arange(1, 257, dtype=np.uint64) * STRIDE)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def windows(self, data: np.ndarray, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` bytes, indexed by start offset."""
        prefix_sums = self._prefix_sums(data)
        window_sums = prefix_sums[width:] - prefix_sums[:-width]
        return window_sums * self._inverse_powers[: len(window_sums)]

    def words(
        self, texts: pa.Array, separators: bytes = WHITESPACE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all lowercased words and the word count of each text."""
        data, _, starts, ends, word_counts = _split_words(texts, separators)
        prefix_sums = self._prefix_sums(data)
        return (
            splitmix64_mix(
                (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
            ),
            word_counts,
        )

    def _prefix_sums(self, data: np.ndarray) -> np.ndarray:
        if len(self._powers) < len(data):
            self._powers = np.cumprod(np.full(len(data), STRIDE))
            self._inverse_powers = np.cumprod(
                np.full(len(data), pow(int(STRIDE), -1, 2**64), np.uint64)
            )
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._byte_codes.take(data) * self._powers[: len(data)], out=sums[1:])
        return sums


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``RollingHasher.words``, but return 1-based dictionary ids, which are collision-free within ``texts``."""
    words, word_counts = _word_dictionary(texts, WHITESPACE)
    return words.indices.to_numpy() + 1, word_counts


def siphash_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``RollingHasher.words``, but use SipHash, for callers that do not verify hash matches.

    Polynomial hashes are unsafe for that use: whole classes of patterned words collide for any multiplier.
    """
    words, word_counts = _word_dictionary(texts, separators)
    digests = pd.util.hash_array(
        words.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    return digests[words.indices.to_numpy()], word_counts


def _word_dictionary(
    texts: pa.Array, separators: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, word_mask, starts, ends, word_counts = _split_words(texts, separators)
    return (
        binary_array(
            data[word_mask], offsets_from_sizes(ends - starts)
        ).dictionary_encode(),
        word_counts,
    )


def _split_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, ...]:
    """Return the lowercased bytes, a mask of word bytes, word start and end offsets, and each text's word count."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators + b" ")] = False
    starts, ends = find_true_runs(word_mask := is_word_byte.take(data))
    return data, word_mask, starts, ends, np.diff(np.searchsorted(starts, offsets))
