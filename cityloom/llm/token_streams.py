"""Encode the same texts with multiple tokenizers, producing token ids and byte offsets.

If all tokenizers split at the space before a word, texts are pre-split there and each distinct word is encoded only
once. If any tokenizer may depend on context across that space, whole texts are encoded instead.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from sentencepiece import sentencepiece_model_pb2

from cityloom.llm.arrays import offsets_from_sizes, run_offsets
from cityloom.llm.batches import binary_array, flatten_bytes
from cityloom.llm.piece_model import SPACE_MARK

MAX_REMEMBERED_BYTES = 6 * 2**20
_WORDS_PER_CALL = 2048

# Bytes that byte-level vocabularies map to themselves. The rest map, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 leading bytes of control characters and all Unicode whitespace.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. Text ``i`` has the tokens from ``bounds[i]`` to ``bounds[i + 1]``.

    Token ``j`` spans bytes ``edges[j]`` to ``edges[j + 1]`` in the concatenation of all texts that have tokens.
    """

    ids: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray


class ByteLevelTokenizer:
    """A byte-level tokenizer in the JSON format of the ``tokenizers`` library."""

    def __init__(self, serialized: bytes):
        config = json.loads(serialized)
        self._tokenizer = tokenizers.Tokenizer.from_buffer(serialized)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        self.restarts_at_words = splits_words and not config["normalizer"]

        remapped_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        to_latin_1 = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self.surfaces = pa.array(
            [
                token.translate(to_latin_1).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode space-prefixed texts as token ids."""
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class PieceTokenizer:
    """A tokenizer backed by a SentencePiece model."""

    def __init__(self, serialized: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        normalizer = model.normalizer_spec
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self._added_spaces = int(normalizer.add_dummy_prefix)
        spans_words = any(
            SPACE_MARK in entry.piece.lstrip(SPACE_MARK) for entry in model.pieces
        )
        normalizes_text = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        self.restarts_at_words = not spans_words and not normalizes_text

        def piece_to_bytes(entry) -> bytes:
            is_byte = entry.type == model.SentencePiece.BYTE
            return (
                bytes.fromhex(entry.piece[3:5])
                if is_byte
                else entry.piece.replace(SPACE_MARK, " ").encode()
            )

        self.surfaces = pa.array(list(map(piece_to_bytes, model.pieces)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode space-prefixed texts as token ids, stripping the space if the model adds its own dummy prefix."""
        return self._processor.encode(
            [text[self._added_spaces :] for text in texts], num_threads=1
        )


Tokenizer = ByteLevelTokenizer | PieceTokenizer


def load_tokenizer(serialized: bytes) -> Tokenizer:
    """Load a tokenizer from the contents of a JSON or SentencePiece file."""
    return (
        ByteLevelTokenizer(serialized)
        if serialized.startswith(b"{")
        else PieceTokenizer(serialized)
    )


class JointEncoder:
    """Prefixes each text with a space and encodes it with every tokenizer, using a size-limited word cache."""

    def __init__(self, encoders: Sequence[Tokenizer]):
        self._members = encoders
        self._forget()

    def encode(self, texts: pa.Array) -> list[Tokens]:
        """Return each tokenizer's tokens. Texts that are empty or fail to round-trip in any tokenizer get none."""
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        )
        word_offsets = self._word_bounds(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        slots = self._slots_of(words.dictionary)[words.indices.to_numpy()]

        first_words = np.searchsorted(word_offsets, text_offsets)
        is_valid = np.logical_and.reduceat(self._exact[slots], first_words[:-1]) & (
            np.diff(text_offsets) > 1
        )
        slots = slots[np.repeat(is_valid, np.diff(first_words))]
        first_words = offsets_from_sizes(np.diff(first_words) * is_valid)
        streams = []
        for tokenizer, cached_ids in zip(self._members, self._ids):
            ids_by_word = cached_ids.take(slots)
            ids = ids_by_word.values.to_numpy()
            lengths = pc.binary_length(tokenizer.surfaces).to_numpy()
            streams.append(
                Tokens(
                    ids,
                    offsets_from_sizes(lengths.take(ids)),
                    ids_by_word.offsets.to_numpy()[first_words],
                )
            )
        return streams

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data), bool)
        is_space = data == ord(" ")
        if all(tokenizer.restarts_at_words for tokenizer in self._members):
            is_word_start[1:-1] = (
                ~is_space[:-2] & is_space[1:-1] & ~_MAY_START_SPACE.take(data[2:])
            )
        is_word_start[text_offsets[:-1]] = True
        return run_offsets(is_word_start)

    def _slots_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache slot of each word, encoding any words that are not cached yet."""
        if self._remembered_bytes > MAX_REMEMBERED_BYTES:
            self._forget()
        words = distinct_words.to_numpy(zero_copy_only=False)
        slots = np.array(
            [self._slots.setdefault(word, len(self._slots)) for word in words]
        )
        uncached = distinct_words.filter(slots >= len(self._exact))
        texts = uncached.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        is_lossless = np.ones(len(uncached), bool)
        batches = [
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        ]
        for i, tokenizer in enumerate(self._members):
            cached_ids = self._ids[i]
            self._ids[i] = pa.concat_arrays(
                [
                    cached_ids,
                    *(
                        pa.array(tokenizer.encode(batch), cached_ids.type)
                        for batch in batches
                    ),
                ]
            )
            ids = self._ids[i][len(cached_ids) :]
            decoded, byte_offsets = flatten_bytes(
                tokenizer.surfaces.take(ids.flatten())
            )
            decoded = binary_array(
                decoded,
                byte_offsets[offsets_from_sizes(ids.value_lengths().to_numpy())],
            )
            is_lossless &= pc.equal(decoded, uncached).to_numpy(zero_copy_only=False)
        self._exact, self._remembered_bytes = (
            np.append(self._exact, is_lossless),
            self._remembered_bytes + uncached.nbytes,
        )
        return slots

    def _forget(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids = [pa.array([], pa.list_(pa.int32())) for _ in self._members]
        self._exact, self._remembered_bytes = np.empty(0, bool), 0
