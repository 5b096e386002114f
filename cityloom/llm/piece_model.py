"""SentencePiece tokenization in a single Viterbi pass, driven by an Aho-Corasick automaton.

At each position the automaton's output links list every piece that ends there, and each of them relaxes that
position's best score. This is sufficient for a unigram model. BPE scores are merge ranks, not likelihoods, so a BPE
transition is valid only if applying the merges preserves the boundary between its two pieces. Exactly one path has
only valid transitions, and it is the segmentation the model was trained with. The unconstrained Viterbi path is
also available.

Texts are first split into segments between any two characters that are never adjacent within a piece. Segments are
deduplicated, so each distinct one is encoded once.
"""

import math
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from cityloom.llm.arrays import offsets_from_sizes, run_offsets
from cityloom.llm.batches import binary_array, flatten_bytes, list_array
from cityloom.llm.piece_automaton import ROOT, PieceAutomaton

SPACE_MARK = "▁"
MAX_CACHED_PAIRS = 500_000
# Longer segments are too rare to benefit from vectorization, so they use the scalar version of the same algorithm.
MAX_LANE_LENGTH = 48


class PieceModel:
    """Encoder and decoder for a serialized SentencePiece unigram or BPE model."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        piece_types = model.SentencePiece
        spec = model.trainer_spec
        if (
            spec.model_type not in (spec.UNIGRAM, spec.BPE)
            or spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the starts of words are supported"
            )
        if any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        self._normalizer = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._by_merges = spec.model_type == spec.BPE
        self._unknown_id = spec.unk_id
        self._pieces = [entry.piece for entry in model.pieces]
        self._byte_ids = [
            piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == piece_types.BYTE
        ]
        ids = {
            entry.piece: piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == piece_types.NORMAL
        }

        self._automaton = PieceAutomaton(ids)
        self._scores = np.array([entry.score for entry in model.pieces])
        self._scores_by_piece = {
            piece: model.pieces[piece_id].score for piece, piece_id in ids.items()
        }
        self._neighbours = {
            pair
            for piece in ids
            for pair in pairwise(piece)
            if all(map(ids.__contains__, pair))
        }
        self._apart: dict[int, bool] = {}

        surfaces = {
            piece_id: piece.replace(SPACE_MARK, " ").encode()
            for piece, piece_id in ids.items()
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        surfaces[self._unknown_id] = spec.unk_surface.encode()
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(self._pieces))]
        )

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text as a list of piece ids, using the segmentation the model was trained with."""
        return self._encode(texts, [self._by_merges])[0]

    def encode_both_ways(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Return the result of ``encode`` and each text's highest-scoring segmentation, ignoring BPE merges.

        Ties are broken by the longest last piece, then the longest piece before it, and so on.
        """
        paths = self._encode(texts, dict.fromkeys([self._by_merges, False]))
        return paths[0], paths[-1]

    def path_scores(self, id_lists: pa.Array) -> np.ndarray:
        """Return the sum of the piece scores for each list of ids."""
        return np.bincount(
            id_lists.value_parent_indices(),
            self._scores[id_lists.flatten()],
            len(id_lists),
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of ids, skipping control pieces and treating null or out-of-range ids as unknown."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._pieces)), ids, self._unknown_id)
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        texts = []
        for start, end in pairwise(
            offsets[
                offsets_from_sizes(id_lists.value_lengths().fill_null(0).to_numpy())
            ].tolist()
        ):
            if self._adds_space and start < end:
                start += self._pieces[
                    ids[np.searchsorted(offsets, start, "right") - 1]
                ].startswith(SPACE_MARK)
            texts.append(data[start:end].tobytes().decode(errors="replace"))
        return texts

    def _encode(self, texts: list[str], modes: Iterable[bool]) -> list[pa.Array]:
        normalized = list(map(self._normalizer.normalize, texts))
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
        text_offsets = offsets_from_sizes(list(map(len, normalized)))
        segment_offsets = self._unit_bounds(code_points, text_offsets)
        segments = binary_array(
            code_points, segment_offsets * code_points.itemsize
        ).dictionary_encode()
        first_segments = np.searchsorted(segment_offsets, text_offsets)
        paths = (
            self._encode_units(segments.dictionary, use_merges).take(segments.indices)
            for use_merges in modes
        )
        return [
            list_array(ids.values, ids.offsets.to_numpy()[first_segments])
            for ids in paths
        ]

    def _unit_bounds(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the segment boundaries, which no piece can span. A run of unknown characters is one segment."""
        pair_indices, pairs = pd.factorize(
            (code_points[:-1].astype(np.int64) << 32) | code_points[1:]
        )
        char_pairs = (
            (chr(pair >> 32), chr(pair & 0xFFFFFFFF)) for pair in pairs.tolist()
        )
        same_segment = [
            pair in self._neighbours or self._scores_by_piece.keys().isdisjoint(pair)
            for pair in char_pairs
        ]
        start_mask = np.ones(len(code_points), bool)
        start_mask[1:] = ~np.array(same_segment, bool)[pair_indices]
        start_mask[text_offsets[text_offsets < len(code_points)]] = True
        return run_offsets(start_mask)

    def _encode_units(self, segments: pa.Array, use_merges: bool) -> pa.Array:
        data, byte_offsets = flatten_bytes(segments)
        code_points = data.view(np.uint32)
        offsets = byte_offsets // 4
        starts, sizes = offsets[:-1], np.diff(offsets)
        first_states = self._automaton.step_all(
            np.full(len(starts), ROOT), code_points[starts]
        )
        can_vectorize = (self._automaton.piece_id[first_states] >= 0) & (
            sizes <= MAX_LANE_LENGTH
        )
        batch_idx = np.flatnonzero(can_vectorize)
        scalar_idx = np.flatnonzero(~can_vectorize)
        batch_paths = self._best_paths(
            code_points, starts[batch_idx], sizes[batch_idx], use_merges
        )
        scalar_paths = [
            self._best_path(seg.decode("utf-32-le"), use_merges)
            for seg in segments.take(scalar_idx).to_pylist()
        ]
        return pa.concat_arrays(
            [batch_paths, pa.array(scalar_paths, batch_paths.type)]
        ).take(np.argsort(np.append(batch_idx, scalar_idx)))

    def _best_path(self, segment: str, use_merges: bool) -> list[int]:
        if segment[0] not in self._scores_by_piece:
            return (
                [self._byte_ids[byte] for byte in segment.encode()]
                if self._byte_ids
                else [self._unknown_id]
            )
        automaton, state = self._automaton, ROOT
        best_scores = [0.0] + [-math.inf] * len(segment)
        last_ids = [-1] * (len(segment) + 1)
        for end, character in enumerate(segment, 1):
            state = automaton.step(state, ord(character))
            match = automaton.output[state]
            while match != ROOT:
                piece_id = int(automaton.piece_id[match])
                start = end - automaton.length[match]
                score = best_scores[start] + self._scores[piece_id]
                pair_key = last_ids[start] * len(self._pieces) + piece_id
                if score > best_scores[end] and (
                    not use_merges or self._may_follow(pair_key)
                ):
                    best_scores[end], last_ids[end] = score, piece_id
                match = automaton.output_link[match]

        path, end = [], len(segment)
        while end:
            path.append(last_ids[end])
            end -= len(self._pieces[last_ids[end]])
        return path[::-1]

    def _best_paths(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        use_merges: bool,
    ) -> pa.Array:
        """Run a vectorized ``_best_path``, advancing all segments by one character per iteration."""
        automaton = self._automaton
        offsets = offsets_from_sizes(sizes + 1)
        best_scores = np.full(offsets[-1], -math.inf)
        last_matches = np.full(offsets[-1], ROOT)
        best_scores[offsets[:-1]] = 0
        active_idx = np.arange(len(sizes))
        states = np.full(len(sizes), ROOT)
        for position in range(sizes.max(initial=0)):
            is_active = sizes[active_idx] > position
            active_idx = active_idx[is_active]
            states = automaton.step_all(
                states[is_active], code_points[starts[active_idx] + position]
            )
            ends = offsets[active_idx] + position + 1
            matches = automaton.output[states]
            while len(ends):
                piece_ids = automaton.piece_id[matches]
                begins = ends - automaton.length[matches]
                scores = best_scores[begins] + self._scores[piece_ids]
                improved = scores > best_scores[ends]
                if use_merges:
                    codes, pair_keys = pd.factorize(
                        automaton.piece_id[last_matches[begins]] * len(self._pieces)
                        + piece_ids
                    )
                    improved &= np.fromiter(
                        map(self._may_follow, pair_keys.tolist()), bool
                    )[codes]
                best_scores[ends[improved]], last_matches[ends[improved]] = (
                    scores[improved],
                    matches[improved],
                )
                matches = automaton.output_link[matches]
                # With BPE merges only one piece can end a valid path here, so stop once it is found.
                searching = (matches != ROOT) & ~(improved & use_merges)
                ends = ends[searching]
                matches = matches[searching]

        on_path = np.zeros(len(last_matches), bool)
        ends = offsets[1:] - 1
        while len(ends := ends[last_matches[ends] != ROOT]):
            on_path[ends] = True
            ends = ends - automaton.length[last_matches[ends]]
        return list_array(
            automaton.piece_id[last_matches[on_path]].astype(np.int32),
            offsets_from_sizes(on_path)[offsets],
        )

    def _may_follow(self, pair_key: int) -> bool:
        """Return whether BPE merges preserve a pair of pieces. The key is negative if the second starts the segment."""
        if pair_key < 0:
            return True
        if (is_valid := self._apart.get(pair_key)) is None:
            if len(self._apart) >= MAX_CACHED_PAIRS:
                self._apart.clear()
            left, right = (
                self._pieces[piece_id]
                for piece_id in divmod(pair_key, len(self._pieces))
            )
            is_valid = self._apart[pair_key] = self._merged(left + right) == [
                left,
                right,
            ]
        return is_valid

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to the text, highest score first, choosing the leftmost pair on ties."""
        parts = list(text)
        get_score = self._scores_by_piece.get
        merge_scores = [
            get_score(first + second, -math.inf) for first, second in pairwise(parts)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            index = merge_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], -math.inf
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    parts[index] + parts[index + 1], -math.inf
                )
        return parts
