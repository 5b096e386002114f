"""An array-backed Aho-Corasick automaton for vectorized matching of vocabulary pieces across many texts."""

from collections.abc import Mapping

import numpy as np
import pandas as pd

ROOT = 0

_CODE_POINTS = 0x110000


class PieceAutomaton:
    """An automaton whose current state is the longest piece prefix that is a suffix of the input read so far.

    ``output[state]`` is the state of the longest piece ending at that position. ``output_link`` points from each piece
    to the next shorter match, terminating at ``ROOT``. For states that are complete pieces, ``piece_id`` and
    ``length`` hold the piece's id and length.
    """

    def __init__(self, ids_by_piece: Mapping[str, int]):
        prefixes = {
            piece[:end] for piece in ids_by_piece for end in range(len(piece) + 1)
        }
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self._edges = {
            states[text[:-1]] * _CODE_POINTS + ord(text[-1]): dest
            for text, dest in states.items()
            if text
        }
        self._edge_index = pd.Index(list(self._edges))
        self._failure, self.output = np.zeros((2, len(states)), np.int64)
        for prefix, state in states.items():
            suffixes = (prefix[start:] for start in range(1, len(prefix)))
            self._failure[state] = next(
                (states[suffix] for suffix in suffixes if suffix in states), ROOT
            )
            self.output[state] = (
                state if prefix in ids_by_piece else self.output[self._failure[state]]
            )
        self.output_link = self.output[self._failure]
        self.piece_id = np.array([ids_by_piece.get(prefix, -1) for prefix in states])
        self.length = np.array(list(map(len, states)))

    def step(self, state: int, code_point: int) -> int:
        """Return the next state after reading ``code_point``, which must be the first character of some piece."""
        while (edge := state * _CODE_POINTS + code_point) not in self._edges:
            state = int(self._failure[state])
        return self._edges[edge]

    def step_all(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Apply ``step`` to whole arrays. Relies on each state id being the index of its incoming edge plus 1."""
        next_states = (
            self._edge_index.get_indexer(states * _CODE_POINTS + code_points) + 1
        )
        unmatched = np.flatnonzero((next_states == ROOT) & (states != ROOT))
        if len(unmatched):
            next_states[unmatched] = self.step_all(
                self._failure[states[unmatched]], code_points[unmatched]
            )
        return next_states
