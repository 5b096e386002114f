"""Compile text templates with optional and variable regions into a single word-level automaton (NFA).

Templates use SPDX license list markup: ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text, and
``<<var;name="holder";match=".+">>`` marks variable text. Each state represents one literal word of a template or one
word of a variable region. The automaton is acyclic, so match length is bounded and scanning takes linear time.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cityloom.llm.arrays import offsets_from_sizes, segment_indices

# A word is a run of digits, lowercase ASCII letters and non-ASCII bytes.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

_TAG = re.compile(r'<<(beginOptional|endOptional|var)((?:;\s*\w+="[^"]*")*)>>')
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
_ALTERNATIVES = re.compile(r"(?:[\w\s,'/|-]|(?<=\w)\.)*")
_REPEAT = re.compile(r"\.\{(\d+),(\d+)\}")

_START, _ANY_WORD = -1, -1
_STARTS_PER_BATCH = 2**13


class Match(NamedTuple):
    """A template match over the word range [``start``, ``end``). ``regions`` maps region names to word ranges."""

    template: int
    start: int
    end: int
    regions: dict[str, tuple[int, int]]


class _State(NamedTuple):
    template: int
    word: bytes | None
    region: str | None
    predecessors: frozenset[int]


class TemplateAutomaton:
    """Matches a set of templates against word-tokenized texts.

    A region whose ``match`` lists alternatives, such as ``Software|Materials``, matches one of them. ``.{m,n}`` matches
    m to n arbitrary words, with n capped at ``region_words``. Any other pattern matches up to ``region_words`` words.
    """

    def __init__(self, templates: Sequence[str], region_words: int):
        self._states: list[_State] = []
        accepting = [
            state
            for i, markup in enumerate(templates)
            for state in self._compile(i, markup, region_words)
        ]
        words = sorted({state.word for state in self._states} - {None})
        word_ids = {word: word_id for word_id, word in enumerate(words)} | {
            None: _ANY_WORD
        }

        # The template states are followed by one start state per word, plus one for out-of-vocabulary words.
        successors = [[] for _ in range(len(self._states) + len(words) + 1)]
        for state_id, state in enumerate(self._states):
            for prev_id in state.predecessors:
                successors[
                    (
                        len(self._states) + word_ids[state.word]
                        if prev_id == _START
                        else prev_id
                    )
                ].append(state_id)
        self._vocabulary = pa.array(words, pa.binary())
        self._wanted = np.array(
            [word_ids[state.word] for state in self._states], np.int64
        )
        self._accepts = np.isin(np.arange(len(self._states)), accepting)
        self._degrees = np.array(list(map(len, successors)))
        self._firsts = offsets_from_sizes(self._degrees)
        self._successors = np.array(
            [state for states in successors for state in states], np.int64
        )

    def matches(self, words: pa.Array, offsets: np.ndarray) -> Iterator[Match]:
        """Yield each template's leftmost-longest, non-overlapping matches.

        ``words`` must be lowercase, and ``offsets`` marks the boundaries between texts.
        """
        word_ids = (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        starts = np.flatnonzero(self._degrees[len(self._states) :].take(word_ids))
        last_match_end = {}
        for batch_start in range(0, len(starts), _STARTS_PER_BATCH):
            accepted, history = self._run(
                word_ids, starts[batch_start : batch_start + _STARTS_PER_BATCH], offsets
            )
            for start, length, thread, state in sorted(
                accepted, key=lambda match: (match[0], -match[1])
            ):
                template = self._states[state].template
                if start >= last_match_end.get(template, 0):
                    last_match_end[template] = start + length
                    yield Match(
                        template,
                        start,
                        start + length,
                        self._regions(history[:length], thread, start),
                    )

    def _run(
        self, word_ids: np.ndarray, starts: np.ndarray, offsets: np.ndarray
    ) -> tuple[list[tuple], list[tuple]]:
        """Simulate the NFA from each start. Return the accepted matches and each step's states and parent threads."""
        states, limits = (
            len(self._states) + word_ids[starts],
            offsets[np.searchsorted(offsets, starts, "right")],
        )
        accepted, history = [], []
        while len(starts):
            threads, transitions = segment_indices(
                self._degrees[states] * (starts + len(history) < limits)
            )
            states = self._successors[self._firsts[states[threads]] + transitions]
            expected = self._wanted[states]
            active = np.flatnonzero(
                (expected == _ANY_WORD)
                | (expected == word_ids[starts[threads] + len(history)])
            )
            active = active[
                np.unique(
                    starts[threads[active]] * len(self._states) + states[active],
                    return_index=True,
                )[1]
            ]
            threads, states = threads[active], states[active]
            starts, limits = starts[threads], limits[threads]
            history.append((states, threads))
            accepting = np.flatnonzero(self._accepts[states]).tolist()
            accepted += [
                (int(starts[thread]), len(history), thread, states[thread])
                for thread in accepting
            ]
        return accepted, history

    def _regions(
        self, history: list[tuple], thread: int, start: int
    ) -> dict[str, tuple[int, int]]:
        regions = {}
        for position, (states, parent_threads) in reversed(
            list(enumerate(history, start))
        ):
            if name := self._states[states[thread]].region:
                is_contiguous = name in regions and regions[name][0] == position + 1
                regions[name] = position, (
                    regions[name][1] if is_contiguous else position + 1
                )
            thread = parent_threads[thread]
        return regions

    def _compile(self, template: int, markup: str, region_words: int) -> set[int]:
        """Add a template's states and return its accepting states. ``frontier`` holds the next state's predecessors."""

        def add_sequence(
            frontier: set[int], words: Sequence[bytes | None], region: str | None = None
        ) -> set[int]:
            for word in words:
                self._states.append(_State(template, word, region, frozenset(frontier)))
                frontier = {len(self._states) - 1}
            return frontier

        def add_variable_region(
            frontier: set[int], name: str | None, pattern: str
        ) -> set[int]:
            if _ALTERNATIVES.fullmatch(pattern):
                return set().union(
                    *(
                        add_sequence(frontier, _split_words(text), name)
                        for text in pattern.split("|")
                    )
                )
            quantifier = _REPEAT.fullmatch(pattern)
            min_words, max_words = (
                map(int, quantifier.groups())
                if quantifier
                else (int(pattern == ".+"), region_words)
            )
            # A match must start with a literal word, so skip any leading wildcard region.
            exits, frontier = (
                frontier if min_words == 0 else frontier & {_START}
            ), frontier - {_START}
            for length in range(1, min(max_words, region_words) + 1 if frontier else 0):
                frontier = add_sequence(frontier, [None], name)
                exits = (
                    exits | frontier
                    if length >= min(min_words, region_words)
                    else exits
                )
            return exits

        text, *parts = _TAG.split(markup)
        frontier, optional_stack = add_sequence({_START}, _split_words(text)), []
        for tag, raw_attributes, text in zip(parts[::3], parts[1::3], parts[2::3]):
            if tag == "var":
                attributes = dict(_ATTRIBUTE.findall(raw_attributes))
                frontier = add_variable_region(
                    frontier, attributes.get("name"), attributes.get("match", ".+")
                )
            elif tag == "beginOptional":
                optional_stack.append(frontier)
            elif optional_stack:
                frontier = frontier | optional_stack.pop()
            else:
                raise ValueError(
                    f"An optional region ends that never began in {markup!r}"
                )
            frontier = add_sequence(frontier, _split_words(text))
        if optional_stack:
            raise ValueError(f"An optional region never ends in {markup!r}")
        if _START in frontier or not (
            accepting := {state for state in frontier if self._states[state].word}
        ):
            raise ValueError(
                f"A template needs mandatory wording, and must end in wording: {markup!r}"
            )
        return accepting


def _split_words(text: str) -> list[bytes]:
    if "<<" in text:
        raise ValueError(f"Unknown markup in {text!r}")
    return WORD.findall(text.encode().lower())
