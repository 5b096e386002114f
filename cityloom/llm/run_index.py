"""A run-length compressed Burrows-Wheeler transform (BWT) of one shard of byte strings.

As in the r-index (Gagie, Navarro and Prezza, 2018), the suffix array is sampled only at the two ends of each run.
Apart from two bits per byte used to locate the runs, the final index does not grow with duplicated content.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cityloom.llm.arrays import offsets_from_sizes, run_offsets, run_start_mask

# Symbols are byte values offset to reserve 0 for the end-of-text sentinel and 1 for the string separator.
_SEPARATOR, _FIRST_BYTE = 1, 2


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    The last symbol must be the only zero. Separators are ranked by position, so no comparison runs past one.
    """
    size, prefix_length = len(symbols), 1
    separators = np.flatnonzero(symbols == _SEPARATOR)
    positions = np.arange(size)
    ranks = symbols.astype(np.int32) + len(separators)
    ranks[separators], ranks[-1] = np.arange(1, len(separators) + 1), 0
    rank_bits = int(ranks.max()).bit_length() or 1
    index_bits = size.bit_length()
    keys, order = np.empty((2, size), np.int64)
    while True:
        keys[:], ranks_per_key = ranks, max(2, (63 - index_bits) // rank_bits)
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[: max(size - shift, 0)] |= ranks[shift:]
        if ranks_per_key * rank_bits + index_bits <= 63:
            # Packing positions into the keys and sorting in place is several times faster than argsort.
            keys <<= index_bits
            keys |= positions
            keys.sort()
            np.bitwise_and(keys, (1 << index_bits) - 1, out=order)
            keys >>= index_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        start_mask = run_start_mask(keys)
        if start_mask.all():
            return order
        ranks[order] = np.cumsum(start_mask, dtype=np.int32)
        prefix_length = prefix_length * ranks_per_key
        rank_bits = index_bits


class RunIndex:
    """Run-length BWT index of the strings in ``data``, delimited by ``offsets``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        symbols = np.append(
            np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR),
            np.uint16(0),
        )
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self._bounds = offsets
        start_mask = run_start_mask(bwt)
        self._runs = run_offsets(start_mask)
        self._head_bits = np.packbits(
            np.pad(start_mask, (0, -len(start_mask) % 64)), bitorder="little"
        ).view(np.uint64)
        self._runs_before = offsets_from_sizes(np.bitwise_count(self._head_bits)) - 1

        # LF mapping: one step back in the text maps a run's rows, in order, to its offset among runs sorted by symbol.
        run_order = np.argsort(bwt[self._runs[:-1]], kind="stable")
        self._targets = np.empty(len(run_order), np.int64)
        self._targets[run_order] = offsets_from_sizes(np.diff(self._runs)[run_order])[
            :-1
        ]

        # After an LF step, a run's first and last rows have new neighbours: the sampled ends of the adjacent runs.
        first_samples = suffixes[self._runs[run_order]]
        last_samples = suffixes[self._runs[run_order + 1] - 1]
        max_len = np.diff(offsets).max(initial=0)
        lcps = _common_prefix_lengths(
            symbols,
            first_samples[1:] - 1,
            (last_samples[:-1] - 1) % len(symbols),
            max_len,
        )
        self._above, self._below = np.zeros((2, len(run_order)), np.int32)
        self._above[run_order[1:]] = self._below[run_order[:-1]] = lcps

    @property
    def run_count(self) -> int:
        """The number of runs of equal symbols in the BWT."""
        return len(self._targets)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte offset, the length of the longest substring starting there that also occurs elsewhere.

        All strings are traversed backwards through the index in one vectorized pass. A suffix's longest match is with
        one of its two neighbours in sorted order. Inside a run, both longest common prefixes (LCPs) grow by one symbol;
        at a run boundary, the LCP on that side is reset to the sampled value.
        """
        sizes = np.diff(self._bounds)
        size_order = np.argsort(-sizes, kind="stable")
        rows = size_order + 1
        ends = self._bounds[1:][size_order]
        lcp_above = lcp_below = np.zeros(len(size_order), np.int32)
        lengths = np.empty(self._bounds[-1], np.int32)
        active_counts = np.searchsorted(
            -sizes[size_order], -np.arange(sizes.max(initial=0))
        )
        for bytes_read, n_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:n_active]
            runs = self._runs_of(rows)
            offsets_in_run = rows - self._runs[runs]
            lcp_above = np.where(
                offsets_in_run == 0, self._above[runs], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                rows + 1 == self._runs[runs + 1],
                self._below[runs],
                lcp_below[:n_active] + 1,
            )
            lengths[ends[:n_active] - bytes_read] = np.minimum(
                np.maximum(lcp_above, lcp_below), bytes_read
            )
            rows = self._targets[runs] + offsets_in_run
        return lengths

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the index of the run containing each row, using a rank query on the run-start bit vector."""
        word_indices = rows >> 6
        shifts = (~rows & 63).view(np.uint64)
        return self._runs_before[word_indices] + np.bitwise_count(
            self._head_bits[word_indices] << shifts
        )


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix length for each pair of distinct positions, exact up to at least ``limit``."""
    lengths = np.zeros(len(left), np.int64)
    active_idx = np.arange(len(left))
    offset, width, max_width = 0, 8, 64
    padded = np.append(symbols, np.zeros(max_width, symbols.dtype))
    while len(active_idx) and offset < limit:
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[left[active_idx] + offset] != windows[right[active_idx] + offset]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = ~mismatches[np.arange(len(first_mismatch)), first_mismatch]
        lengths[active_idx] += np.where(all_equal, width, first_mismatch)
        active_idx = active_idx[all_equal]
        offset = offset + width
        width = min(2 * width, max_width)
    return lengths
