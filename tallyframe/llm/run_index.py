"""A run-length compressed Burrows-Wheeler transform (BWT) index with suffix array samples at run boundaries.

Based on the r-index of Gagie, Navarro and Prezza (JACM 2020). Its size is proportional to the number of BWT runs,
which grows very slowly on repetitive collections.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyframe.llm.batches import lengths_to_offsets, find_run_starts

# Sentinel that terminates each text. It sorts first and never matches. Bytes are encoded as their value plus one.
END = 0
_SYMBOL_BITS = 9


@dataclass(frozen=True)
class RunLengthBwtIndex:
    """The run-length encoded BWT of concatenated texts. Each array has one entry per run."""

    size: int
    symbols: np.ndarray
    first_rows: np.ndarray
    # LF mapping of the run's first row: the row of the suffix that starts one symbol earlier in the text.
    targets: np.ndarray
    # Text positions of the suffixes in the run's first and last rows.
    first_samples: np.ndarray
    last_samples: np.ndarray
    # The preceding run in LF order, and the longest common prefix (LCP) length of its last sample and this run's
    # first sample. The length is -1 if the runs' symbols differ.
    previous: np.ndarray
    overlaps: np.ndarray

    @classmethod
    def build(cls, texts: Sequence[bytes]) -> RunLengthBwtIndex:
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        text = np.frombuffer(b"\0".join([*texts, b""]), np.uint8) + np.uint16(1)
        text[ends] = END
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]

        first_rows = find_run_starts(bwt)
        run_lengths = np.diff(first_rows, append=len(text))
        symbols = bwt[first_rows]
        first_samples = suffix_array[first_rows]
        last_samples = suffix_array[first_rows + run_lengths - 1]
        lf_order = np.argsort(symbols, kind="stable")
        lf_targets, previous_runs, lcp_lengths = np.full((3, len(symbols)), -1)
        lf_targets[lf_order] = lengths_to_offsets(run_lengths[lf_order])[:-1]
        previous_runs[lf_order[1:]] = lf_order[:-1]
        linked_runs = np.flatnonzero(
            (symbols[previous_runs] == symbols) & (symbols != END)
        )
        lcp_lengths[linked_runs] = _compute_common_prefix_lengths(
            text, first_samples[linked_runs], last_samples[previous_runs[linked_runs]]
        )
        return cls(
            len(text),
            symbols,
            first_rows,
            lf_targets,
            first_samples,
            last_samples,
            previous_runs,
            lcp_lengths,
        )

    def matching_statistics(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and length of each suffix's longest match with a lexicographically smaller suffix.

        ``lengths`` holds the text lengths. All texts are scanned in lockstep from right to left. Within a run, the
        match is extended by one symbol. At a run's first row, it restarts from the last sample of the previous run
        with the same symbol.
        """
        match_positions, match_lengths = np.zeros((2, self.size), np.int64)
        rows = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths + 1) - 1
        positions = ends[rows]
        match_position = ends[rows - 1]
        match_length = np.zeros(len(ends), np.int64)
        restart_positions = np.where(self.symbols == END, self.size, self.last_samples)[
            self.previous
        ]
        for n_active in np.searchsorted(-lengths[rows], -np.arange(lengths.max())):
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            runs = np.searchsorted(self.first_rows, rows, side="right") - 1
            run_offsets = rows - self.first_rows[runs]
            match_position = (
                np.where(
                    run_offsets, match_position[:n_active], restart_positions[runs]
                )
                - 1
            )
            match_length = (
                np.where(run_offsets, match_length[:n_active], self.overlaps[runs]) + 1
            )
            match_positions[positions], match_lengths[positions] = (
                match_position,
                match_length,
            )
            rows = self.targets[runs] + run_offsets
        return match_positions, match_lengths


def find_first_occurrences(texts: Sequence[bytes], width: int) -> np.ndarray:
    """Map each position to the first occurrence of its ``width``-byte window. Each text adds one sentinel position."""
    match_positions, match_lengths = RunLengthBwtIndex.build(texts).matching_statistics(
        np.array([len(text) for text in texts])
    )
    # Long matches link all occurrences of a substring into a chain. Find each chain's head by pointer jumping.
    first_positions = np.arange(len(match_positions))
    linked_positions = np.flatnonzero(match_lengths >= width)
    heads = np.where(match_lengths >= width, match_positions, first_positions)
    active_positions = linked_positions
    while len(active_positions):
        parents = heads[active_positions]
        heads[active_positions] = grandparents = heads[parents]
        active_positions = active_positions[grandparents != parents]
    np.minimum.at(first_positions, heads[linked_positions], linked_positions)
    return first_positions[heads]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``END`` sentinels are ordered by position."""
    size = len(text)
    index_bits = size.bit_length()
    prefix_length = max(1, (63 - index_bits) // _SYMBOL_BITS)
    keys = np.zeros(size, np.int64)
    padded = np.pad(text, (0, prefix_length))
    before_sentinel = np.ones(size, bool)
    for offset in range(prefix_length):
        before_sentinel &= padded[offset : offset + size] != END
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size] * before_sentinel

    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int32)
    rows = tied_suffixes = np.arange(size)
    is_terminated = ~before_sentinel
    while True:
        keys, tied_suffixes = _sort_pairs(keys, tied_suffixes, index_bits)
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        is_group_start[:-1] |= is_terminated[tied_suffixes]
        suffix_array[rows] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(rows * is_group_start[:-1])
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if not len(unresolved):
            return suffix_array
        rows = rows[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys = (
            ranks[tied_suffixes].astype(np.int64) << index_bits
            | ranks[tied_suffixes + prefix_length]
        )
        prefix_length *= 2


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort key-value pairs. Pairs that fit in an int64 are packed, which is several times faster than ``lexsort``."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.lexsort((values, keys))
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


def _compute_common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of the suffixes at each pair of positions."""
    lengths = np.zeros(len(left), np.int64)
    active_pairs, offset = np.arange(len(left)), 0
    while len(active_pairs):
        symbols = text[offset:][left]
        matching = np.flatnonzero((symbols == text[offset:][right]) & (symbols != END))
        active_pairs = active_pairs[matching]
        left = left[matching]
        right = right[matching]
        offset = offset + 1
        lengths[active_pairs] = offset
    return lengths
