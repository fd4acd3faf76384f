"""Minimizers (Schleimer, Wilkerson and Aiken, SIGMOD 2003): fingerprints that identical text windows always share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallyframe.llm.batches import find_run_starts

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive ``width``-byte windows by minimizer, the smallest hash of any ``anchor_bytes``-byte substring.

    ``data`` holds the concatenated texts, delimited by ``offsets``. Adjacent windows usually share a minimizer. For
    each run of such windows, return the text index, the first window's offset in that text, the window count, the
    minimizer, and whether the minimizer repeats. If it does not repeat, it has a different offset in each window, so
    all windows in the run are distinct.
    """
    hashes = _reduce_sliding_windows(
        data.astype(np.uint64), anchor_bytes, _combine_hashes
    )
    minimizers = _reduce_sliding_windows(
        hashes, width - anchor_bytes + 1, np.minimum
    ).view(np.int64)
    starts = np.sort(np.concatenate([find_run_starts(minimizers), offsets[:-1]]))
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    counts = (
        np.minimum(
            np.append(starts[1:], len(minimizers)),
            offsets[text_indices + 1] - width + 1,
        )
        - starts
    )
    is_nonempty = counts > 0
    text_indices = text_indices[is_nonempty]
    starts = starts[is_nonempty]
    counts = counts[is_nonempty]

    hash_windows = np.lib.stride_tricks.sliding_window_view(
        hashes, width - anchor_bytes + 1
    )
    last_starts = starts + counts - 1
    is_repeated = starts + hash_windows[starts].argmin(axis=1) < last_starts
    return (
        text_indices,
        starts - offsets[text_indices],
        counts,
        minimizers[starts],
        is_repeated,
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two subwindows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _ODD_MULTIPLIER
    return mixed
