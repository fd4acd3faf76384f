"""Utilities for arrays of half-open spans ``(start, stop)``."""

from __future__ import annotations

import numpy as np

SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted by start position."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    has_gap = starts[1:] > max_stops[:-1]
    return starts[np.append(True, has_gap)], max_stops[np.append(has_gap, True)]
