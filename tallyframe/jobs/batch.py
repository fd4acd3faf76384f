"""Resumable batch job that populates a count store with many results."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyframe.categories import CategorySet, Request, get_distinct_category_sets
from tallyframe.store.counts import CountStore

log = logging.getLogger(__name__)


def run_count_batch(
    records: DataFrame,
    requests: Iterable[Request],
    store: CountStore,
    sets_per_scan: int = 64,
) -> list[CategorySet]:
    """Count and store every requested set that is not stored yet, and return the sets computed in this run.

    Results are committed after each scan. A smaller ``sets_per_scan`` loses less work on interruption, but
    scans the records more often.
    """
    stored = set(store.sets())
    pending = [
        keys
        for keys in get_distinct_category_sets(requests, records.columns)
        if keys not in stored
    ]
    computed: list[CategorySet] = []
    for start in range(0, len(pending), sets_per_scan):
        computed += store.ensure(records, pending[start : start + sets_per_scan])
        log.info("stored %d of %d pending sets", len(computed), len(pending))
    return computed
