"""Learn a lexicon of abusive words and stems, in any language, from labelled texts."""

from __future__ import annotations

from math import log
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, size, sort_array

from tallyframe.llm.abuse import tokenize_words
from tallyframe.llm.batches import map_texts
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7)

# Significance thresholds for an entry's association with toxic texts. The relaxed threshold applies when no selected
# entry covers those texts yet, and the strict one when they are already covered.
_RELAXED_P_VALUE = 3e-3
_STRICT_P_VALUE = 1e-5
# An entry's precision must close at least this fraction of the gap between the overall toxic rate and 1.
_MIN_ENRICHMENT = 1 / 3
_MIN_TEXTS = 3
# An entry that is this many times more frequent in toxic than in clean texts gets the maximum weight of 1.
_DECISIVE_LIFT = 500
_NUM_LSH_BANDS = 16


class _Candidate(NamedTuple):
    entry: str
    toxic_rows: frozenset[int]
    n_clean: int


def learn_lexicon_entries(examples: DataFrame) -> dict[str, float]:
    """Return weighted words and ``stem*`` entries that indicate toxicity.

    ``examples`` has the columns ``row``, ``text`` and ``toxic``. The result is empty unless both classes are present.
    """
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return {}

    # The number of examples is capped, which also bounds every collected list of rows.
    entry = explode(
        map_texts(lambda: _extract_candidate_entries, col("text"), "array<string>")
    ).alias("entry")
    toxic_by_entry = (
        _deduplicate_similar_texts(examples.filter("toxic"))
        .select("row", entry)
        .groupBy("entry")
    )
    frequent_entries = materialize(
        toxic_by_entry.agg(collect_list("row").alias("rows")).filter(
            size("rows") >= _MIN_TEXTS
        )
    )
    clean_matches = lookup_join(
        examples.filter("NOT toxic").select(entry),
        frequent_entries.select("entry"),
        ["entry"],
    )
    entry_stats = frequent_entries.join(
        clean_matches.groupBy("entry").count(), "entry", "left"
    ).fillna({"count": 0})
    toxic_rate = class_counts[True] / (class_counts[True] + class_counts[False])
    min_precision = toxic_rate + _MIN_ENRICHMENT * (1 - toxic_rate)
    precise_entries = entry_stats.filter(
        size("rows") >= min_precision * (size("rows") + col("count"))
    )
    candidates = [
        _Candidate(entry, frozenset(rows), n_clean)
        for entry, rows, n_clean in precise_entries.collect()
    ]

    weights = {}
    for entry, rows, n_clean in _select_candidates(candidates, toxic_rate):
        lift = (
            len(rows)
            / class_counts[True]
            / ((n_clean + 0.5) / (class_counts[False] + 0.5))
        )
        weights[entry] = min(max(log(lift, _DECISIVE_LIFT), 0.0), 1.0)
    return weights


def _select_candidates(
    candidates: list[_Candidate], toxic_rate: float
) -> list[_Candidate]:
    """Greedily select candidates in order of significance, preferring the most specific entry on ties."""

    def log_p_value(n_toxic: int, n_clean: int) -> float:
        """Return the log of the Chernoff bound on observing at least this proportion of toxic texts by chance."""
        precision = n_toxic / max(n_toxic + n_clean, 1)
        rate_pairs = ((precision, toxic_rate), (1 - precision, 1 - toxic_rate))
        kl_divergence = sum(
            observed * log(observed / expected)
            for observed, expected in rate_pairs
            if observed
        )
        return -n_toxic / precision * kl_divergence if precision > toxic_rate else 0.0

    def sort_key(candidate: _Candidate) -> tuple:
        entry = candidate.entry
        return (
            log_p_value(len(candidate.toxic_rows), candidate.n_clean),
            entry.endswith("*"),
            -len(entry),
            entry,
        )

    selected_by_prefix: dict[str, list[_Candidate]] = {}
    covered_rows: set[int] = set()
    for candidate in sorted(candidates, key=sort_key):
        prefix_group = selected_by_prefix.setdefault(
            candidate.entry[: STEM_LENGTHS[0]], []
        )
        # Exclude rows matched by overlapping entries, so a stem cannot qualify just because one of its words did.
        overlapping = [
            other
            for other in prefix_group
            if _entries_overlap(candidate.entry, other.entry)
        ]
        marginal_rows = candidate.toxic_rows.difference(
            *(other.toxic_rows for other in overlapping)
        )
        log_p = log_p_value(
            len(marginal_rows),
            max(candidate.n_clean - sum(other.n_clean for other in overlapping), 0),
        )
        if log_p <= log(_STRICT_P_VALUE) or log_p * len(
            marginal_rows - covered_rows
        ) < log(_RELAXED_P_VALUE) * len(marginal_rows):
            prefix_group.append(candidate)
            covered_rows |= marginal_rows
    return [
        candidate
        for prefix_group in selected_by_prefix.values()
        for candidate in prefix_group
    ]


def _entries_overlap(entry: str, other: str) -> bool:
    """Return whether either entry is a stem that matches every word the other does."""
    return any(
        broad.endswith("*") and narrow.startswith(broad[:-1])
        for broad, narrow in ((entry, other), (other, entry))
    )


def _extract_candidate_entries(text: bytes) -> list[str]:
    """Return the distinct words and stems in a text.

    Stems are counted only for longer words. A bare stem may be a harmless word, in which case it is allowlisted.
    """
    words = set(tokenize_words(text.decode(errors="replace")))
    return [
        *words,
        *{
            f"{word[:length]}*"
            for length in STEM_LENGTHS
            for word in words
            if len(word) > length
        },
    ]


def _deduplicate_similar_texts(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate texts. Otherwise every rare word in a widely copied toxic text would look abusive."""
    band_hash = explode(
        map_texts(lambda: _compute_minhash_bands, col("text"), "array<bigint>")
    ).alias("mark")
    buckets = (
        examples.select("row", band_hash)
        .groupBy("mark")
        .agg(sort_array(collect_list("row")).alias("rows"))
    )
    duplicates = buckets.select(
        explode(F.slice("rows", 2, size("rows"))).alias("row")
    ).distinct()
    return lookup_join(examples, materialize_lookup(duplicates), ["row"], "left_anti")


def _compute_minhash_bands(text: bytes) -> np.ndarray:
    """Return LSH band hashes for near-duplicate detection. Each combines two MinHash values over word trigrams."""
    words = text.split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle) for shingle in shingles], np.uint64
    )
    multipliers = (
        np.random.default_rng(0).integers(
            2**63, size=(_NUM_LSH_BANDS, 2, 1), dtype=np.uint64
        )
        * 2
        + 1
    )
    return (multipliers * hashes).min(axis=2).sum(axis=1).view(np.int64)
