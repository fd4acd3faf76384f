"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and a meet-in-the-middle Hamming distance search.

Two fingerprints are within distance ``d`` only if their Hamming balls of radius ``ceil(d / 2)`` intersect. Each
distinct fingerprint is exploded into the variants in its ball, a single shuffle groups equal variants, and the
resulting candidate pairs are verified.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)

from tallyframe.functions.literals import array_literal
from tallyframe.llm.batches import map_texts
from tallyframe.llm.corpus import ROW_KEY, filter_by_decisions, select_keyed_texts
from tallyframe.plans.components import connected_components
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near-duplicate documents and return ``doc_id, fingerprint, component_id, kept`` for each row.

    Documents are linked if their fingerprints, returned as 16 hex digits, differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component. Exactly one row per component is ``kept``: the
    row with that id, or one of them if the id is duplicated. Null ids sort last. Null text and text without words
    get a fingerprint of zero and are linked like any other document.
    """
    return _group(docs, shingle_words, max_distance).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`find_near_duplicate_groups`, with all their original columns."""
    return filter_by_decisions(docs, _group(docs, shingle_words, max_distance))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. Each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` is one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(64, np.int64)
    while hashes := [
        xxhash.xxh64_intdigest(shingle, HASH_SEED)
        for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges ``(a, b)`` that connect all distinct ``bits`` values within ``max_distance`` of each other.

    The number of fingerprints per variant is bounded by the Hamming ball size, so there are no hot keys. Fingerprints
    that share a variant are paired only with the one nearest to it. This preserves connectivity: if any two of them
    are within ``max_distance`` of each other, both are also within that distance of the nearest one.
    """
    flip_mask = explode(
        array_literal(_build_hamming_masks((max_distance + 1) // 2), "bigint")
    )
    variants = fingerprints.select("bits", flip_mask.alias("flips")).selectExpr(
        "bits", "bits ^ flips AS variant"
    )
    variant_window = Window.partitionBy("variant").orderBy(
        expr("bit_count(bits ^ variant)"), "bits"
    )
    nearest_fingerprint = first("bits").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    collisions = variants.select("bits", nearest_fingerprint.alias("hub")).filter(
        "bits != hub"
    )
    candidate_pairs = collisions.selectExpr(
        "least(bits, hub) AS a", "greatest(bits, hub) AS b"
    ).distinct()
    return candidate_pairs.filter(expr("bit_count(a ^ b)") <= max_distance)


def _build_hamming_masks(radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``radius`` bits set."""
    single_bit_masks = [*(1 << bit for bit in range(63)), -(1 << 63)]
    return [
        sum(masks)
        for n_bits in range(radius + 1)
        for masks in combinations(single_bit_masks, n_bits)
    ]


def _group(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    fingerprint_col = map_texts(
        lambda: partial(fingerprint, shingle_words=shingle_words), col("text"), "bigint"
    )
    sort_key = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        monotonically_increasing_id().alias("row"),
    )
    hashed_docs = materialize(
        select_keyed_texts(docs).select(
            *ROW_KEY, fingerprint_col.alias("bits"), sort_key.alias("rank")
        )
    )
    # Deduplicate fingerprints so that each Hamming ball is generated once, however many documents share it.
    distinct_fingerprints = materialize(
        hashed_docs.groupBy("bits").agg(
            F.min("rank").alias("first"), count("*").alias("size")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("bits", "component")

    members = lookup_join(distinct_fingerprints, components, ["bits"], "left").filter(
        "size > 1 OR component IS NOT NULL"
    )
    members = members.withColumn("component", coalesce("component", "bits"))
    canonical_by_component = materialize_lookup(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    canonical_by_fingerprint = materialize_lookup(
        lookup_join(members, canonical_by_component, ["component"]).select(
            "bits", "leader"
        )
    )
    return lookup_join(
        hashed_docs, canonical_by_fingerprint, ["bits"], "left"
    ).selectExpr(
        "rank.doc_id",
        "lpad(lower(hex(bits)), 16, '0') AS fingerprint",
        "coalesce(leader, rank).doc_id AS component_id",
        "coalesce(leader, rank).row = rank.row AS kept",
        *ROW_KEY,
    )
