"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyframe.llm import queries
from tallyframe.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    collect_ids_and_texts,
    random_text,
    read_table_rows,
)
from tests.support import assert_same_rows, make_df, get_tables_dir, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


def reference_simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {bits for _, bits in fingerprints}
    components = find_components(
        distinct, (pair for pair in combinations(distinct, 2) if distance(*pair) <= 2)
    )
    with_ids = [(doc_id, bits) for doc_id, bits in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            f"{bits:016x}",
            min(
                (
                    other_id
                    for other_id, other_bits in with_ids
                    if other_bits in components[bits]
                ),
                default=None,
            ),
        )
        for doc_id, bits in fingerprints
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edges_are_within_max_distance_and_preserve_components(spark, max_distance):
    rng = random.Random(1)
    fingerprints = {0, -1, -(2**63)}
    while len(fingerprints) < 150:
        flipped = rng.choice(sorted(fingerprints)) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
        )
        fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    edges = collect_tuples(
        link_fingerprints(
            make_df(spark, [(bits,) for bits in fingerprints], "bits bigint"),
            max_distance,
        )
    )
    close_pairs = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]
    assert len(edges) == len(set(edges)) and set(edges) <= set(close_pairs)
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, close_pairs
    )


def test_groups_match_reference_for_edge_cases_and_chained_edits(spark, either_join):
    words = random_text(8, 900).split()
    rows = [
        *EDGE_CASE_DOCS,
        *(
            (100 + offset, " ".join(words[offset : 800 + offset]))
            for offset in range(40)
        ),
    ]
    actual = find_near_duplicate_groups(make_docs_df(spark, rows)).collect()
    assert_same_rows([row[:3] for row in actual], reference_simhash_groups(rows))
    assert (
        len({row.fingerprint for row in actual})
        > len({row.component_id for row in actual}) + 5
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 2000)
    other_text = random_text(2, 50)
    rows = [
        (5, text),
        (3, text.upper().replace("É", "é").replace("Ü", "ü")),
        (None, text),
        (4, other_text),
        (4, other_text),
    ]
    rows += [(None, "only"), (None, "only"), (9, None), (8, " ")]
    deduplicated = collect_ids_and_texts(
        drop_near_duplicates(make_docs_df(spark, rows))
    )
    assert_same_rows(deduplicated, [rows[1], (4, other_text), (None, "only"), (8, " ")])


def test_query_matches_brute_force(spark):
    data_dir = get_tables_dir("sf0.01")
    expected = reference_simhash_groups(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.query_near_duplicates(spark, data_dir).drop("kept"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).collect() == []
