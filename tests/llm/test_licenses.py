"""Tests for license matching and inheritance. The files and copyright holders are fictional."""

from __future__ import annotations

import re
from collections import Counter
from math import hypot, log
from textwrap import fill, indent

import pytest

from tallyframe.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tallyframe.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.samples import random_text
from tests.support import assert_same_rows, make_df

FILES_SCHEMA = "doc_id bigint, path string, text string"
LONGEST_TEMPLATES = {
    name: text
    for name, text in sorted(TEMPLATES, key=lambda template: len(template[1]))
}


def test_license_precedence_is_header_then_nearest_license_file(spark, either_join):
    header = indent(
        f"Copyright Some Body.\nAll rights reserved.\n\n{fill(LONGEST_TEMPLATES['BSD-3-Clause'])}\n",
        "# ",
        bool,
    )
    files = [
        (
            "LICENSE",
            f"Copyright (c) Some Body\n\n{fill(LONGEST_TEMPLATES['MIT'])}\n\n{random_text(1, 90)}",
            "MIT",
            None,
        ),
        ("main.py", "print(1)", "MIT", "LICENSE"),
        ("lib/Copying.txt", fill(LONGEST_TEMPLATES["GPL-2.0"]), "GPL-2.0", None),
        *[("lib/a/b/c.py", None, "GPL-2.0", "lib/Copying.txt")] * 2,
        ("lib/license.py", "", "GPL-2.0", "lib/Copying.txt"),
        ("library/d.py", "the license", "MIT", "LICENSE"),
        ("lib/own.py", f"{header}\n{random_text(2, 400)}", "BSD-3-Clause", None),
        (
            "lib/tag.c",
            f"// SPDX-License-Identifier: LGPL-2.1\n{random_text(3, 40)}",
            "LGPL-2.1",
            None,
        ),
        (
            "lib/end.md",
            f"{random_text(4, 60_000)}. Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            None,
        ),
        ("private/LICENSE", "Ask first.", UNRECOGNISED, None),
        ("private/e.py", "pass", UNRECOGNISED, "private/LICENSE"),
        ("dual/LICENSE-MIT", "Released under the MIT License.", "MIT", None),
        (
            "dual/LICENSE-APACHE",
            "Licensed under the Apache License, Version 2.0.",
            "Apache-2.0",
            None,
        ),
        ("dual/f.rs", "fn", "Apache-2.0", "dual/LICENSE-APACHE"),
        (None, "A poem.\nAll rights reserved.", ALL_RIGHTS_RESERVED, None),
        (None, None, None, None),
    ]
    files_df = make_df(
        spark, [(None, path, text) for path, text, *_ in files], FILES_SCHEMA
    )
    result = scan_licenses(
        files_df.selectExpr("*", "1 AS license", "2 AS row", "3 AS PATH")
    ).drop("doc_id", "similarity")
    assert_same_rows(result, [(path, *expected) for path, _, *expected in files])


def test_similarities_match_brute_force_tfidf_cosine(spark):
    templates = [(f"L{i}", random_text(i, 12)) for i in range(6)]
    texts = [
        f"{random_text(i % 6, 3 + i % 11)} {random_text(100 + i, i % 7)}"
        for i in range(80)
    ]
    term_counts = [
        Counter(re.findall(r"\w+", text.lower()))
        for text in [*texts, *(text for _, text in templates)]
    ]
    doc_frequency = Counter(term for terms in term_counts for term in terms)
    idf = {
        term: 1 + log((1 + len(term_counts)) / (1 + count))
        for term, count in doc_frequency.items()
    }
    vectors = [
        {term: (1 + log(count)) * idf[term] for term, count in terms.items()}
        for terms in term_counts
    ]

    def cosine(a: dict, b: dict) -> float:
        return (
            sum(a[term] * b[term] for term in a.keys() & b.keys())
            / hypot(*a.values())
            / hypot(*b.values())
        )

    best_matches = [
        max((cosine(v, t), name) for t, (name, _) in zip(vectors[80:], templates))
        for v in vectors[:80]
    ]
    result = scan_licenses(
        make_df(spark, [(n, None, text) for n, text in enumerate(texts)], FILES_SCHEMA),
        templates,
        0.7,
    )
    expected = [
        pytest.approx(match) if match[0] >= 0.7 else (None, None)
        for match in best_matches
    ]
    assert [
        (row.similarity, row.license) for row in sorted(result.collect())
    ] == expected
    assert 10 < expected.count((None, None)) < 70


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, [], FILES_SCHEMA)).collect() == []
