"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

from __future__ import annotations

import base64
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from tallyframe.llm import queries
from tallyframe.llm.bpe import ByteBpe, merge_by_heap
from tallyframe.llm.word_splitting import (
    SPLIT_PATTERN,
    split_by_pattern,
    split_standard,
)
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    random_text,
    read_table_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, make_df, get_tables_dir

SMALL_RANKS = {bytes([byte]): byte for byte in range(256)} | {
    b"bc": 256,
    b"ab": 257,
    b"aa": 258,
    b"aaa": 259,
}


@pytest.fixture(scope="module")
def ranks():
    lines = map(
        bytes.split,
        Path(get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def encode_by_library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=500)
@given(st.lists(st.one_of(st.text("''  \n\u00a0stlred1é!"), st.text()), min_size=1))
def test_fast_split_matches_regex_split(texts):
    assert split_standard(pa.array(texts)) == split_by_pattern(
        pa.array(texts), SPLIT_PATTERN
    )


def test_merges_lowest_rank_first_with_leftmost_tiebreak(spark):
    expected = [
        (b"a", [97]),
        (b"abc", [97, 256]),
        (b"aaaaa", [258, 259]),
        (b"\0ab\xff", [0, 257, 255]),
    ]
    words = make_df(spark, [(word,) for word, _ in expected], "word binary")
    assert_same_rows(
        words.withColumn("ids", ByteBpe(SMALL_RANKS).fold_word(col("word"))), expected
    )


@settings(deadline=None)
@given(word=st.text("aeinrstéß", min_size=1, max_size=80))
def test_heap_merge_matches_tiktoken(ranks, encode_by_library, word):
    assert merge_by_heap(word.encode(), ranks) == encode_by_library(word)


@pytest.mark.parametrize("broadcast_words", [0, 500])
def test_edge_cases_match_tiktoken_and_round_trip(
    spark, ranks, encode_by_library, broadcast_words
):
    rng = random.Random(2)
    alphabet = [
        chr(code)
        for code in [*range(0x250), *range(0x2000, 0x2030), 0x3000, 0xFEFF, 0x1F600]
    ] + [" ", "'s"] * 90
    rows = [
        *EDGE_CASE_DOCS,
        (20, "a" * 200_001),
        (21, random_text(1, 3000).replace(" ", "")),
        (22, " " * 700 + "=" * 512),
    ]
    rows += [(100 + i, "".join(rng.choices(alphabet, k=200))) for i in range(50)]
    bpe = ByteBpe(ranks)
    encoded = bpe.encode(make_docs_df(spark, rows), broadcast_words).withColumn(
        "decoded", bpe.decode(col("ids"))
    )
    assert_same_rows(
        encoded,
        [
            (doc_id, encode_by_library(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_query_matches_tiktoken(spark, encode_by_library):
    data_dir, expected = get_tables_dir("sf0.01"), []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        ids = encode_by_library(text or "")
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.query_bpe_round_trip(spark, data_dir), expected)


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark):
    with pytest.raises(Exception, match="outside the vocabulary"):
        spark.range(1).select(
            ByteBpe(SMALL_RANKS).decode(array(lit(97), lit(999)))
        ).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_corpus_without_words(spark, rows):
    assert_same_rows(
        ByteBpe(SMALL_RANKS).encode(make_docs_df(spark, rows)),
        [(doc_id, []) for doc_id, _ in rows],
    )
