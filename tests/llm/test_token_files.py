"""Round-trip tests for PFOR block encoding and token files."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm import pfor, queries, token_files
from tallyframe.llm.token_files import TokenFiles
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    random_text,
    read_table_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, get_tables_dir

VALUES = st.lists(
    st.one_of(st.integers(0, 9), st.integers(0, 2**16), st.integers(0, 2**32 - 1)),
    max_size=400,
)


def reference_encode(
    rows: list[tuple], tokenizer_name: str, eos_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for _, text in rows
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


@settings(deadline=None)
@given(
    VALUES,
    st.integers(1, 40),
    st.sampled_from([1, 50, 90, 100]),
    st.integers(0, 999),
    st.integers(0, 999),
)
def test_packed_values_round_trip_for_any_range(
    values, repeats, percentile, start, length
):
    values = values * repeats
    data, block_offsets = pfor.pack(np.array(values, np.uint32), percentile)
    assert pfor.unpack(data, block_offsets)[: len(values)].tolist() == values
    stop = min(start + length, len(values))
    assert (
        pfor.unpack_range(data, block_offsets, min(start, stop), stop).tolist()
        == values[start:stop]
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = np.array([1000, 1001] * 64)
    values[5] = 1000 + 0x2469
    data, _ = pfor.pack(values)
    assert data == (1000).to_bytes(4, "little") + bytes(
        [1, 1, 2]
    ) + b"\xaa" * 16 + bytes([5, 0x34, 0x12])


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, monkeypatch, name, by_word
):
    monkeypatch.setattr(token_files, "_CACHED_WORD_BYTES", 2000)
    monkeypatch.setattr(token_files, "_ENCODED_AT_ONCE_BYTES", 3000)
    rows = [
        *EDGE_CASE_DOCS,
        *((doc_id, random_text(doc_id, 90)) for doc_id in range(100, 160)),
    ]
    files = TokenFiles(spark, tmp_path)
    files.write(
        make_docs_df(spark, rows),
        get_tokenizer_path(name),
        7,
        by_word,
        shard_bytes=130_000,
    )
    expected = reference_encode(rows, name, 7)
    assert len(list(tmp_path.glob("data/*/*.parquet"))) > 2
    assert_same_rows(TokenFiles(spark, tmp_path).documents(), expected)
    stream = [token_id for *_, token_ids in expected for token_id in token_ids]
    for start, stop in [
        (0, 1),
        (300, 9000),
        (len(stream) - 5, len(stream) + 5),
        (40, 40),
    ]:
        assert files.read_range(start, stop).tolist() == stream[start:stop]


def test_null_ids_do_not_skew_shard_sizes(spark, tmp_path):
    rows = [(i if i % 3 else None, random_text(i, 20)) for i in range(600)]
    files = TokenFiles(spark, tmp_path)
    files.write(
        make_docs_df(spark, rows),
        get_tokenizer_path("word_bpe_49k.json"),
        2,
        shard_bytes=12_000,
    )
    assert_same_rows(files.documents(), reference_encode(rows, "word_bpe_49k.json", 2))
    shard_sizes = [file.stat().st_size for file in tmp_path.glob("data/*/*.parquet")]
    assert max(shard_sizes) < sum(shard_sizes) / 5


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        TokenFiles(spark, tmp_path).write(
            make_docs_df(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            0,
            by_word=True,
        )


def test_query_matches_reference_tokenizer(spark):
    data_dir = get_tables_dir("sf0.01")
    expected = reference_encode(
        read_table_rows(data_dir, "documents", "doc_id", "text"), "word_bpe_49k.json", 2
    )
    digests = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected
    ]
    assert_same_rows(queries.query_packed_token_ids(spark, data_dir), digests)


def test_empty_input_produces_empty_token_stream(spark, tmp_path):
    files = TokenFiles(spark, tmp_path)
    files.write(make_docs_df(spark, []), get_tokenizer_path("word_bpe_49k.json"), 2)
    assert files.documents().collect() == [] and not len(files.read_range(0, 9))
