"""End-to-end pipeline tests with one bad document per filter. The toxic text and benchmark item are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    collect_ids_and_texts,
    random_text,
)
from tests.support import assert_same_rows, make_df

BENCHMARK_ITEM = random_text(50, 14)
CLEAN_DOCS = [(doc_id, random_text(doc_id, 300)) for doc_id in range(100, 110)]
BAD_DOCS_BY_STAGE = {
    "toxicity": (1, f"{random_text(60, 40)} you stupid idoit"),
    "exact_dedup": (2, CLEAN_DOCS[0][1]),
    "simhash_near_dedup": (
        200,
        CLEAN_DOCS[1][1].replace(" ", "\n", 9).replace("ka", "KA"),
    ),
    "decontamination": (
        3,
        f"{random_text(61, 40)} {BENCHMARK_ITEM} {random_text(62, 40)}",
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_df(
            spark,
            [*CLEAN_DOCS, *BAD_DOCS_BY_STAGE.values()],
            "doc_id bigint, text string",
        ),
        "labels": make_df(
            spark, [(1, 1), (100, 0), (101, None)], "doc_id bigint, toxic int"
        ),
        "benchmark": make_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_each_filter_drops_only_its_target_documents(spark, data_dir, name, stage):
    rows = [*CLEAN_DOCS, *BAD_DOCS_BY_STAGE.values()]
    actual = collect_ids_and_texts(stage(spark, make_docs_df(spark, rows), data_dir))
    # The exact duplicate is also a near-duplicate, and near-deduplication keeps the smaller ID.
    dropped = (
        [BAD_DOCS_BY_STAGE[name], CLEAN_DOCS[0]]
        if name == "simhash_near_dedup"
        else [BAD_DOCS_BY_STAGE[name]]
    )
    assert_same_rows(actual, [row for row in rows if row not in dropped])


def test_encodes_only_clean_documents(spark, data_dir):
    encoded = (
        corpus_pipeline.run(spark, data_dir)
        .filter("n_tokens = size(ids)")
        .select("doc_id", "decoded_sha256")
    )
    assert_same_rows(
        encoded,
        [(doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in CLEAN_DOCS],
    )


def test_tokenization_round_trips_every_edge_case_row(spark, data_dir):
    encoded = corpus_pipeline.as_token_ids(
        spark, make_docs_df(spark, EDGE_CASE_DOCS), data_dir
    ).collect()
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows([(row.doc_id, row.decoded_sha256) for row in encoded], expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert stage(spark, make_docs_df(spark, []), data_dir).collect() == []
