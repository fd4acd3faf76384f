"""Corpus pipeline: toxicity filtering, exact and near deduplication, decontamination, then tokenization.

Each stage takes ``(spark, docs, sf_dir)``: the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last only filter rows, leaving values and
columns unchanged. Every stage treats null text as empty and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.decontamination import drop_contaminated
from tallyframe.llm.exact_dedup import DigestIndex
from tallyframe.llm.queries import encode_and_decode, read_table, train_toxicity_model
from tallyframe.llm.simhash import drop_near_duplicates
from tallyframe.plans.scratch import create_scratch_folder, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``labels`` table. Rows are classified by text only."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id (null ids sort lowest)."""
    return DigestIndex(spark, create_scratch_folder(spark)).drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping one row with the smallest id (null ids sort highest)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains ten consecutive words of a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` per row, including duplicates and null ids."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("decontamination", without_test_items),
    ("byte_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_dir = create_scratch_folder(spark)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.mode("append").parquet(stage_dir)
        docs = spark.read.schema(result_df.schema).parquet(stage_dir)
    return docs
