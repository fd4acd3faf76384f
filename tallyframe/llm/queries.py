"""Queries that run the corpus operators on a directory of Parquet tables. Each takes ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url). Tokenizer files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
Large outputs are returned as digests; call the operators directly to get the full texts, spans and ids.

Where all or part of a result can be expressed in SQL, the query is followed by a ``*_SQL`` DuckDB reference for tests.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size

from tallyframe.llm.batches import BATCH_BYTES_SETTING
from tallyframe.llm.bpe import ByteBpe
from tallyframe.llm.corpus import select_and_cast, select_texts
from tallyframe.llm.decontamination import find_contamination
from tallyframe.llm.exact_dedup import DigestIndex
from tallyframe.llm.language_model import LanguageModel
from tallyframe.llm.repeats import remove_duplicate_substrings
from tallyframe.llm.simhash import find_near_duplicate_groups
from tallyframe.llm.token_files import TokenFiles
from tallyframe.llm.toxicity import THRESHOLD, ToxicityModel
from tallyframe.llm.url_filter import Rule, UrlModel, label_urls
from tallyframe.plans.scratch import create_scratch_folder

URL_RULES = (
    Rule("org", "/", block=False),
    Rule("example.org", "/es/", block=True),
    Rule("example.org", "/en/1", block=True),
    Rule("com", "/fr/", block=False),
    Rule("com", "/de/", block=True),
)
# Hostname keywords that indicate adult content, advertising, gambling, drug sales or spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def query_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and report, for each, which row of its duplicate group is kept."""
    return DigestIndex(spark, create_scratch_folder(spark)).add(
        read_table(spark, data_dir, "documents")
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def query_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier and return removal statistics per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def query_packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return each document's offset and checksum."""
    token_files = TokenFiles(spark, create_scratch_folder(spark))
    token_files.write(
        read_table(spark, data_dir, "documents"),
        _get_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
        by_word=True,
    )
    return token_files.summarize(
        lambda ids: zlib.crc32(ids.astype("<u4"))
    ).withColumnRenamed("summary", "ids_crc32")


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles differ in at most two bits."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )


def query_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on six of seven folds."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    is_held_out = _is_in_fold(2, of=7)
    model = LanguageModel.train(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    columns = [
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return model.score(docs).select(*columns)


UNIGRAM_SCORES_SQL = r"""
WITH bits AS (
    SELECT doc_id, flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)]
                            FOR digit IN split(doc_id::VARCHAR, '')]) AS bits
    FROM documents
), folds AS (
    SELECT doc_id, xor(list_reduce([4294967295] || bits,
        lambda crc, one: xor(crc >> 1, xor(crc & 1, one) * 3988292384)), 4294967295) % 7 = 2 AS held_out
    FROM bits
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on four of five folds of the ``labels`` table."""
    train_labels = select_and_cast(
        read_table(spark, data_dir, "labels"), doc_id="bigint", toxic="int"
    ).filter(~_is_in_fold(0, of=5))
    return ToxicityModel().train(read_table(spark, data_dir, "documents"), train_labels)


def query_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity. Labels in the held-out fold are not used."""
    return (
        train_toxicity_model(spark, data_dir)
        .score(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            _is_in_fold(0, of=5).alias("held_out"),
            "score",
            (col("score") >= THRESHOLD).cast("int").alias("predicted"),
            size("hits").alias("n_hits"),
        )
    )


def query_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL by rule, falling back to a tree model trained on labels from the curated lists."""
    pages = read_table(spark, data_dir, "pages")
    return UrlModel.train(label_urls(pages, URL_RULES, BLOCKED_HOST_WORDS)).judge(
        pages, URL_RULES
    )


RULED_URLS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), rests AS (
    SELECT page_id, split_part(split_part(tail, '#', 1), '?', 1) AS rest
    FROM (SELECT page_id, if(contains(url, '://'), url[instr(url, '://') + 3:], '') AS tail FROM pages)
), parts AS (
    SELECT page_id, rest[length(split_part(rest, '/', 1)) + 1:] AS path,
           translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM rests
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, verdict
FROM parts p LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, their count and digest, and the digest of the decoded text.

    Sets the session's Arrow batch size limit to 12 MB to reduce executor memory use, unless a limit is already set.
    """
    conf = docs.sparkSession.conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, None) or "12m")
    bpe = ByteBpe.from_file(_get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return bpe.encode(docs).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(bpe.decode(col("ids")), 256).alias("decoded_sha256"),
        "ids",
    )


def query_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with byte-level BPE and decode them again."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).drop("ids")


def query_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_items, window_words=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), numbered AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item
), phrases AS (
    SELECT id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM numbered, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM phrases JOIN windows USING (phrase, width), unnest(range(place, place + width)) AS covered(hit)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
