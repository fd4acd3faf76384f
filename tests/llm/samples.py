"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

CLASHING_NAMES = [
    "Text",
    "kept",
    "row",
    "bits",
    "digest",
    "id_key",
    "_0",
    "_salt",
    "score",
    "a.b`c",
    "kept",
]
CLASHING_VALUES = tuple(
    None if i % 2 else name for i, name in enumerate(CLASHING_NAMES)
)


def random_text(seed: int, n_words: int) -> str:
    """Generate reproducible random words of one to four syllables."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "to",
        "ri",
        "né",
        "sul",
        "wen",
        "pa",
        "zü",
        "or",
        "vi",
        "Lan",
        "dex",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "two  WORDS"),
    (
        6,
        "Ünï İ ſ e\u0301 😀\u00a0x\u2003y \x00\x1c\x85 don't I'LL <|endoftext|> 漢字 ٣٤",
    ),
    (7, random_text(1, 60)),
    (7, random_text(1, 60)),
    (7, random_text(2, 60)),
    (8, random_text(1, 60)),
    (None, random_text(3, 60)),
    (None, random_text(3, 60)),
    (None, random_text(2, 60)),
    (None, None),
    (-(2**63), random_text(4, 30)),
    (2**62, random_text(5, 70_000)),
]


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame whose extra columns collide with internal names and each other."""
    docs = make_df(spark, rows, "doc_id bigint, text string").repartition(3)
    extra_columns = [
        lit(value).cast("string").alias(name)
        for name, value in zip(CLASHING_NAMES, CLASHING_VALUES)
    ]
    return docs.select("*", *extra_columns)


def collect_ids_and_texts(docs: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` pairs, asserting that the extra columns from :func:`make_docs_df` are unchanged."""
    assert docs.columns == ["doc_id", "text", *CLASHING_NAMES]
    rows = docs.collect()
    assert all(row[2:] == CLASHING_VALUES for row in rows)
    return [row[:2] for row in rows]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
