"""Allow or block URLs by rule, falling back to gradient-boosted trees on lexical features when no rule matches.

Uses only DataFrame operations. A URL's *host* is what follows its first ``://`` up to ``/``, ``?`` or
``#``, with A-Z lowercased; its *path* runs from there to ``?`` or ``#``. A null URL, or one without ``://``,
has an empty host and path.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract,
    split,
    struct,
    translate,
    when,
)

from tallyframe.llm.boosting import BoostedTrees
from tallyframe.llm.corpus import select_and_cast
from tallyframe.plans.joins import LookupTable, lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
# Suffixes with fewer examples get no statistics, to avoid target leakage.
_MIN_SUFFIX_EXAMPLES = 20


def _build_entropy_sql(column: str) -> str:
    frequency_sql = f"(1 - length(replace({column}, sign)) / length({column}))"
    entropy_sql = f"aggregate(array_distinct(split({column}, '')), 0D, (total, sign) -> total - {frequency_sql} * log2({frequency_sql}))"
    return f"IF({column} = '', 0D, {entropy_sql})"


_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_hyphens": "regexp_count(host, '-')",
    "url_entropy": _build_entropy_sql("url"),
    "host_entropy": _build_entropy_sql("host"),
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
}
# The suffixes to compute statistics for. A leading digit distinguishes the suffix types in a shared lookup table.
_SUFFIXES = {
    "top_level": "concat('1', substring_index(host, '.', -1))",
    "domain": "concat('2', substring_index(host, '.', -2))",
    "site": "concat('3', substring_index(host, '.', -3))",
    "file_type": "concat('4', lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$')))",
}
FEATURES = (
    *_LEXICAL_FEATURES,
    *(
        f"{suffix_type}_{stat}"
        for suffix_type in _SUFFIXES
        for stat in ("examples", "block_rate")
    ),
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    block: bool

    def fits(self) -> Column:
        return concat(lit("."), "host").endswith(f".{self.host.lower()}") & col(
            "path"
        ).startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the materialized suffix statistics they use as features."""

    trees: BoostedTrees
    suffixes: LookupTable
    block_rate: float

    @classmethod
    def train(
        cls, labelled_urls: DataFrame, n_trees: int = 12, depth: int = 3
    ) -> UrlModel:
        """Train on all rows of ``url`` and ``blocked``. Null labels are ignored; rows are not deduplicated."""
        examples = materialize(
            with_url_parts(
                select_and_cast(labelled_urls, url="string", blocked="boolean").dropna(
                    subset="blocked"
                )
            )
        )
        blocked = col("blocked").cast("int")
        suffix = explode(array(*map(F.expr, _SUFFIXES.values()))).alias("suffix")
        by_suffix = examples.select("blocked", suffix).groupBy("suffix")
        suffix_stats = by_suffix.agg(
            count("*").alias("examples"), avg(blocked).alias("block_rate")
        )
        suffixes = materialize_lookup(
            suffix_stats.filter(col("examples") >= _MIN_SUFFIX_EXAMPLES)
        )
        block_rate = examples.agg(avg(blocked)).first()[0] or 0.0
        train_df = materialize(
            _with_features(examples, suffixes, block_rate).select(*FEATURES, "blocked")
        )
        return cls(
            BoostedTrees.train(train_df, FEATURES, "blocked", n_trees, depth),
            suffixes,
            block_rate,
        )

    def judge(self, pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Return ``page_id, host, path, rule, verdict, score`` for every row, including duplicates and null ids.

        The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is null and the
        URL is blocked if its ``score``, the predicted block probability, exceeds 0.5.
        """
        urls_with_rule = _with_rule(
            with_url_parts(select_and_cast(pages, page_id="bigint", url="string")),
            rules,
        )
        scored = _with_features(
            urls_with_rule, self.suffixes, self.block_rate
        ).withColumn("score", self.trees.probability())
        verdict_sql = (
            "IF(coalesce(rule.block, score > 0.5), 'block', 'allow') AS verdict"
        )
        return scored.selectExpr(
            "page_id", "host", "path", "rule.name AS rule", verdict_sql, "score"
        )


def label_urls(
    pages: DataFrame, rules: Sequence[Rule], blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Build weakly labelled ``url, blocked`` training rows from curated lists, in place of manual labels.

    A URL is labelled blocked if its rule blocks it or its host contains one of the ``blocked_words``. All others are
    labelled allowed: without these negatives, a suffix that only blocklists mention would have a 100% block rate.
    """
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), array(*map(lit, blocked_words)).cast("array<string>")
    )
    urls_with_rule = _with_rule(
        with_url_parts(select_and_cast(pages, url="string")), rules
    )
    return urls_with_rule.select(
        "url", (has_blocked_word | col("rule.block").eqNullSafe(True)).alias("blocked")
    )


def with_url_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` columns parsed from ``url``."""
    host = translate(
        regexp_extract("url", _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return urls.fillna({"url": ""}).withColumns(
        {"host": host, "path": regexp_extract("url", _URL_PARTS_PATTERN, 2)}
    )


def with_lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that depend only on ``url``, ``host`` and ``path``."""
    return urls.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _LEXICAL_FEATURES.items())
    )


def _with_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_matches = [
        when(
            rule.fits(),
            struct(
                lit(rule.host + rule.path).alias("name"), lit(rule.block).alias("block")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return urls.withColumn(
        "rule",
        coalesce(*rule_matches, lit(None).cast("struct<name: string, block: boolean>")),
    )


def _with_features(
    urls: DataFrame, suffixes: LookupTable, block_rate: float
) -> DataFrame:
    for suffix_type, suffix_sql in _SUFFIXES.items():
        defaults = {
            f"{suffix_type}_examples": 0,
            f"{suffix_type}_block_rate": block_rate,
        }
        urls = lookup_join(
            urls.withColumn(suffix_type, F.expr(suffix_sql)),
            suffixes.renamed(suffix_type, *defaults),
            [suffix_type],
            "left",
        )
        urls = urls.fillna(defaults)
    return with_lexical_features(urls)
