"""Score documents with a neural language model trained on the corpus.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A softmax over millions of
words is too expensive, so token probabilities use a class-based factorization (Goodman, ICASSP 2001):

    P(token | history) = P(class | previous classes) * P(token | class)

The most frequent tokens each get their own class, and the rest are grouped by byte suffix. The first factor is a
log-bilinear model. The second is the token's add-one smoothed frequency within its class, computed from exact counts
over the full training set. Each suffix class also reserves one token for out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    posexplode,
    substring,
)

from tallyframe.llm.batches import (
    build_list_array,
    lookup_indices,
    slice_batches,
    split_words,
)
from tallyframe.llm.corpus import select_texts
from tallyframe.llm.log_bilinear import LogBilinear, Trainer
from tallyframe.llm.vocabulary import (
    MAX_FREQUENT_WORD_BYTES,
    count_words,
    get_frequent_words,
)
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.scratch import materialize

# Words are never empty, so the empty string serves as both the end token and the start-of-text padding.
END = b""
_SUFFIX_BYTES = 3
_SLICE_BYTES = 3 * 1024 * 1024


@dataclass(frozen=True)
class WordClasses:
    """Token-to-class mapping. Ids cover ``words`` (end token first), the suffixes in ``endings``, then a catch-all."""

    words: pa.Array
    endings: pa.Array
    # Total add-one smoothed token count per class.
    masses: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        word_indices = lookup_indices(words, self.words)
        suffix_indices = lookup_indices(
            pc.binary_slice(words, -_SUFFIX_BYTES), self.endings
        ) % (len(self.endings) + 1)
        return np.where(
            word_indices >= 0, word_indices, len(self.words) + suffix_indices
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` holds the full vocabulary and stays distributed; other fields are small."""

    counts: DataFrame
    train_tokens: int
    vocabulary_size: int
    classes: WordClasses
    network: LogBilinear

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        n_classes: int = 768,
        context_size: int = 2,
        dimensions: int = 16,
        epochs: int = 1,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on all tokens in ``docs``. Null text yields only the end token, and rows are not deduplicated.

        In each epoch, every task trains a replica of the network on its partition. The parameters are then averaged,
        weighted by token count (McDonald, Hall and Mann, NAACL 2010). Empty input returns an untrained model.
        """
        texts = select_texts(docs).select("text")
        counts = count_words(texts, tokenize)
        train_tokens, vocabulary_size = counts.agg(F.sum("n"), count("*")).first()
        classes = _build_word_classes(counts, n_classes)
        network = LogBilinear.untrained(classes.masses, context_size, dimensions, seed)
        for epoch in range(epochs if train_tokens else 0):
            network = _train_epoch(texts, classes, network, [seed, epoch])
        return cls(counts, train_tokens or 0, vocabulary_size, classes, network)

    def score(self, docs: DataFrame, broadcast_words: int = 400_000) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for each row, including duplicates and null ids.

        ``score`` is the log10 probability of the text. ``base_score`` is the same under an add-one smoothed unigram
        baseline. ``n_known`` counts the tokens seen in training. Null text yields only the end token.

        Counts for up to ``broadcast_words`` frequent tokens are broadcast, and the remaining tokens are joined to the
        counts table. This limit does not affect the result.
        """
        classes, network = self.classes, self.network
        frequent_words = (
            get_frequent_words(self.counts, broadcast_words).toArrow().combine_chunks()
        )
        broadcast = docs.sparkSession.sparkContext.broadcast(frequent_words)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _score_batch(batch, classes, network, broadcast.value)
                for batch in slice_batches(batches, _SLICE_BYTES)
            )

        schema = "doc_id bigint, n_tokens bigint, known bigint, by_count double, by_class double, rare array<binary>"
        scored = select_texts(docs).mapInArrow(score_partition, schema)
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
        rare_counts = lookup_join(
            scored.select("row", explode("rare").alias("word")), self.counts, ["word"]
        )
        rare_totals = rare_counts.groupBy("row").agg(
            count("*").alias("rare_known"), expr("sum(log10(n + 1)) AS rare_by_count")
        )
        joined = (
            scored.drop("rare")
            .join(rare_totals, "row", "left")
            .fillna(0, ["rare_known", "rare_by_count"])
        )

        log_count_sum = col("by_count") + col("rare_by_count")
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("known") + col("rare_known")).alias("n_known"),
            (
                log_count_sum
                - col("n_tokens") * log10(self.train_tokens + self.vocabulary_size + 1)
            ).alias("base_score"),
            (log_count_sum + col("by_class")).alias("score"),
        )


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased binary tokens and append the end token."""
    words = split_words(pc.ascii_lower(texts))
    offsets = words.offsets.to_numpy()
    n_words = len(words.values)
    indices = np.insert(np.arange(n_words, dtype=np.int32), offsets[1:], n_words)
    return build_list_array(
        offsets + np.arange(len(offsets)),
        pa.concat_arrays([words.values, pa.array([END])]).take(indices),
    )


def _build_word_classes(counts: DataFrame, n_classes: int) -> WordClasses:
    is_end = length("word") == 0
    short_words = counts.filter(length("word") <= MAX_FREQUENT_WORD_BYTES)
    top_rows = short_words.orderBy(is_end.desc(), desc("n"), "word").take(
        n_classes // 2
    )
    words = {END: 1} | {bytes(word): n + 1 for word, n in top_rows}

    suffix = substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES).alias("ending")
    remaining_words = counts.filter(
        ~F.hex("word").isin([word.hex().upper() for word in words])
    )
    suffix_masses = materialize(
        remaining_words.groupBy(suffix).agg(F.sum(col("n") + 1).alias("mass"))
    )
    top_rows = suffix_masses.orderBy(desc("mass"), "ending").take(
        n_classes - n_classes // 2 - 1
    )
    suffixes = {bytes(suffix): mass + 1 for suffix, mass in top_rows}
    remaining_mass = (
        (suffix_masses.agg(F.sum("mass")).first()[0] or 0)
        - sum(row.mass for row in top_rows)
        + 1
    )
    class_masses = np.array(
        [*words.values(), *suffixes.values(), remaining_mass], np.float64
    )
    return WordClasses(
        pa.array(list(words), pa.binary()),
        pa.array(list(suffixes), pa.binary()),
        class_masses,
    )


def _build_contexts(class_ids: np.ndarray, context_size: int) -> np.ndarray:
    """Return each position's preceding class ids, most recent first, zero-padded past a text boundary (class 0)."""
    histories = np.zeros((len(class_ids), context_size), class_ids.dtype)
    histories[1:, 0] = class_ids[:-1]
    for lag in range(1, context_size):
        histories[1:, lag] = histories[:-1, lag - 1] * (class_ids[:-1] != 0)
    return histories


def _train_epoch(
    texts: DataFrame, classes: WordClasses, network: LogBilinear, seed: list[int]
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, [*seed, TaskContext.get().partitionId()])
        for batch in slice_batches(batches, _SLICE_BYTES):
            encoded = tokenize(batch["text"]).values.dictionary_encode()
            class_ids = classes.of(encoded.dictionary)[encoded.indices.to_numpy()]
            trainer.learn(_build_contexts(class_ids, network.context_size), class_ids)
        if trainer.seen:
            yield pa.record_batch(
                {"tokens": [trainer.seen], "vector": [trainer.model.as_vector()]}
            )

    replica_params = texts.mapInArrow(
        train_partition, "tokens bigint, vector array<float>"
    ).select("tokens", posexplode("vector"))
    averaged_params = replica_params.groupBy("pos").agg(
        expr("sum(double(col) * tokens) / sum(tokens) AS mean")
    )
    return network.with_vector(
        averaged_params.toArrow().sort_by("pos")["mean"].to_numpy()
    )


def _score_batch(
    batch: pa.RecordBatch,
    classes: WordClasses,
    network: LogBilinear,
    frequent_words: pa.Table,
) -> pa.RecordBatch:
    """Return partial scores for each text, along with the ``rare`` tokens whose counts still need to be joined."""
    tokens = tokenize(batch["text"])
    encoded = tokens.values.dictionary_encode()
    offsets = tokens.offsets.to_numpy()
    token_ids = encoded.indices.to_numpy()
    class_ids = classes.of(encoded.dictionary)[token_ids]
    class_log_probs = network.log_probabilities(
        _build_contexts(class_ids, network.context_size), class_ids
    )
    counts = np.append(frequent_words["n"].to_numpy(), 0)[
        lookup_indices(encoded.dictionary, frequent_words["word"])
    ]
    rare_indices = np.flatnonzero((counts == 0)[token_ids])
    rare_offsets = np.searchsorted(rare_indices, offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets).astype(np.int64),
            "known": np.diff(offsets - rare_offsets),
            "by_count": np.add.reduceat(np.log10(counts + 1)[token_ids], offsets[:-1]),
            "by_class": np.add.reduceat(
                class_log_probs - np.log(classes.masses)[class_ids], offsets[:-1]
            )
            / log(10),
            "rare": build_list_array(rare_offsets, tokens.values.take(rare_indices)),
        }
    )
