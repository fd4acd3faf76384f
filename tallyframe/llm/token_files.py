"""Store a corpus as a single stream of token ids in patched frame-of-reference blocks (see :mod:`.pfor`).

The stream is split into *shards*, one file each, and each shard into *segments* of whole documents. A segment is one
row of an uncompressed Parquet file and holds the encoded blocks, their offsets, and the document ids and lengths.
Parquet is only a container format, used to get Spark's commit protocol on any file system.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable, Iterator
from itertools import accumulate
from math import ceil
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    octet_length,
    spark_partition_id,
    substring,
)
from tokenizers import AddedToken, Tokenizer

from tallyframe.functions.literals import array_literal
from tallyframe.llm.batches import (
    BATCH_BYTES_SETTING,
    build_list_array,
    lengths_to_offsets,
    lookup_indices_in_large_table,
    slice_batches,
    split_words,
)
from tallyframe.llm.corpus import select_texts
from tallyframe.llm.pfor import pack, unpack_range
from tallyframe.plans.settings import session_settings
from tallyframe.sources.versions import VersionedFolder

_TABLE = "segments"
_SEGMENTS = (
    "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " block_starts array<int>, blocks binary"
)
# Rows are large and readers load one row group at a time, so keep groups small and check their size after every row.
_ENVELOPE = {
    "compression": "none",
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}
_SEGMENT_TEXT_BYTES = 512 * 1024
_ENCODED_AT_ONCE_BYTES = 4 * 1024 * 1024
_CACHED_WORD_BYTES = 24 * 1024 * 1024
_WORDS_PER_CALL = 500
_RANGE_KEY_CHARACTERS = 64
_IS_LETTER, _IS_PUNCTUATION = (
    np.isin(np.arange(256), list(chars.encode())) for chars in (ascii_letters, ".,;:!?")
)


class TokenFiles:
    """A directory of token files. Each write atomically replaces the whole stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = VersionedFolder(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        by_word: bool = False,
        percentile: float = 90,
        shard_bytes: int = 160 * 1024 * 1024,
    ) -> None:
        """Tokenize each text with a ``tokenizers`` file, append ``end_id`` and write the ids by ascending ``doc_id``.

        Null text is treated as empty and produces only ``end_id``. Null ids sort last, rows with the same id are
        ordered by text, and duplicate rows are all written. ``shard_bytes`` is the average amount of text per file.

        ``by_word`` caches the token ids of each distinct word. This is many times faster, but only correct for
        tokenizers that discard whitespace and use no context across whitespace or between a letter and the
        punctuation after it. Tokenizers that fail a check on sample text are rejected.
        """
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        if by_word:
            _CachedWordEncoder(tokenizer_json).check()
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = (_CachedWordEncoder if by_word else _TextEncoder)(
                tokenizer_broadcast.value
            )
            encoded = (
                b.append_column("ids", encoder(b["text"]))
                for b in slice_batches(batches, _ENCODED_AT_ONCE_BYTES)
            )
            return _pack_segments(
                slice_batches(encoded, _SEGMENT_TEXT_BYTES), end_id, percentile
            )

        texts = select_texts(docs)
        n_shards = ceil(
            (texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1) / shard_bytes
        )
        id_order = asc_nulls_last("doc_id")
        # Add a text prefix to the range key to avoid skew on duplicate or null ids. Full texts would bloat the sample.
        text_prefix = substring("text", 1, _RANGE_KEY_CHARACTERS)
        sorted_texts = texts.repartitionByRange(
            n_shards, id_order, text_prefix
        ).sortWithinPartitions(id_order, "text")
        base_version = self._folder.latest()
        output_dir = self._folder.new_folder()
        segments = sorted_texts.withColumn("shard", spark_partition_id()).mapInArrow(
            encode_batches, _SEGMENTS
        )
        with session_settings(
            docs.sparkSession, {BATCH_BYTES_SETTING: str(_ENCODED_AT_ONCE_BYTES)}
        ):
            segments.write.mode("append").options(**_ENVELOPE).parquet(output_dir)

        shard_sizes = dict(
            self._folder.scan([output_dir], _SEGMENTS)
            .groupBy("shard")
            .sum("n_tokens")
            .collect()
        )
        shard_starts = list(
            accumulate(
                (
                    shard_sizes.get(shard, 0)
                    for shard in range(max(shard_sizes, default=0))
                ),
                initial=0,
            )
        )
        self._folder.publish(
            base_version, {_TABLE: [output_dir]}, {"shard_starts": shard_starts}
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, ids`` for each stored document. ``start`` is its offset in the token stream."""
        return self._segments().mapInArrow(
            _unpack_documents, "doc_id bigint, start bigint, ids array<int>"
        )

    def summarize(self, summary_fn: Callable[[np.ndarray], int]) -> DataFrame:
        """Return ``doc_id, start, n_tokens, summary`` per document, applying ``summary_fn`` to its ids on decode."""

        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _unpack_documents(batches):
                summaries = pa.array(
                    [summary_fn(ids.values.to_numpy()) for ids in batch["ids"]],
                    pa.int64(),
                )
                batch_with_counts = batch.append_column(
                    "n_tokens", batch["ids"].value_lengths().cast(pa.int64())
                )
                yield batch_with_counts.drop_columns("ids").append_column(
                    "summary", summaries
                )

        schema = "doc_id bigint, start bigint, n_tokens bigint, summary bigint"
        return self._segments().mapInArrow(summarize_batches, schema)

    def read_range(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, such as one training sequence, decoding only the blocks needed."""
        segments = self._segments()
        shard_starts = self._folder.latest().notes["shard_starts"]
        # Predicate pushdown uses Parquet statistics to skip the files of all other shards.
        shard_filter = col("shard").between(
            bisect(shard_starts, start) - 1, bisect(shard_starts, stop) - 1
        )
        overlapping_segments = segments.filter(
            shard_filter
            & (col("start") < stop)
            & (col("start") + col("n_tokens") > start)
        )
        chunks = [
            unpack_range(
                row.blocks,
                row.block_starts,
                max(start - row.start, 0),
                min(stop - row.start, row.n_tokens),
            )
            for row in sorted(overlapping_segments.collect(), key=lambda row: row.start)
        ]
        return np.concatenate([np.empty(0, np.uint32), *chunks])

    def _segments(self) -> DataFrame:
        version = self._folder.latest()
        if not version.number:
            raise FileNotFoundError(
                f"no token files have been written to {self._folder.root}"
            )
        shard_start = get(
            array_literal(version.notes["shard_starts"], "bigint"), col("shard")
        )
        return self._folder.scan(version.folders(_TABLE), _SEGMENTS).withColumn(
            "start", shard_start + col("offset")
        )


class _TextEncoder:
    """Encodes an array of texts as an array of token id lists."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            (self._ids(text.as_py()) for text in texts.view(pa.binary())),
            pa.list_(pa.int32()),
        )

    def _ids(self, text: bytes) -> np.ndarray:
        encoded = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoded[0].ids, np.int32)


class _CachedWordEncoder(_TextEncoder):
    """Encodes texts word by word, using a memory-bounded cache of each word's token ids."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._definition = tokenizer_json
        # Words are encoded in newline-delimited batches, so register the newline as a separate token.
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._separator = self._tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._word_ids.nbytes > _CACHED_WORD_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            midpoint = len(self._words) // 2
            self._words, self._word_ids = (
                self._words[:midpoint],
                self._word_ids[:midpoint],
            )
        words = split_words(_detach_punctuation(texts))
        dict_encoded = words.values.dictionary_encode()
        cache_indices = lookup_indices_in_large_table(
            dict_encoded.dictionary, self._words
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, word_batches)]
        )

        ids = self._word_ids.take(cache_indices).take(dict_encoded.indices)
        return build_list_array(
            ids.offsets.to_numpy()[words.offsets.to_numpy()], ids.values
        )

    def check(self) -> None:
        sample = pa.array([" One word,  two\twords;\n\nand: 3 more. Yes! No?"])
        if self(sample) != _TextEncoder(self._definition)(sample):
            raise ValueError(
                "this tokenizer depends on white space, so it cannot encode by word"
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = self._ids(b"\n".join([b"", *words.to_pylist(), b""]))
        separator_positions = np.flatnonzero(ids == self._separator)
        return build_list_array(
            separator_positions - np.arange(len(separator_positions)),
            ids[ids != self._separator],
        )


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and trailing punctuation, which greatly reduces the number of distinct words."""
    encoded = texts.view(pa.binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in encoded])
    punctuation_positions = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    split_positions = punctuation_positions[_IS_LETTER[data[punctuation_positions - 1]]]
    spaced_data = np.insert(data, split_positions, ord(" "))
    offsets = (offsets + np.searchsorted(split_positions, offsets)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(texts),
        [None, pa.py_buffer(offsets), pa.py_buffer(spaced_data)],
    )


def _pack_segments(
    segments: Iterator[pa.RecordBatch], end_id: int, percentile: float
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for segment in segments:
        lengths = segment["ids"].value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(segment["ids"].flatten().to_numpy(), np.cumsum(lengths), end_id)
        blocks, block_starts = pack(ids, percentile)
        yield pa.record_batch(
            {
                "shard": segment["shard"][:1],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": build_list_array([0, len(lengths)], segment["doc_id"]),
                "lengths": [lengths + 1],
                "block_starts": [block_starts.astype(np.int32)],
                "blocks": [blocks],
            }
        )
        offset += len(ids)


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
            ids = unpack_range(
                segment["blocks"].as_py(),
                segment["block_starts"].values.to_numpy(),
                0,
                offsets[-1],
            )
            columns = {
                "start": segment["start"].as_py() + offsets[:-1],
                "ids": build_list_array(offsets, ids.view(np.int32)),
            }
            yield pa.record_batch({"doc_id": segment["doc_ids"].values, **columns})
