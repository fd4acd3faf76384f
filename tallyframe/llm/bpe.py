"""Byte-level byte-pair encoding (Sennrich et al., ACL 2016; Radford et al., 2019) using Spark higher-order functions.

A word is encoded by folding over its bytes: each step merges the leftmost pair of lowest rank, looked up in a literal
map. This is expensive, so the corpus's most frequent distinct words are encoded once and broadcast as a lookup
table; the remaining words are encoded inline. Document text is never shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_overlap,
    col,
    concat,
    flatten,
    get,
    least,
    lit,
    raise_error,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
    zip_with,
)

from tallyframe.functions.literals import array_literal
from tallyframe.llm.batches import (
    build_list_array,
    lookup_indices_in_large_table,
    slice_batches,
)
from tallyframe.llm.corpus import select_texts
from tallyframe.llm.vocabulary import count_words, get_frequent_words
from tallyframe.llm.word_splitting import (
    SPLIT_PATTERN,
    split_by_pattern,
    split_standard,
)
from tallyframe.plans.scratch import scratch_scope

# The fold is quadratic in word length. Longer words use a heap-based implementation with identical results.
MAX_FOLD_WORD_BYTES = 512

# Each token in the fold is packed into one integer, so that the minimum is the next to merge. The fields, from high
# to low bits, are the rank of its pair with the next token, the position of its first byte, and its id.
_ID_BITS, _PLACE_BITS = 22, 19
_ID_MASK = 2**_ID_BITS - 1
_PLACE_MASK = (2**_PLACE_BITS - 1) << _ID_BITS
_RANK_SHIFT = _ID_BITS + _PLACE_BITS
# Sentinel used as the rank of an unmergeable pair and as the padding id at both ends of a word.
_NO_TOKEN_ID = _ID_MASK
_SLICE_BYTES = 3 * 1024 * 1024
_EMITTED_BYTES = 512 * 1024


class ByteBpe:
    """A byte-level BPE tokenizer. A token's rank is also its id, and the vocabulary must include all 256 bytes."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if not all(0 <= rank < _NO_TOKEN_ID for rank in ranks.values()):
            raise ValueError(f"ranks must be from 0 to {_NO_TOKEN_ID - 1}")
        self._ranks = dict(ranks)
        self._split = (
            split_standard
            if pattern == SPLIT_PATTERN
            else partial(split_by_pattern, pattern=pattern)
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a tokenizer from a file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, docs: DataFrame, broadcast_words: int = 750_000) -> DataFrame:
        """Return ``doc_id, ids`` for every row, including duplicates and null ids. Null or empty text yields no tokens.

        Each match of the split pattern is a word and is encoded independently; there are no special tokens.
        ``broadcast_words`` limits the size of the frequent-word lookup table and does not affect the result.
        """
        texts_df = select_texts(docs)
        split = self._split
        n_tokens = len(self._ranks)
        lookup_bc = docs.sparkSession.sparkContext.broadcast(
            self._known_words(texts_df, broadcast_words)
        )

        def lookup_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lookup = pa.concat_batches(
                [
                    batch
                    for payload in lookup_bc.value
                    for batch in pa.ipc.open_stream(payload)
                ]
            )
            for batch in slice_batches(batches, _SLICE_BYTES):
                segments, unknown_words = _lookup_known_words(
                    split(batch["text"]), lookup, n_tokens
                )
                result = batch.append_column("stretches", segments).append_column(
                    "unknown", unknown_words
                )
                yield from (
                    chunk.drop_columns("text")
                    for chunk in slice_batches([result], _EMITTED_BYTES)
                )

        segments_df = texts_df.mapInArrow(
            lookup_words,
            "doc_id bigint, stretches array<array<int>>, unknown array<binary>",
        )
        unknown_word_ids = array_append(
            transform("unknown", self.fold_word), array().cast("array<int>")
        )
        interleaved = zip_with(
            "stretches",
            unknown_word_ids,
            lambda segment, word_ids: array(segment, word_ids),
        )
        return segments_df.select("doc_id", flatten(flatten(interleaved)).alias("ids"))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. A null array yields null, and an unknown id raises an error."""
        tokens_by_id = {
            rank: base64.b64encode(token).decode()
            for token, rank in self._ranks.items()
        }
        all_ids = range(max(tokens_by_id) + 1)
        unused_ids = array_literal(
            (token_id for token_id in all_ids if token_id not in tokens_by_id), "int"
        )
        has_unknown = (
            (array_min(ids) < 0)
            | (array_max(ids) >= len(all_ids))
            | arrays_overlap(ids, unused_ids)
        )
        # array_join requires strings but does not validate or alter their bytes, so partial UTF-8 characters are safe.
        tokens = array_literal(map(tokens_by_id.get, all_ids), "binary").cast(
            "array<string>"
        )
        decoded = array_join(
            transform(ids, lambda token_id: get(tokens, token_id)), ""
        ).cast("binary")
        return when(
            has_unknown, raise_error("cannot decode an id outside the vocabulary")
        ).otherwise(decoded)

    def fold_word(self, word: Column) -> Column:
        """Encode one non-empty binary word as token ids. Each merge step looks up only the two pairs it creates."""
        byte_ids = array_literal(
            (self._ranks[bytes([byte])] for byte in range(256)), "bigint"
        )
        initial_ids = transform(
            F.split(F.decode(word, "ISO-8859-1"), ""),
            lambda c: get(byte_ids, F.ascii(c)),
        )
        padding = array(lit(_NO_TOKEN_ID).cast("bigint"))
        padded = concat(padding, initial_ids, padding, padding)
        return _bind_once(
            self._rank_map,
            lambda rank_map: _bind_once(
                padded, lambda ids: _apply_bpe_merges(ids, rank_map)
            ),
        )

    @cached_property
    def _rank_map(self) -> Column:
        """Merge ranks by token pair, stored as one small map per left id because Spark scans maps linearly.

        The merges that form a token do not depend on the surrounding bytes, so it always comes from the same pair.
        """
        ranks_by_left_id: dict[int, dict[int, int]] = {}
        for token, rank in self._ranks.items():
            pair = merge_by_heap(token, self._ranks, min_tokens=2)
            if len(pair) == 2:
                ranks_by_left_id.setdefault(pair[0], {})[pair[1]] = rank
        maps = map(ranks_by_left_id.get, range(max(ranks_by_left_id, default=0) + 1))
        return array_literal(maps, "map<string, int>").cast(
            "array<map<bigint, bigint>>"
        )

    def _known_words(self, texts_df: DataFrame, limit: int) -> list[bytes]:
        """Build the ``word, ids`` lookup table as compressed Arrow batches: vocabulary tokens, then frequent words."""

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"packed": [_serialize_batch(batch)]})
                for batch in batches
            )

        with scratch_scope():
            frequent_df = get_frequent_words(count_words(texts_df, self._split), limit)
            words_df = frequent_df.select("word").repartition(
                texts_df.sparkSession.sparkContext.defaultParallelism
            )
            encoded_df = words_df.withColumn(
                "ids", self.fold_word(col("word"))
            ).mapInArrow(serialize, "packed binary")
            payloads = [bytes(row.packed) for row in encoded_df.collect()]
        vocab_ids = build_list_array(
            np.arange(len(self._ranks) + 1), pa.array(self._ranks.values(), pa.int32())
        )
        return [
            _serialize_batch(
                pa.record_batch({"word": list(self._ranks), "ids": vocab_ids})
            ),
            *payloads,
        ]


def _apply_bpe_merges(ids: Column, rank_map: Column) -> Column:
    def pack_token(position_bits: Column, token_id: Column, next_id: Column) -> Column:
        rank = least(get(rank_map, token_id.cast("int"))[next_id], lit(_NO_TOKEN_ID))
        return shiftleft(rank, _RANK_SHIFT).bitwiseOR(position_bits).bitwiseOR(token_id)

    def merge_at(tokens: Column, pos: Column) -> Column:
        prev_token = get(tokens, pos - 2)
        pair = get(tokens, pos - 1)
        next_token = get(tokens, pos + 1)
        merged_id = shiftright(pair, _RANK_SHIFT)
        updated_tokens = array(
            pack_token(
                prev_token.bitwiseAND(_PLACE_MASK),
                prev_token.bitwiseAND(_ID_MASK),
                merged_id,
            ),
            pack_token(
                pair.bitwiseAND(_PLACE_MASK), merged_id, next_token.bitwiseAND(_ID_MASK)
            ),
        )
        return concat(
            F.slice(tokens, 1, pos - 2),
            updated_tokens,
            F.slice(tokens, pos + 2, size(tokens)),
        )

    def merge_best_pair(tokens: Column, _: Column) -> Column:
        # The leading padding has the lowest position, so it is the minimum exactly when no pair can be merged.
        best_pos = array_position(tokens, array_min(tokens)).cast("int")
        return _bind_once(
            best_pos, lambda pos: when(pos > 1, merge_at(tokens, pos)).otherwise(tokens)
        )

    def pack_initial_token(token_id: Column, index: Column) -> Column:
        return pack_token(
            shiftleft(index.cast("bigint"), _ID_BITS), token_id, get(ids, index + 1)
        )

    def unpack_ids(tokens: Column) -> Column:
        return transform(
            F.slice(tokens, 2, size(tokens) - 2),
            lambda token: token.bitwiseAND(_ID_MASK).cast("int"),
        )

    initial_tokens = transform(F.slice(ids, 1, size(ids) - 1), pack_initial_token)
    return aggregate(
        F.slice(ids, 5, size(ids)), initial_tokens, merge_best_pair, unpack_ids
    )


def merge_by_heap(
    word: bytes, ranks: Mapping[bytes, int], min_tokens: int = 1
) -> list[int]:
    """Apply the same merges as :meth:`ByteBpe.fold_word` in ``O(n log n)``, stopping if only ``min_tokens`` remain."""
    n_bytes = n_tokens = len(word)
    next_start = list(range(1, n_bytes + 2))
    prev_start = list(range(-1, n_bytes))
    heap = [
        (ranks[word[i : i + 2]], i, i + 2)
        for i in range(n_bytes - 1)
        if word[i : i + 2] in ranks
    ]
    heapq.heapify(heap)
    while heap and n_tokens > min_tokens:
        _, start, stop = heapq.heappop(heap)
        middle = next_start[start]
        if middle and next_start[middle] == stop:
            next_start[start], next_start[middle], prev_start[stop] = stop, 0, start
            n_tokens -= 1
            for pair_start, pair_stop in (
                (prev_start[start], stop),
                (start, next_start[stop]),
            ):
                if (
                    pair_start >= 0
                    and pair_stop <= n_bytes
                    and word[pair_start:pair_stop] in ranks
                ):
                    heapq.heappush(
                        heap, (ranks[word[pair_start:pair_stop]], pair_start, pair_stop)
                    )
    return [
        ranks[word[start:stop]]
        for start, stop in enumerate(next_start[:n_bytes])
        if stop
    ]


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    schema = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write(batch.cast(schema))
    return sink.getvalue().to_pybytes()


def _lookup_known_words(
    words: pa.ListArray, lookup: pa.RecordBatch, n_tokens: int
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's segments of resolved token ids and the words between them that still need encoding."""
    dict_encoded = words.values.dictionary_encode()
    indices = lookup_indices_in_large_table(dict_encoded.dictionary, lookup["word"])
    lookup_ids = lookup["ids"]
    needs_heap_merge = (indices < 0) & (
        pc.binary_length(dict_encoded.dictionary).to_numpy() > MAX_FOLD_WORD_BYTES
    )
    if needs_heap_merge.any():
        ranks = dict(
            zip(
                lookup["word"][:n_tokens].to_pylist(),
                lookup_ids[:n_tokens].flatten().to_pylist(),
            )
        )
        merged = [
            merge_by_heap(word, ranks)
            for word in dict_encoded.dictionary.filter(needs_heap_merge).to_pylist()
        ]
        indices[needs_heap_merge] = len(lookup_ids) + np.arange(len(merged))
        lookup_ids = pa.concat_arrays([lookup_ids, pa.array(merged, lookup_ids.type)])

    ids = lookup_ids.take(pa.array(indices, mask=indices < 0)).take(
        dict_encoded.indices
    )
    misses = np.flatnonzero(indices[dict_encoded.indices.to_numpy()] < 0)
    text_starts = words.offsets.to_numpy()
    miss_offsets = np.searchsorted(misses, text_starts)
    segments = build_list_array(
        ids.offsets.to_numpy()[np.sort(np.concatenate([misses, text_starts]))],
        ids.values,
    )
    return build_list_array(
        miss_offsets + np.arange(len(text_starts)), segments
    ), build_list_array(miss_offsets, words.values.take(misses))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a value to a lambda variable, so that it is evaluated once however often ``func`` references it."""
    return get(transform(array(value), func), 0)
