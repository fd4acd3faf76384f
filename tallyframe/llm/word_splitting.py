"""Pre-tokenize texts into words for byte-level BPE. Words are byte strings that concatenate back to their text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex

from tallyframe.llm.batches import build_list_array, lengths_to_offsets, slice_batches

# The GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A character's class is the index of the capture group that matches it.
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITE_SPACE = 1
_SLICE_BYTES = 256 * 1024


def split_by_pattern(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Return all matches of an arbitrary regex in each text."""
    find_all = regex.compile(pattern).findall
    words_per_text = [
        pa.array(find_all(text, concurrent=False), pa.string())
        for text in _decode_texts(texts)
    ]
    return build_list_array(
        lengths_to_offsets([len(words) for words in words_per_text]),
        pa.concat_arrays(words_per_text).view(pa.binary()),
    )


def split_standard(texts: pa.Array) -> pa.ListArray:
    """Return the matches of :data:`SPLIT_PATTERN`, computed several times faster from character class boundaries."""
    class_cache = np.zeros(0x110000, np.uint8)
    batches = slice_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
    return pa.concat_arrays(
        [
            _split_at_class_boundaries(_decode_texts(batch["text"]), class_cache)
            for batch in batches
        ]
    )


def _split_at_class_boundaries(
    texts: list[str], class_cache: np.ndarray
) -> pa.ListArray:
    joined = "".join(texts)
    text_starts = lengths_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer(f"{joined}   ".encode("utf-32-le"), "<u4")
    for code_point in np.unique(
        code_points[class_cache.take(code_points) == 0]
    ).tolist():
        class_cache[code_point] = _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex
    char_classes = class_cache.take(code_points)
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_starts] = True

    is_word_start = is_text_start.copy()
    is_word_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split before the last whitespace character preceding a word. If it is a space, the line above keeps it attached
    # to that word; otherwise it becomes a separate word.
    is_word_start[:-1] |= (
        (char_classes[:-1] == _WHITE_SPACE)
        & (char_classes[1:] != _WHITE_SPACE)
        & ~is_text_start[1:]
    )
    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    data = f"{joined} ".encode()
    word_starts = np.flatnonzero(is_word_start)
    offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
        word_starts
    ].astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return build_list_array(np.searchsorted(word_starts, text_starts), words)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.view(pa.binary()).to_pylist()
    ]
