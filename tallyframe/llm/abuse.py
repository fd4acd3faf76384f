"""Detect abusive terms in text and score from context whether they are used or only mentioned."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterable, Mapping, Sequence
from math import log1p

from tallyframe.llm.lexicon import FuzzyLexicon

# English cue words indicating that a term targets the reader, or is being reported or discussed as a word.
SECOND_PERSON_WORDS = frozenset("you your yours yourself yourselves u ur".split())
REPORTING_WORDS = frozenset(
    "called calling calls insult quote quoted quoting said says slur term terms word words writes wrote".split()
)
CONTEXT_WORDS = 5
# Multiplier applied to a match's weight per unit of edit distance.
EDIT_DISCOUNT = 0.8

HIT_SCHEMA = "struct<start: int, stop: int, entry: string, edits: int, aimed: double, mentioned: double>"

_WORD = re.compile(r"[^\W_]+(?:[*@$]+[^\W_]+)*")
_QUOTATION = re.compile(
    r"\"[^\"\n]*\"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|‘[^‘’\n]*’|(?<!\w)'[^'\n]*'(?!\w)|(?m:^>.*)"
)
_SENTENCE_END = re.compile(r"[.!?\n]")
_PAGE_CHARACTERS = 2000
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 64


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens, keeping interior masking characters (``*@$``)."""
    return [word.lower() for word in _WORD.findall(text)]


class AbuseMatcher:
    """Fuzzy-matches lexicon entries in text. Words in the ``harmless`` allowlist never match."""

    def __init__(self, entries: Iterable[str], harmless: Iterable[str] = ()) -> None:
        self._lexicon = FuzzyLexicon(entries)
        self._harmless = frozenset(harmless)
        self._clean: set[str] = set()

    def matching_words(self, text: str) -> dict[str, tuple[int, str]]:
        """Map each matching word, as written in the text, to its edit distance and lexicon entry."""
        if len(self._clean) > _WORD_CACHE_SIZE:
            self._clean.clear()
        matches = {}
        for chunk in set(text.split()) - self._clean:
            words = (
                word
                for word in _WORD.findall(chunk)
                if word.lower() not in self._harmless
            )
            chunk_matches = {
                word: match
                for word in words
                if (match := self._lexicon.match(word.lower()))
            }
            if chunk_matches:
                matches |= chunk_matches
            elif len(chunk) <= _MAX_CACHED_WORD_LENGTH:
                self._clean.add(chunk)
        return matches

    def hits(self, text: str) -> list[dict]:
        """Return a :data:`HIT_SCHEMA` record per match: character offsets, entry, edit distance and context scores.

        Both scores range from 0 to 1. ``mentioned`` is 1 inside a quotation, and otherwise decays with distance from
        a preceding reporting word. ``aimed`` decays with distance from a second-person word. Cue words only count
        within the same sentence.
        """
        matches = self.matching_words(text)
        if not matches:
            return []
        words = list(_WORD.finditer(text))
        quote_boundaries = [
            offset
            for quotation in _QUOTATION.finditer(text)
            for offset in quotation.span()
        ]
        hits = []
        for i, word in enumerate(words):
            if word[0] in matches:
                edits, entry = matches[word[0]]
                before = words[max(i - CONTEXT_WORDS, 0) : i][::-1]
                after = words[i + 1 : i + 1 + CONTEXT_WORDS]
                is_quoted = bisect(quote_boundaries, word.start()) % 2
                scores = {
                    "aimed": max(
                        _compute_proximity_score(word, before, SECOND_PERSON_WORDS),
                        _compute_proximity_score(word, after, SECOND_PERSON_WORDS),
                    ),
                    "mentioned": (
                        1.0
                        if is_quoted
                        else _compute_proximity_score(word, before, REPORTING_WORDS)
                    ),
                }
                hits.append(
                    {
                        "start": word.start(),
                        "stop": word.end(),
                        "entry": entry,
                        "edits": edits,
                        **scores,
                    }
                )
        return hits


def evidence(
    hits: Sequence[dict], weights: Mapping[str, float], text_length: int
) -> list[float]:
    """Aggregate a text's hits into a log-scaled feature vector.

    Features, in order: the weight of directly used terms, its misspelled portion, its portion targeting the reader,
    the weight of terms only mentioned, and text length in pages (0 without hits) to account for chance matches.
    """
    used = misspelled = targeted = mentioned = 0.0
    for hit in hits:
        weight = weights[hit["entry"]] * EDIT_DISCOUNT ** hit["edits"]
        usage_weight = weight * (1 - hit["mentioned"])
        used += usage_weight
        misspelled += usage_weight * (hit["edits"] > 0)
        targeted += usage_weight * hit["aimed"]
        mentioned += weight - usage_weight
    length_in_pages = text_length / _PAGE_CHARACTERS if hits else 0.0
    return list(map(log1p, [used, misspelled, targeted, mentioned, length_in_pages]))


def _compute_proximity_score(
    term: re.Match, context_words: list[re.Match], cues: frozenset[str]
) -> float:
    """Score the nearest cue in ``context_words``, which must be ordered by distance from the term.

    An adjacent cue scores 1, minus 0.1 per intervening word. The score is 0 if no cue is in the same sentence.
    """
    for distance, word in enumerate(context_words):
        if word[0].lower() in cues:
            sentence_boundary = _SENTENCE_END.search(
                term.string, *sorted([term.start(), word.start()])
            )
            return 0.0 if sentence_boundary else 1 - distance / 10
    return 0.0
