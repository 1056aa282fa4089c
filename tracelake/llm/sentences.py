"""Tokenization of text batches into sentences of normalized words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer sentences are split so that unpunctuated text does not dilute individual words.
_MAX_SENTENCE_WORDS = 32

# Minimum number of consecutive single-character tokens that are joined into one word.
_MIN_SPELLED_LETTERS = 3


class TokenizedSentences(NamedTuple):
    """The vocabulary, each token's word and sentence index, and each sentence's text index."""

    words: np.ndarray
    word_no: np.ndarray
    sentence_no: np.ndarray
    text_no: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values over each sentence."""
        return np.bincount(
            self.sentence_no, word_values[self.word_no], len(self.text_no)
        )


def split_sentences(texts: pa.Array) -> TokenizedSentences:
    """Split each text into one or more sentences of lowercase words without punctuation."""
    token_lists = pc.utf8_split_whitespace(
        pc.replace_substring(texts.fill_null(""), "\n", ". ")
    )
    tokens = token_lists.flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    text_ids = pc.list_parent_indices(token_lists).to_numpy()
    is_text_start = np.diff(text_ids, prepend=-1) > 0

    is_sentence_end = pc.match_substring_regex(tokens.dictionary, r"[.!?]$").to_numpy(
        False
    )[token_ids]
    positions = np.arange(len(token_ids))
    start_positions = np.maximum.accumulate(
        positions * (is_text_start | np.roll(is_sentence_end, 1))
    )
    is_sentence_start = (positions - start_positions) % _MAX_SENTENCE_WORDS == 0

    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+", ""
    )
    normalized, token_ids = _join_spelled_words(normalized, token_ids, is_text_start)
    words = normalized.dictionary_encode()
    word_ids = words.indices.to_numpy()[token_ids]
    sentence_ids = np.cumsum(is_sentence_start) - 1
    return TokenizedSentences(
        words.dictionary.to_numpy(False),
        word_ids,
        sentence_ids,
        text_ids[is_sentence_start],
    )


def _join_spelled_words(
    words: pa.Array, word_ids: np.ndarray, is_text_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first token of each run of spaced-out letters with the joined word."""
    letter_positions = np.flatnonzero((pc.utf8_length(words).to_numpy() == 1)[word_ids])
    run_starts = np.flatnonzero(
        (np.diff(letter_positions, prepend=-2) > 1) | is_text_start[letter_positions]
    )
    offsets = np.append(run_starts, len(letter_positions)).astype(np.int32)
    is_word = np.diff(offsets) >= _MIN_SPELLED_LETTERS
    runs = pa.ListArray.from_arrays(
        offsets, words.take(word_ids[letter_positions])
    ).filter(is_word)
    word_ids = word_ids.copy()
    word_ids[letter_positions[run_starts[is_word]]] = len(words) + np.arange(len(runs))
    return pa.concat_arrays([words, pc.binary_join(runs, "")]), word_ids
