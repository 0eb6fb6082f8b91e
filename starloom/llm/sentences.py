"""Splits a batch of texts into sentences of normalized words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.frames import positions_in_runs, sanitize_utf8

# Longer sentences are split, so that unpunctuated text cannot dilute a single word's signal.
MAX_SENTENCE_WORDS = 32

# Runs of at least this many single letters are merged into one word.
_MIN_LETTER_RUN = 4


@dataclass(frozen=True)
class Sentences:
    """A dictionary-encoded batch of sentences.

    `words` holds indices into `vocabulary`. Sentence i starts at word offset `starts[i]` and
    belongs to text `texts[i]`.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each sentence."""
        return np.diff(self.starts, append=len(self.words))

    def without_repeats(self) -> Sentences:
        """Deduplicate the words within each sentence. Word order is not preserved."""
        vocab_size = len(self.vocabulary)
        pairs = np.sort(
            np.repeat(np.arange(len(self.starts)) * vocab_size, self.lengths)
            + self.words
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        starts = np.searchsorted(pairs, np.arange(len(self.starts)) * vocab_size)
        return Sentences(self.vocabulary, pairs % vocab_size, starts, self.texts)

    def reduce(self, operation: np.ufunc, word_values: np.ndarray) -> np.ndarray:
        """Aggregate `word_values`, indexed by vocabulary word, over each sentence."""
        return operation.reduceat(word_values[self.words], self.starts, axis=0)

    def strings(self) -> pa.Array:
        """Return each sentence as a string of space-separated words."""
        offsets = np.append(self.starts, len(self.words)).astype(np.int32)
        word_lists = pa.ListArray.from_arrays(offsets, self.vocabulary.take(self.words))
        return pc.binary_join(word_lists, " ")


def split_sentences(texts: pa.Array) -> Sentences:
    """Split `texts` into sentences at line breaks and after words ending in terminal punctuation.

    Words are lowercased and stripped of non-alphanumeric characters, which undoes obfuscation by
    inserted symbols.
    """
    token_lists = pc.utf8_split_whitespace(
        pc.replace_substring(sanitize_utf8(texts), "\n", " . ")
    )
    tokens = token_lists.flatten().dictionary_encode()
    is_terminator = pc.match_substring_regex(
        tokens.dictionary, r"""[.!?。！？]["')\]]*$"""
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pN]+", ""
    )
    normalized = normalized.dictionary_encode()
    vocabulary = normalized.dictionary
    indices = tokens.indices.to_numpy()
    words = normalized.indices.to_numpy()[indices]
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), token_lists.value_lengths()
    )
    ends_sentence = is_terminator.to_numpy(zero_copy_only=False)[indices]
    sentence_ids = np.cumsum(ends_sentence, dtype=np.int32) - ends_sentence + text_ids

    lengths = pc.utf8_length(vocabulary).to_numpy()[words]
    letter_indices, run_positions = _find_single_letter_runs(
        np.flatnonzero(lengths == 1), text_ids
    )
    offsets = np.append(np.flatnonzero(run_positions == 0), len(run_positions)).astype(
        np.int32
    )
    merged_words = pc.binary_join(
        pa.ListArray.from_arrays(offsets, vocabulary.take(words[letter_indices])), ""
    )
    words[letter_indices[run_positions == 0]] = len(vocabulary) + np.arange(
        len(merged_words)
    )
    lengths[letter_indices[run_positions > 0]] = 0

    words = words[lengths > 0]
    sentence_ids = sentence_ids[lengths > 0]
    text_ids = text_ids[lengths > 0]
    starts = np.flatnonzero(positions_in_runs(sentence_ids) % MAX_SENTENCE_WORDS == 0)
    return Sentences(
        pa.concat_arrays([vocabulary, merged_words]), words, starts, text_ids[starts]
    )


def _find_single_letter_runs(
    letter_indices: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `letter_indices` that belong to long runs, and their positions within each run."""
    run_keys = (
        letter_indices - np.arange(len(letter_indices)) + text_ids[letter_indices]
    )
    _, run_ids, run_lengths = np.unique(
        run_keys, return_inverse=True, return_counts=True
    )
    in_long_run = run_lengths[run_ids] >= _MIN_LETTER_RUN
    return letter_indices[in_long_run], positions_in_runs(run_keys[in_long_run])
