"""Loads Hugging Face `tokenizers` on executors and encodes texts with a per-word cache."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from itertools import accumulate, cycle
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.frames import sanitize_utf8

ID_TYPE = np.dtype("<u4")

# The first words seen are mostly the frequent ones. A larger cache costs more in lookups than it
# saves.
_CACHED_WORDS = 120_000
_WORDS_PER_CALL = 256

# A whitespace-insensitive tokenizer produces the same ids for this text whole or word by word.
_PROBE_TEXT = " It's  a\ttest,\n\nof 123 naïve words . "

# Most words consist of Latin letters with optional trailing punctuation.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", "".join(map(chr, range(256)))))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Read a tokenizer definition. It is shipped with the job, so executors need no local copy."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes texts as packed `ID_TYPE` token ids, without adding special tokens.

    If the tokenizer ignores whitespace, each distinct word is encoded once and cached, which is
    several times faster. Otherwise texts are encoded whole. Alphabetic words also bypass the
    normalizer and pre-tokenizer, provided those process them character by character.
    """

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._by_word = self._encode(_PROBE_TEXT) == b"".join(
            map(self._encode, _PROBE_TEXT.split())
        )
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self._spelling = {ord(letter): self._spelled(letter) for letter in _LETTERS}
        self._has_shortcut = self._by_word and self._spells_plainly()

    def __call__(self, texts: pa.Array) -> list[bytes]:
        texts = sanitize_utf8(texts)
        if not self._by_word:
            return [self._encode(text) for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._of_words(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _spells_plainly(self) -> bool:
        """Check whether alphabetic words are lowercased and encoded separately from punctuation."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        words = [_LETTERS, _LETTERS[::-1], *_LETTERS]
        model_ids = self._by_model(
            pc.utf8_lower(pa.array(words)).to_pylist()
        ).to_pylist()
        return all(
            token.lstrip(_LETTERS).rstrip(punctuation) for token in added_tokens
        ) and all(
            ids + self._encode(suffix) == self._encode(word + suffix)
            for word, ids, punct_char in zip(words, model_ids, cycle(punctuation))
            for suffix in ("", punct_char, punctuation)
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Return token ids per word. The fast path looks up letters and punctuation separately."""
        if not self._has_shortcut:
            return self._remembered(words)
        stripped = pc.ascii_rtrim(words, punctuation)
        is_alpha = _is_alphabetic(stripped)
        base_words = pc.if_else(is_alpha, pc.utf8_lower(stripped), words)
        suffixes = pc.if_else(is_alpha, pc.utf8_ltrim(words, _LETTERS), "")
        ids = self._remembered(pa.concat_arrays([suffixes, base_words]))
        return pc.binary_join_element_wise(ids[len(words) :], ids[: len(words)], b"")

    def _remembered(self, words: pa.Array) -> pa.Array:
        cached_words = self._known[:_CACHED_WORDS]
        cached_ids = self._known_ids[:_CACHED_WORDS]
        all_words = pa.concat_arrays([cached_words, words]).dictionary_encode()
        self._known = all_words.dictionary
        self._known_ids = pa.concat_arrays(
            [cached_ids, self._learned(self._known[len(cached_words) :])]
        )
        return self._known_ids.take(all_words.indices[len(cached_words) :])

    def _learned(self, words: pa.Array) -> pa.Array:
        use_fast_path = _is_alphabetic(words) & self._has_shortcut
        strings = words.to_numpy(zero_copy_only=False)
        chunks = [pa.array([], pa.binary())]
        for encode, mask in (
            (self._by_tokenizer, ~use_fast_path),
            (self._by_model, use_fast_path),
        ):
            selected_words = strings[mask].tolist()
            starts = range(0, len(selected_words), _WORDS_PER_CALL)
            chunks += [
                encode(selected_words[start : start + _WORDS_PER_CALL])
                for start in starts
            ]
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(use_fast_path, kind="stable"))
        )

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, ID_TYPE).tobytes()

    def _spelled(self, letter: str) -> str:
        """Return the pre-tokenized form of `letter`, as passed to the tokenizer's model."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        parts = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer
            else [(letter, None)]
        )
        return "".join(part for part, _ in parts)

    def _by_model(self, words: list[str]) -> pa.Array:
        """Encode alphabetic `words` directly, bypassing the normalizer and pre-tokenizer."""
        pre_tokens = " ".join(words).translate(self._spelling).split(" ")
        token_lists = list(map(self._tokenizer.model.tokenize, pre_tokens))
        ids = [token.id for tokens in token_lists for token in tokens]
        return _slice_ids(ids, list(accumulate(map(len, token_lists), initial=0)))

    def _by_tokenizer(self, words: list[str]) -> pa.Array:
        """Encode `words` in one call, then split the ids by word using the token offsets."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = list(accumulate((len(word) + 1 for word in words), initial=0))
        bounds = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        return _slice_ids(encoding.ids, bounds)


def _is_alphabetic(words: pa.Array) -> np.ndarray:
    return pc.binary_length(pc.utf8_ltrim(words, _LETTERS)).to_numpy() == 0


def _slice_ids(ids: Sequence[int], bounds: Sequence[int]) -> pa.Array:
    """Pack `ids` into a binary array with one element per pair of consecutive `bounds`."""
    offsets = np.array(bounds, np.int32) * ID_TYPE.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.array(ids, ID_TYPE))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
