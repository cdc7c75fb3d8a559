"""Encode blocks of texts as token IDs using a ``tokenizers`` definition file."""

import os
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_REMEMBERED_WORDS = 1_000_000
_ENDING_CACHE_SIZE = 10_000
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?)*#$%&"
_PLAIN_WORD_PATTERN = re.compile(
    f"([{_LATIN_LETTERS}]+)([{_TRAILING_PUNCTUATION}]{{0,8}})"
)
# A tokenizer that preserves whitespace, or merges across it, encodes this differently as a whole than word by word.
_WHITESPACE_PROBE = (
    " It is  one of the\tbest,\r\n\r\nin New York's 10 000 \x0b\x0ccafés ! ! "
)
_PLAIN_WORD_PROBES = [
    _LATIN_LETTERS,
    "McÉtoile",
    "etc...",
    *(f"word{mark}" for mark in _TRAILING_PUNCTUATION),
]


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read the tokenizer definition from the file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The definition is serialized with the tasks, so executors do not need a copy of the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Produce the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Two fast paths give a severalfold speedup. Each is enabled only if it matches the tokenizer on probe inputs:

    ``drops_white_space``  a text's IDs are its words' IDs concatenated, so each distinct word is encoded once
    ``splits_off_marks``   Latin-letter words go directly to the model, with trailing punctuation encoded separately
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._ending_ids = lru_cache(_ENDING_CACHE_SIZE)(self._text_ids)
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LATIN_LETTERS
        }
        self.drops_white_space = self._text_ids(_WHITESPACE_PROBE) == sum(
            map(self._text_ids, _WHITESPACE_PROBE.split()), []
        )
        self.splits_off_marks = all(
            self._word_ids(word) == self._text_ids(word) for word in _PLAIN_WORD_PROBES
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets delimiting each text. ``texts`` must not contain nulls."""
        if not self.drops_white_space:
            ids = _encode_texts(texts, self._text_ids)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.LargeListArray:
        # Build the hash table on the block's distinct words, which is cheaper than building it on the cache.
        block_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[block_indices.drop_null().to_numpy()] = np.flatnonzero(
            block_indices.is_valid()
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        new_ids = _encode_texts(
            uncached_words, self._word_ids if self.splits_off_marks else self._text_ids
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, uncached_words]
        ), pa.concat_arrays([self._ids, new_ids])
        ids = self._ids.take(cache_indices)
        if (
            len(self._words) > MAX_REMEMBERED_WORDS
            or self._ids.nbytes > 64 * MAX_REMEMBERED_WORDS
        ):
            self._forget()
        return ids

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        if word_match := _PLAIN_WORD_PATTERN.fullmatch(word):
            letters, punctuation = word_match.groups()
            return [
                token.id for token in self._tokenize(letters.translate(self._spelling))
            ] + self._ending_ids(punctuation)
        return self._text_ids(word)

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer is not None
            else letter
        )


def _encode_texts(
    texts: pa.Array, encode: Callable[[str], list[int]]
) -> pa.LargeListArray:
    ids, offsets = array("I"), array("q", [0])
    for text in texts.to_numpy(zero_copy_only=False):
        ids.fromlist(encode(text))
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
