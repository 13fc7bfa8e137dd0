"""Encode texts as token ids inside a Spark task, using a pretrained tokenizer."""

import os
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from propmart.llm import arrays

# Latin-1 letters, which normalization never combines with adjacent letters.
_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LOWERCASE_LETTERS = frozenset(_LATIN1_LETTERS.lower())
_TRAILING_PUNCTUATION = "!#$%&*,.:;?"
_MAX_CACHED_WORDS = 600_000
# Word-by-word encoding is enabled only if it matches full-text encoding on this probe.
_PROBE_TEXT = (
    "The  quick,\tbrown\nFOX?! It's 1984: naïve ÉTÉ zq. Jumps, over\r\n\n the dog "
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size scales with the vocabulary."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def load_tokenizer(shared: Broadcast) -> Tokenizer:
    """Load the tokenizer from ``broadcast_tokenizer``, single-threaded as a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(shared.value)


class TextEncoder:
    """Encodes texts to the same ids as the wrapped tokenizer, without special tokens.

    If the tokenizer drops whitespace, lowercases and splits off punctuation, a word's ids do not
    depend on its context. Each distinct word is then encoded once, which is several times faster.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = _WordCache(tokenizer)
        probe_ids, _ = self._word_by_word(pa.array([_PROBE_TEXT]))
        self._by_word = b"".join(probe_ids.to_pylist()) == _encode_text(
            tokenizer, _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and per-text offsets."""
        if self._by_word:
            packed_ids, text_offsets = self._word_by_word(texts)
        else:
            encoded = (
                _encode_text(self._tokenizer, text) for text in texts.to_pylist()
            )
            packed_ids = pa.array(encoded, pa.large_binary())
            text_offsets = np.arange(len(texts) + 1)
        data, byte_offsets = arrays.flatten_bytes(packed_ids)
        return data.view(np.uint32), byte_offsets[text_offsets] // 4

    def _word_by_word(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the packed token ids of each word and per-text offsets into the words."""
        vocabulary, word_indices, text_offsets = arrays.split_words(texts)
        word_parts = _split_trailing_punctuation(vocabulary).dictionary_encode()
        packed_ids = map(
            self._words.__getitem__,
            word_parts.dictionary.to_numpy(zero_copy_only=False),
        )
        data, byte_offsets = arrays.flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(word_parts.indices)
        )
        return (
            arrays.split_bytes(data, byte_offsets[::2]).take(word_indices),
            text_offsets,
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: its lowercased Latin-1 letters and trailing punctuation.

    This lets "Word", "word," and "word." share one cache entry. Words that do not fit this pattern
    are returned unchanged, followed by an empty string.
    """
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_latin1_word = pc.match_substring_regex(stripped, f"^[{_LATIN1_LETTERS}]+$")
    # Lowercasing a Latin-1 letter does not change its byte length.
    data, offsets = arrays.flatten_bytes(
        pc.if_else(is_latin1_word, pc.utf8_lower(words), words)
    )
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(
        pc.if_else(is_latin1_word, stripped, words)
    ).to_numpy()
    return arrays.split_bytes(data, split_offsets).view(pa.large_string())


class _WordCache(dict):
    """A cache of packed token ids by word, populated lazily and cleared when full."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): _normalize_letter(tokenizer, letter)
            for letter in _LOWERCASE_LETTERS
        }

    def __missing__(self, word: str) -> bytes:
        """Encode and cache a word. Lowercase Latin-1 words skip the slow preprocessing steps."""
        if _LOWERCASE_LETTERS.issuperset(word):
            ids = _pack_ids(
                [token.id for token in self._merge(word.translate(self._spelling))]
            )
        else:
            ids = _encode_text(self._tokenizer, word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


def _normalize_letter(tokenizer: Tokenizer, letter: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
    if tokenizer.normalizer:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer:
        letter = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )
    return letter


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    )


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()
