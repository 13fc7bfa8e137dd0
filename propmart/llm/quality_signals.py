"""Compute the text signals used by quality rules: word, symbol, capital and repetition counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from propmart.llm import arrays
from propmart.llm.tasks import Columns, iter_chunks, map_batches

REPEAT_WINDOW_WORDS = 8

# Byte values counted by each signal. UTF-8 continuation bytes (0x80 to 0xBF) are excluded.
_COUNTED_BYTES = {
    "word_chars": bytes({*range(0x80), *range(0xC0, 0x100)} - {*b" \t\n\v\f\r"}),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
}
SIGNALS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")


def compute_text_signals(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the counts in ``SIGNALS``.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by 8-grams that occur more than once in the text, including the first occurrence.
    """
    passthrough = texts.drop("text")
    passthrough_cols = passthrough.columns

    def compute_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            text = chunk["text"]
            counts = _byte_counts(text) | _line_counts(text) | _word_counts(text)
            yield {name: chunk[name] for name in passthrough_cols} | counts

    schema = ", ".join(
        [passthrough.schema.toDDL(), *(f"{name} BIGINT" for name in SIGNALS)]
    )
    return map_batches(texts, compute_signals, schema)


def _count_flags(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true flags in each text."""
    totals = np.add.reduceat(np.append(flags, False), bounds[:-1], dtype=np.int32)
    return np.where(np.diff(bounds) > 0, totals, 0)


def _byte_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = arrays.flatten_bytes(texts)
    content, counts = data.tobytes(), {}
    for name, byte_values in _COUNTED_BYTES.items():
        flags = content.translate(bytes(byte in byte_values for byte in range(256)))
        counts[name] = _count_flags(np.frombuffer(flags, bool), bounds)
    return counts


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    )
    text_idx = arrays.parent_indices(lines.offsets.to_numpy())[is_nonblank]
    codes = lines.values.dictionary_encode().indices.to_numpy()[is_nonblank]
    n_lines = np.bincount(text_idx, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(text_idx << 32 | codes) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = arrays.split_words(texts)
    length = REPEAT_WINDOW_WORDS
    text_idx = arrays.parent_indices(words.bounds).astype(np.int32)
    covered = np.zeros(len(text_idx), bool)
    if len(text_idx) >= length:
        starts = np.flatnonzero(text_idx[length - 1 :] == text_idx[: 1 - length])
        windows = sliding_window_view(words.codes, length)[starts]
        codes = arrays.factorize_rows(np.column_stack([text_idx[starts], windows]))
        repeat_starts = starts[np.bincount(codes)[codes] > 1]
        for offset in range(length):
            covered[repeat_starts + offset] = True
    return {
        "n_words": np.diff(words.bounds),
        "n_repeat_words": _count_flags(covered, words.bounds),
    }
