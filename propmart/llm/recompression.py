"""Deduplicate passages of words using recompression.

Text is compressed in phases. Each phase replaces every run of one symbol with a new symbol, then
repeatedly partitions the alphabet into left and right symbols and merges every left-right pair.
How a symbol is merged depends only on its neighbours, so identical passages compress to identical
symbols except at their boundaries.

A new symbol is identified by a 64-bit hash of what it replaces, which also determines its side.
Hashes are consistent across the corpus without a shared dictionary, so phases need no shuffle.
Each window is keyed by its largest interior symbol, its anchor. Windows whose anchor occurs once
are unique. The others are hashed in full, boundaries included, and compared by hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from propmart.llm import arrays
from propmart.llm.corpus import documents
from propmart.llm.repeats import (
    RUN_FIELDS,
    WindowScheme,
    remove_repeats,
    iter_window_blocks,
    build_window_runs,
)
from propmart.llm.shared_keys import records_with_shared_key
from propmart.llm.tasks import Columns, iter_chunks, stage_and_free_shuffles
from propmart.sources.scratch import release_staged

# Run compression drops both boundary symbols of a window, so do it once per this many pair steps.
_PAIR_STEPS = 8


class Symbols(NamedTuple):
    """Compressed text: each symbol's hash (``name``), first word index and size in bytes."""

    name: np.ndarray
    word: np.ndarray
    weight: np.ndarray

    def merged(self, starts: np.ndarray, hashes: np.ndarray) -> "Symbols":
        """Merge each segment between consecutive ``starts`` into one symbol."""
        return Symbols(hashes, self.word[starts], np.add.reduceat(self.weight, starts))


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove every window of ``window_words`` words that duplicates an earlier window.

    Windows are ordered by document id, then by position. They are compared on the original input,
    before any removal, so the first occurrence is kept. The result has ``doc_id``, ``n_words``,
    ``n_removed``, the maximal removed ``spans`` as word offsets, and the remaining words joined by
    single spaces as ``text``.

    A null text has no words. Rows are deduplicated by id, rows with a null id are dropped, other
    columns are ignored, and empty input produces no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = documents(docs)
    corpus_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    find_anchors = partial(_anchor_symbols, length=window_words)
    estimated_records = corpus_bytes // window_words
    sorted_texts = texts.sortWithinPartitions("doc_id")
    candidates = stage_and_free_shuffles(
        records_with_shared_key(
            sorted_texts, find_anchors, RUN_FIELDS, estimated_records
        ).drop("partner")
    )
    anchors = candidates.withColumnRenamed("key", "anchor")
    deduped = remove_repeats(texts, anchors, _WordWindows(window_words))
    release_staged(candidates)
    return deduped.selectExpr(
        "doc_id", "size AS n_words", "n_removed", "spans", "string(kept) AS text"
    )


class _WordWindows(WindowScheme):
    """Word windows compared by hash, keeping the first occurrence of each duplicate."""

    keep_first, stride, width = True, 8, 8

    def comparable(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash the window starting at each word by prefix doubling. Also return the text bounds."""
        words = arrays.split_words(texts)
        hashes = words.vocabulary_hashes()[words.codes]
        prefix_len = 1
        while prefix_len < self.length:
            step = min(prefix_len, self.length - prefix_len)
            hashes = _hash_pair(hashes[:-step], hashes[step:])
            prefix_len = prefix_len + step
        return hashes, words.bounds

    def lanes(self, excerpts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bounds = arrays.sizes_to_bounds(excerpts["windows"].to_numpy())
        yield arrays.parent_indices(bounds), arrays.places(bounds)

    def units(self, text: bytes) -> list[bytes]:
        return text.split()

    def text(self, segments: Iterable[list[bytes]]) -> bytes:
        return b" ".join(chain.from_iterable(segments))


def _anchor_symbols(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Yield runs of consecutive windows, keyed by the hash of their anchor symbol."""
    for chunk in iter_chunks(batches):
        words = arrays.split_words(chunk["text"])
        hashes = words.vocabulary_hashes()
        weights = pc.binary_length(words.vocabulary).to_numpy().astype(np.int64)
        for starts in iter_window_blocks(words.bounds, length):
            codes = words.codes[starts[0] : starts[-1] + length]
            symbols = Symbols(hashes[codes], np.arange(len(codes)), weights[codes])
            anchors = largest_interior_symbols(symbols, starts - starts[0], length)
            is_row_start = _mark_row_starts(starts, anchors, length)
            rows = build_window_runs(
                chunk["doc_id"].to_numpy(), words.bounds, starts, is_row_start
            )
            yield {"key": anchors.name[is_row_start], **rows}


def _mark_row_starts(starts: np.ndarray, anchors: Symbols, length: int) -> np.ndarray:
    """Return a mask of the windows that start a new row.

    Up to ``length`` consecutive windows with the same anchor hash share a row, so periodic text
    produces few rows. A second occurrence of the anchor among them starts another row, so that the
    hash is detected as a duplicate.
    """
    after_gap = arrays.is_run_start(starts - np.arange(len(starts)))
    run_bounds = np.append(
        np.flatnonzero(arrays.is_run_start(anchors.name) | after_gap), len(starts)
    )
    is_new_occurrence = arrays.is_run_start(anchors.word)
    occurrence = np.cumsum(is_new_occurrence)
    occurrence -= np.repeat(occurrence[run_bounds[:-1]], np.diff(run_bounds))
    return (arrays.places(run_bounds) % length == 0) | (
        is_new_occurrence & (occurrence == 1)
    )


def largest_interior_symbols(
    symbols: Symbols, starts: np.ndarray, length: int
) -> Symbols:
    """Return each window's largest symbol, in bytes, that is independent of the surrounding text.

    A window's interior is the symbol range ``[low, high)``. Each step trims the boundary symbols
    that could have merged with a neighbour outside the window, until the range is empty.
    """
    best = Symbols(*(column[starts] for column in symbols))
    window_idx = np.arange(len(starts))
    low = starts
    high = starts + length
    for step in count():
        if step % _PAIR_STEPS == 0:
            symbols, index_map = _compress_runs(symbols)
            low = index_map[low] + 1
            high = index_map[high - 1]
            is_active = low < high
            window_idx = window_idx[is_active]
            low = low[is_active]
            high = high[is_active]

        is_left = arrays.mix64(symbols.name + step) & 1 == 1
        symbols, index_map = _compress_pairs(symbols, is_left)
        low = index_map[low] + ~is_left[low]
        high = index_map[high - 1] + ~is_left[high - 1]
        is_active = low < high
        window_idx = window_idx[is_active]
        low = low[is_active]
        high = high[is_active]
        if not len(window_idx):
            break

        sort_keys = np.append(symbols.weight << 32 | np.arange(len(symbols.weight)), 0)
        max_keys = np.maximum.reduceat(sort_keys, np.stack([low, high], 1).ravel())[::2]
        is_larger = max_keys >> 32 > best.weight[window_idx]
        update_idx = window_idx[is_larger]
        symbol_idx = max_keys[is_larger] & 0xFFFFFFFF
        for best_column, column in zip(best, symbols):
            best_column[update_idx] = column[symbol_idx]
    return best


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge each run of identical symbols. Also return the old-to-new index mapping."""
    is_start = arrays.is_run_start(symbols.name)
    starts = np.flatnonzero(is_start)
    hashes = symbols.name[starts]
    sizes = np.diff(starts, append=len(is_start)).astype(np.uint64)
    is_run = sizes > 1
    hashes[is_run] = _hash_pair(hashes[is_run], sizes[is_run])
    return symbols.merged(starts, hashes), np.cumsum(is_start) - 1


def _compress_pairs(
    symbols: Symbols, is_left: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair. Also return the old-to-new index mapping."""
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    hashes = symbols.name.copy()
    is_start = np.ones(len(is_left), bool)
    hashes[pair_starts] = _hash_pair(hashes[pair_starts], hashes[pair_starts + 1])
    is_start[pair_starts + 1] = False
    return (
        symbols.merged(np.flatnonzero(is_start), hashes[is_start]),
        np.cumsum(is_start) - 1,
    )


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return arrays.mix64(arrays.mix64(first) + second)
