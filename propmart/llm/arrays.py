"""Vectorized helpers for processing Arrow batches within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multipliers for the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text i contains ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash per vocabulary entry; unlike codes, hashes match across batches."""
        data, bounds = flatten_bytes(self.vocabulary)
        block_bounds = sizes_to_bounds((np.diff(bounds) + 7) // 8)
        word_ids = parent_indices(block_bounds)
        starts = bounds[word_ids] + 8 * places(block_bounds)
        remaining = (bounds[1:][word_ids] - starts).astype(np.uint64)
        # The shift drops the bytes that belong to the next word.
        blocks = sliding_uint64_view(np.pad(data, (0, 8)))[starts] << 8 * (
            8 - np.minimum(remaining, 8)
        )
        return mix64(
            np.add.reduceat(mix64(blocks ^ mix64(remaining)), block_bounds[:-1])
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    # Splitting an empty string would yield one empty word, whereas null yields none.
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.values.dictionary_encode()
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


class HashedLines(NamedTuple):
    """64-bit word hashes, with line offsets into the hashes and text offsets into the lines."""

    hashes: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray


def hash_lines(texts: pa.Array) -> HashedLines:
    """Hash the words of non-null texts from the byte buffer, without allocating word strings."""
    empty, line_feed = pa.array(["", "\n"], texts.type)
    data, bounds = flatten_bytes(pc.binary_join_element_wise(texts, empty, line_feed))
    in_word = np.concatenate([[False], (data != 0x20) & (data - 0x09 > 4)])
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    windows = sliding_uint64_view(np.pad(data, (0, 8)))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        # The shift drops the bytes past the end of the word.
        return mix64(
            (windows[offsets] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * _MIX_MULTIPLIERS[0]
        )

    hashes = hash_blocks(starts, lengths)
    long_word_ids = np.flatnonzero(lengths > 8)
    block_bounds = sizes_to_bounds((lengths[long_word_ids] - 1) // 8)
    word_ids = long_word_ids[parent_indices(block_bounds)]
    block_offsets = 8 * places(block_bounds) + 8
    tail_hashes = hash_blocks(
        starts[word_ids] + block_offsets, lengths[word_ids] - block_offsets
    )
    hashes[long_word_ids] = mix64(
        hashes[long_word_ids] + segment_sums(tail_hashes, block_bounds)
    )

    line_starts = np.append(0, np.flatnonzero(data == 0x0A) + 1)
    return HashedLines(
        hashes, starts.searchsorted(line_starts), line_starts.searchsorted(bounds)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` at ``bounds`` into an Arrow binary array (zero-copy)."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of each 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened list array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def places(bounds: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment of a flattened list array."""
    return np.arange(bounds[0], bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of unsigned integers, modulo 2**64."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def segment_argsort(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices that sort each segment of uint64 values.

    A direct sort is much faster than an argsort, so each element's segment id, high bits and index
    are packed into one key. Falls back to ``lexsort`` only if the high bits give the wrong order.
    """
    segment_ids = parent_indices(bounds).view(np.uint64)
    segment_bits = len(bounds).bit_length()
    index_bits = len(values).bit_length()
    packed = (
        segment_ids << 64 - segment_bits
        | values >> segment_bits + index_bits << index_bits
    )
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    sorted_values = values[order]
    if (
        (sorted_values[1:] < sorted_values[:-1]) & (segment_ids[1:] == segment_ids[:-1])
    ).any():
        return np.lexsort((values, segment_ids))
    return order


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def as_binary(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to fixed-size binary values."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffer = pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))
    return pa.Array.from_buffers(binary_type, len(matrix), [None, buffer])


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode matrix rows as integers in order of first appearance; equal rows share a code."""
    return as_binary(matrix).dictionary_encode().indices.to_numpy()


def duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Flag repeats of earlier codes. Codes must be assigned in order of first appearance."""
    return ~is_run_start(np.maximum.accumulate(codes))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
