"""Compute line signatures for a set-similarity join: size, rarest words and a bitmap.

With words sorted by ascending frequency, two similar lines must share a word in their short
*prefixes*. If each prefix is extended by ``c`` words, they must share ``c + 1``, and when words are
hashed into ``c`` classes, two of those fall into the same class. Pairs of prefix words from the
same class can therefore serve as join keys. This yields about twice as many keys as single words,
but pairs stay selective even in a corpus so large that every word is frequent.

Moving a signature as its own Spark row would cost more than computing it, so signatures are
shuffled and stored in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from propmart.llm import arrays
from propmart.llm.shared_keys import records_with_shared_key
from propmart.llm.tasks import (
    Columns,
    arrow_schema,
    iter_chunks,
    map_batches,
    partition_count,
)

BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")

# Keys shared by at most this many lines are expanded directly into pairs.
_MAX_LINES_TO_PAIR = 4
_SLOTS_PER_ROW = 8192
_WORDS_PER_BUCKET = 1 << 20
_LINES_PER_BLOCK = 64
# Sized so that the working arrays for a chunk of text fit in a core's cache.
_CHUNK_BYTES = 1 << 18

_LINE_SCHEMA = "doc_id BIGINT, line_no INT"
_BLOCK_SCHEMA = "lines BINARY, prefixes BINARY"
_NUMERIC_FIELDS = ("doc_id", "line_no", "size")
_STORAGE_SCHEMA = (
    f"{_BLOCK_SCHEMA}, copies ARRAY<STRUCT<{_LINE_SCHEMA}>>, words BIGINT, "
    + ", ".join(f"highest_{name} BIGINT" for name in _NUMERIC_FIELDS)
)
_ORIGINAL_DTYPE = np.dtype(
    [("doc_id", "i8"), ("line_no", "i4"), ("size", "i4"), ("prefix_size", "i4")]
)
_SIGNATURE_DTYPE = np.dtype(
    [*_ORIGINAL_DTYPE.descr, ("digest", "u8", 2), ("is_copy", "?")]
)


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter parameters (class counts and prefix lengths) for a Jaccard threshold."""

    threshold: Fraction

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a similar line, which is also its minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def classes(self, size: np.ndarray) -> np.ndarray:
        """Return the class count, a power of two near the standard prefix length.

        A pair of lines uses the class count of the shorter line.
        """
        return 1 << np.log2(np.maximum(size - self.least_overlap(size), 1)).astype(
            np.int64
        )

    def extra_keys(self, num_classes: np.ndarray) -> np.ndarray:
        """Return how many keys beyond the first must match, as long lines share some by chance."""
        return (num_classes > 1) + num_classes // 16

    def prefix_length(self, size: np.ndarray, num_classes: np.ndarray) -> np.ndarray:
        """Return the standard prefix length plus one word per class and per extra key.

        The other line must be long enough to have ``num_classes`` classes, and the required
        overlap grows with its length.
        """
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        min_size_for_classes = np.where(
            num_classes > 1,
            -(-num_classes * denominator // max(denominator - numerator, 1)),
            0,
        )
        min_partner_size = np.maximum(self.least_overlap(size), min_size_for_classes)
        overlap = -(-(size + min_partner_size) * numerator // (numerator + denominator))
        return size - overlap + 1 + num_classes + self.extra_keys(num_classes)

    def levels(self, size: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (class count, prefix length) for matching same-size lines, then shorter lines."""
        class_counts = self.classes(size), self.classes(self.least_overlap(size))
        return [
            (num_classes, self.prefix_length(size, num_classes))
            for num_classes in class_counts
        ]

    def demands(self, size: str, other_size: str) -> list[str]:
        """Build SQL expressions for a pair's class count and minimum shared words and keys."""
        num_classes, min_overlap = self._classes_and_words(size, other_size)
        return [
            f"{num_classes} AS classes",
            f"{min_overlap} AS needed",
            "least(1 + int(classes > 1) + classes DIV 16, needed - classes) AS needed_keys",
        ]

    def leaves_room(
        self, size: str, position: str, other_size: str, other_position: str
    ) -> str:
        """Build a SQL predicate that a key is early enough in both lines to be a required key.

        Required keys come from the first shared words: one per class and per required key. All
        other shared words must fit in both suffixes, so this also acts as a length filter.
        """
        num_classes, min_overlap = self._classes_and_words(size, other_size)
        prefix_bound = (
            f"least(17L * {num_classes} DIV 16 + 1, {position}, {other_position})"
        )
        suffix_bound = f"least({size} - {position}, {other_size} - {other_position})"
        return f"{prefix_bound} + {suffix_bound} >= {min_overlap}"

    def _classes_and_words(self, size: str, other_size: str) -> tuple[str, str]:
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        max_unmatched = f"greatest(least({size}, {other_size}) * {denominator - numerator}L DIV {denominator}, 1)"
        min_overlap = f"({numerator}L * ({size} + {other_size}) + {numerator + denominator - 1}) DIV {numerator + denominator}"
        # Add 0.5 so floating-point error cannot round down the logarithm of a power of two.
        return f"shiftleft(1, int(log2({max_unmatched} + 0.5D)))", min_overlap


def estimate_word_frequencies(texts: DataFrame, num_slots: int) -> np.ndarray:
    """Return log-scaled corpus word counts for each of ``num_slots`` hash slots.

    The table size is independent of the vocabulary. Hash collisions inflate counts, which may slow
    the join but never loses a match: any word order is valid as long as all lines use it.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_slots, np.int64)
        for chunk in iter_chunks(batches, chunk_bytes=_CHUNK_BYTES):
            np.add.at(
                counts,
                _hash_to_slot(arrays.hash_lines(chunk["text"]).hashes, num_slots),
                1,
            )
        starts = range(0, num_slots if counts.any() else 0, _SLOTS_PER_ROW)
        rows = (counts[start : start + _SLOTS_PER_ROW] for start in starts)
        rows = [row.astype(np.min_scalar_type(row.max())) for row in rows]
        yield {"first": starts, "uses": [row.tobytes() for row in rows]}

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = 1.0
        for batch in batches:
            length = min(_SLOTS_PER_ROW, num_slots - batch["first"][0].as_py())
            for row in batch["uses"].to_pylist():
                counts += np.frombuffer(row, f"u{len(row) // length}")
        log_counts = (4 * np.log2(counts)).astype(np.uint8)
        yield pa.record_batch(
            {"first": batch["first"][:1], "levels": [log_counts.tobytes()]}
        )

    partial_counts = map_batches(
        texts.select("text"), count_words, "first INT, uses BINARY"
    )
    parts = (
        partial_counts.groupBy("first")
        .applyInArrow(merge_counts, "first INT, levels BINARY")
        .collect()
    )
    return np.frombuffer(
        b"".join(part.levels for part in sorted(parts)) or bytes(num_slots), np.uint8
    )


def compute_line_signatures(
    texts: DataFrame, word_frequencies: np.ndarray, scheme: PrefixScheme
) -> DataFrame:
    """Compute signatures for all lines with at least one word, packed into blocks.

    ``copies`` lists the lines whose word set duplicates an earlier line's, based on a 128-bit
    digest. ``lines`` holds the remaining lines with their ``size`` in distinct words, and
    ``prefixes`` holds 32-bit codes of their rarest words. ``words`` is the sum of the sizes, and
    the ``highest_`` columns bound the magnitude of each numeric field.

    Lines are bucketed by digest. To avoid skew, duplicates within a batch are flagged first and
    bucketed by document instead, so even the most frequent line enters its bucket once per batch.
    """
    broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(word_frequencies)
    estimated_words = int(np.sum(np.exp2(word_frequencies / 4) - 1))
    num_buckets = max(
        4 * partition_count(texts.sparkSession), estimated_words // _WORDS_PER_BUCKET
    )
    output_schema = arrow_schema(_STORAGE_SCHEMA)

    def build_signature_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunks = iter_chunks([batch], chunk_bytes=_CHUNK_BYTES)
            signatures = (
                _compute_chunk_signatures(chunk, broadcast_frequencies.value, scheme)
                for chunk in chunks
            )
            lines, codes = map(np.concatenate, zip(*signatures))
            lines["is_copy"] = _has_earlier_duplicate(lines)
            doc_hashes = arrays.mix64(lines["doc_id"].astype(np.uint64))
            bucket = _hash_to_slot(
                np.where(lines["is_copy"], doc_hashes, lines["digest"][:, 0]),
                num_buckets,
            )
            order = np.argsort(bucket)
            bucket_starts = np.flatnonzero(arrays.is_run_start(bucket[order]))
            blocks = _blocks(lines, codes, order, np.append(bucket_starts, len(order)))
            yield {"bucket": bucket[order[bucket_starts]], **blocks}

    def deduplicate_bucket(bucket: pa.Table) -> pa.Table:
        [batch] = bucket.combine_chunks().to_batches()
        lines, codes = _unpack_blocks(batch, _SIGNATURE_DTYPE)
        is_duplicate = lines["is_copy"] | _has_earlier_duplicate(lines)
        lines = lines[list(_ORIGINAL_DTYPE.names)].astype(_ORIGINAL_DTYPE)
        duplicate_indices = np.flatnonzero(is_duplicate)
        unique_indices = np.flatnonzero(~is_duplicate)
        block_bounds = np.append(np.arange(0, len(lines), _LINES_PER_BLOCK), len(lines))
        duplicate_ids = pa.record_batch(
            {name: lines[name][duplicate_indices] for name in ("doc_id", "line_no")}
        )
        blocks = _blocks(
            lines, codes, unique_indices, unique_indices.searchsorted(block_bounds)
        ) | {
            "copies": pa.ListArray.from_arrays(
                duplicate_indices.searchsorted(block_bounds),
                duplicate_ids.to_struct_array(),
            ),
            "words": np.add.reduceat(
                lines["size"] * ~is_duplicate, block_bounds[:-1], dtype=np.int64
            ),
        }
        for name in _NUMERIC_FIELDS:
            magnitudes = np.maximum(lines[name], ~lines[name], dtype=np.int64)
            blocks[f"highest_{name}"] = np.maximum.reduceat(
                magnitudes, block_bounds[:-1]
            )
        return pa.table(blocks, output_schema)

    bucketed = map_batches(
        texts, build_signature_blocks, f"bucket BIGINT, {_BLOCK_SCHEMA}"
    )
    return bucketed.groupBy("bucket").applyInArrow(deduplicate_bucket, _STORAGE_SCHEMA)


def find_shared_prefix_keys(signatures: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return each ``key`` a line shares with others, and the ``position`` of the key's second word.

    Keys shared by only a few lines are returned as pairs of a line and its ``partner``.
    """

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "prefixes", _CHUNK_BYTES):
            yield from _generate_prefix_keys(
                *_unpack_blocks(chunk, _ORIGINAL_DTYPE), scheme
            )

    blocks = signatures.select("lines", "prefixes")
    total_words, *max_magnitudes = signatures.selectExpr(
        "coalesce(sum(words), 0)",
        *(f"coalesce(max(highest_{name}), 0)" for name in _NUMERIC_FIELDS),
    ).first()
    # Keys dominate the shuffle size, so use the narrowest integer type that fits each field.
    field_types = dict(zip(_NUMERIC_FIELDS, map(_narrowest_type, max_magnitudes)))
    narrow_schema = ", ".join(
        [*map(" ".join, field_types.items()), f"position {field_types['size']}"]
    )
    keys_per_word = 3 * (1 - scheme.threshold)
    shared_keys = records_with_shared_key(
        blocks,
        generate_keys,
        narrow_schema,
        int(keys_per_word * total_words),
        _MAX_LINES_TO_PAIR,
    )
    wide_schema = f"{_LINE_SCHEMA}, size INT, position INT"
    return shared_keys.to(
        StructType.fromDDL(f"key BIGINT, {wide_schema}, partner STRUCT<{wide_schema}>")
    )


def with_bitmaps(line_texts: DataFrame) -> DataFrame:
    """Append ``BITMAP_COLUMNS`` to rows of ``doc_id``, ``line_no`` and ``line``.

    Every line must contain a word. Each distinct word flips one bit, so the Hamming distance
    between two bitmaps is a lower bound on the number of words in which their lines differ.
    """

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "line"):
            hashes, bounds, _ = arrays.hash_lines(chunk["line"])
            hashes, bounds = _deduplicate_words(
                hashes[arrays.segment_argsort(hashes, bounds)], bounds
            )
            bitmap = np.zeros((len(BITMAP_COLUMNS), len(chunk)), np.uint64)
            flat_indices = _hash_to_slot(hashes, len(BITMAP_COLUMNS)) * len(
                chunk
            ) + arrays.parent_indices(bounds)
            np.bitwise_xor.at(
                bitmap.reshape(-1), flat_indices, np.uint64(1) << (hashes & 63)
            )
            input_columns = dict(zip(chunk.column_names, chunk.columns))
            yield input_columns | dict(zip(BITMAP_COLUMNS, bitmap.view(np.int64)))

    bitmap_schema = ", ".join(f"{name} BIGINT" for name in BITMAP_COLUMNS)
    return map_batches(
        line_texts, compute_bitmaps, f"{_LINE_SCHEMA}, line STRING, {bitmap_schema}"
    )


def _narrowest_type(magnitude: int) -> str:
    """Return the smallest Spark integer type that holds ``-1 - magnitude`` to ``magnitude``."""
    types_by_width = {8: "TINYINT", 16: "SMALLINT", 32: "INT", 64: "BIGINT"}
    return next(
        sql_type
        for bits, sql_type in types_by_width.items()
        if magnitude.bit_length() < bits
    )


def _hash_to_slot(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Map hashes uniformly to slots by their low 32 bits, using multiply-shift to avoid division."""
    return ((hashes & 0xFFFFFFFF) * num_slots >> 32).view(np.int64)


def _deduplicate_words(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct word hashes and new bounds. Lines must be sorted and non-empty."""
    is_first = arrays.is_run_start(hashes)
    is_first[bounds[:-1]] = True
    unique_indices = np.flatnonzero(is_first)
    return hashes[unique_indices], unique_indices.searchsorted(bounds)


def _compute_chunk_signatures(
    chunk: pa.RecordBatch, word_frequencies: np.ndarray, scheme: PrefixScheme
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures and concatenated prefix codes of all lines with at least one word."""
    hashes, bounds, doc_bounds = arrays.hash_lines(chunk["text"])
    line_indices = np.flatnonzero(np.diff(bounds))
    bounds = np.append(bounds[line_indices], len(hashes))
    sort_keys = (
        word_frequencies[_hash_to_slot(hashes, len(word_frequencies))].astype("u8")
        << 56
        | hashes >> 8
    )
    hashes, bounds = _deduplicate_words(
        hashes[arrays.segment_argsort(sort_keys, bounds)], bounds
    )

    starts, size = bounds[:-1], np.diff(bounds)
    prefix_size = np.minimum(
        np.maximum(*(length for _, length in scheme.levels(size))), size
    )
    codes = (
        hashes[
            np.repeat(starts, prefix_size)
            + arrays.places(arrays.sizes_to_bounds(prefix_size))
        ]
        >> 24
    )

    lines = np.zeros(len(line_indices), _SIGNATURE_DTYPE)
    lines["doc_id"] = chunk["doc_id"].to_numpy()[
        arrays.parent_indices(doc_bounds)[line_indices]
    ]
    lines["line_no"] = arrays.places(doc_bounds)[line_indices]
    lines["size"], lines["prefix_size"] = size, prefix_size
    lines["digest"].T[:] = [
        np.add.reduceat(lane, starts) for lane in (hashes, arrays.mix64(hashes))
    ]
    return lines, codes.astype(np.uint32)


def _has_earlier_duplicate(lines: np.ndarray) -> np.ndarray:
    """Return a mask of the lines whose digest already occurs in ``lines``, in corpus order."""
    order = np.lexsort((lines["line_no"], lines["doc_id"]))
    is_duplicate = np.empty(len(lines), bool)
    is_duplicate[order] = arrays.duplicate_mask(
        arrays.factorize_rows(lines["digest"].take(order, axis=0))
    )
    return is_duplicate


def _blocks(
    lines: np.ndarray, codes: np.ndarray, indices: np.ndarray, block_bounds: np.ndarray
) -> Columns:
    """Serialize the lines at ``indices`` and their prefixes into blocks split at ``block_bounds``."""
    prefixes = arrays.split_bytes(
        codes, codes.itemsize * arrays.sizes_to_bounds(lines["prefix_size"])
    )
    prefix_bytes, prefix_bounds = arrays.flatten_bytes(prefixes.take(indices))
    return {
        "lines": arrays.split_bytes(
            lines.take(indices).view(np.uint8), lines.itemsize * block_bounds
        ),
        "prefixes": arrays.split_bytes(prefix_bytes, prefix_bounds[block_bounds]),
    }


def _unpack_blocks(
    blocks: pa.RecordBatch, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize blocks into line records and their concatenated prefix codes."""
    lines, codes = (
        arrays.flatten_bytes(blocks[name])[0] for name in ("lines", "prefixes")
    )
    return lines.view(dtype), codes.view(np.uint32)


def _generate_prefix_keys(
    lines: np.ndarray, codes: np.ndarray, scheme: PrefixScheme
) -> Iterator[Columns]:
    """Yield join keys from same-class prefix word pairs, for matching same-size and shorter lines."""
    codes = codes.astype(np.int64)
    size = lines["size"].astype(np.int64)
    bounds = arrays.sizes_to_bounds(lines["prefix_size"])
    line_indices = arrays.parent_indices(bounds)
    position = arrays.places(bounds)
    (fine_classes, fine_prefix_size), (coarse_classes, coarse_prefix_size) = (
        scheme.levels(size)
    )

    # Classes are the low bits of the codes, so a line's own (fine) classes subdivide the coarse
    # classes it uses with shorter lines.
    group = line_indices << 32 | codes & (coarse_classes - 1)[line_indices]
    order = np.argsort(group, kind="stable")
    group = np.append(group[order], -1)
    codes = codes[order]
    position = position[order]
    first = np.arange(len(codes))
    for gap in count(1):
        first = first[group[first + gap] == group[first]]
        if not len(first):
            return
        second, row = first + gap, line_indices[first]
        same_class = (codes[first] ^ codes[second]) & (fine_classes[row] - 1) == 0
        prefix_size = np.maximum(
            same_class * fine_prefix_size[row], coarse_prefix_size[row]
        )
        second = second[position[second] < prefix_size]
        row = line_indices[second]
        yield {
            "key": arrays.mix64(
                (codes[second - gap] << 32 | codes[second]).view(np.uint64)
            ),
            **{name: lines[name][row] for name in _NUMERIC_FIELDS},
            "position": position[second],
        }
