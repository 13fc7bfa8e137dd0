"""Verify and remove duplicate text windows, given candidate anchors.

An *anchor* is a blocking key derived only from a window's content, so identical windows have the
same anchor. A ``RUN_FIELDS`` row describes ``windows`` consecutive windows from ``start`` that
share an anchor, with ``windows`` at most the window length. An *excerpt* is the content needed to
compare these windows. Only excerpts whose anchor occurs more than once are compared, and only with
each other.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import ClassVar

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.llm import arrays
from propmart.llm.corpus import join_annotations
from propmart.llm.tasks import (
    Columns,
    iter_chunks,
    map_batches,
    partition_count,
    stage_and_free_shuffles,
)
from propmart.operators.joins import balanced_join
from propmart.operators.skew import split_by_group_size
from propmart.sources.scratch import release_staged

RUN_FIELDS = "doc_id BIGINT, start INT, windows INT"

_SPAN_SCHEMA = "doc_id BIGINT, start BIGINT, end BIGINT"
_EXCERPTS_IN_MEMORY = 20_000
_MIN_HOT_ANCHOR_ROWS = 1000
_WINDOWS_IN_MEMORY = 1 << 17


@dataclass(frozen=True)
class WindowScheme(ABC):
    """Strategy for deduplicating windows of ``length`` units, optionally keeping the first copy."""

    length: int

    keep_first: ClassVar[bool]
    # Byte offset between consecutive windows in the comparable encoding of a text.
    stride: ClassVar[int]

    @property
    @abstractmethod
    def width(self) -> int:
        """Size of a window in the comparable encoding, in bytes."""

    @abstractmethod
    def comparable(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one value per unit, such that equal windows have equal bytes, and text bounds."""

    @abstractmethod
    def lanes(self, excerpts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of candidate duplicates as row indices and window offsets, in row order."""

    @abstractmethod
    def units(self, text: bytes) -> Sequence:
        """Split a text into units."""

    @abstractmethod
    def text(self, segments: Iterable[Sequence]) -> bytes:
        """Join segments of units into one text."""

    def are_repeats(self, codes: np.ndarray) -> np.ndarray:
        """Flag occurrences to remove, given codes in corpus order numbered by first appearance."""
        return (
            arrays.duplicate_mask(codes)
            if self.keep_first
            else np.bincount(codes)[codes] > 1
        )


def iter_window_blocks(bounds: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Yield the starts of all windows that lie within one text, in blocks to bound task memory."""
    for low in range(0, bounds[-1], _WINDOWS_IN_MEMORY):
        high = min(low + _WINDOWS_IN_MEMORY, bounds[-1])
        text_end = np.repeat(bounds[1:], np.diff(np.clip(bounds, low, high)))
        starts = np.arange(low, high)
        if len(starts := starts[starts + length <= text_end]):
            yield starts


def build_window_runs(
    doc_ids: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
    is_row_start: np.ndarray,
) -> Columns:
    """Group the windows at ``starts`` into ``RUN_FIELDS`` rows, splitting at ``is_row_start``."""
    row_starts = np.flatnonzero(is_row_start)
    text_idx = np.searchsorted(bounds, starts[row_starts], side="right") - 1
    return {
        "doc_id": doc_ids[text_idx],
        "start": starts[row_starts] - bounds[text_idx],
        "windows": np.diff(row_starts, append=len(starts)),
    }


def remove_repeats(
    texts: DataFrame, shared_anchors: DataFrame, scheme: WindowScheme
) -> DataFrame:
    """Remove all duplicate windows from ``texts``.

    ``shared_anchors`` has ``RUN_FIELDS``, a numeric ``anchor`` and any columns that
    ``scheme.lanes`` requires. The result has ``doc_id``, the text's ``size`` and ``n_removed`` in
    units, the maximal removed ``spans`` as ``[start, end)`` ranges, and the ``kept`` bytes.
    """
    excerpts = stage_and_free_shuffles(_extract_excerpts(texts, shared_anchors, scheme))
    repeat_spans = excerpts.filter("is_repeat").selectExpr(
        "doc_id", "bigint(start)", f"start + windows + {scheme.length - 1}L AS end"
    )
    distinct = excerpts.filter("NOT is_copy").drop("is_copy", "is_repeat")
    n_distinct = distinct.count()
    # Limit skew: no anchor may give a task more than twice the average partition's rows.
    max_rows = max(
        2 * n_distinct / partition_count(texts.sparkSession), _MIN_HOT_ANCHOR_ROWS
    )
    regular, skewed = split_by_group_size(distinct, ["anchor"], max_rows)
    repeat_spans = repeat_spans.union(_compare_excerpts(regular, n_distinct, scheme))
    if skewed is not None:
        repeat_spans = repeat_spans.union(_count_windows(skewed, scheme))
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    spans = stage_and_free_shuffles(
        repeat_spans.groupBy("doc_id").agg(sorted_spans.alias("spans"))
    )
    release_staged(excerpts)
    return _remove_spans(join_annotations(texts, spans, "left"), scheme)


def _extract_excerpts(
    texts: DataFrame, anchors: DataFrame, scheme: WindowScheme
) -> DataFrame:
    """Add ``content`` to the distinct rows of ``anchors``.

    Identical excerpts are deduplicated map-side: repeats are flagged (``is_repeat``) and only the
    first copy keeps its content. This greatly shrinks large duplicate groups and periodic texts.
    """
    fields = ["start", *anchors.drop("doc_id", "start").columns]

    def extract_content(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (unsorted.sort_by("doc_id") for unsorted in iter_chunks(batches)):
            values, bounds = scheme.comparable(chunk["text"])
            data, text_idx = (
                values.tobytes(),
                chunk["runs"].value_parent_indices().to_numpy(),
            )
            runs = {
                name: chunk["runs"].flatten().field(name).to_numpy() for name in fields
            }
            runs["doc_id"] = chunk["doc_id"].to_numpy()[text_idx]
            low = (bounds[text_idx] + runs["start"]) * scheme.stride
            high = low + (runs["windows"] - 1) * scheme.stride + scheme.width
            for offset in range(0, len(text_idx), _EXCERPTS_IN_MEMORY):
                rows = slice(offset, offset + _EXCERPTS_IN_MEMORY)
                content = [
                    data[a:b] for a, b in zip(low[rows].tolist(), high[rows].tolist())
                ]
                codes = pa.array(content).dictionary_encode().indices.to_numpy()
                yield {
                    **{name: column[rows] for name, column in runs.items()},
                    "content": pa.array(content, mask=arrays.duplicate_mask(codes)),
                    "is_copy": arrays.duplicate_mask(codes),
                    "is_repeat": scheme.are_repeats(codes),
                }

    sorted_runs = F.sort_array(F.collect_set(F.struct(*fields))).alias("runs")
    schema = (
        f"{anchors.schema.toDDL()}, content BINARY, is_copy BOOLEAN, is_repeat BOOLEAN"
    )
    return map_batches(
        join_annotations(texts, anchors.groupBy("doc_id").agg(sorted_runs)),
        extract_content,
        schema,
    )


def _compare_excerpts(
    excerpts: DataFrame, estimated_rows: int, scheme: WindowScheme
) -> DataFrame:
    """Return each excerpt's duplicate span, if any, for anchors whose rows fit in one task.

    All windows of an excerpt overlap, so its duplicate windows form a single span.
    """

    def find_repeat_spans(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, bounds = arrays.flatten_bytes(bucket["content"].combine_chunks())
        window_view = sliding_window_view(data, scheme.width)
        first = np.full(len(bucket), scheme.length)
        last = np.full(len(bucket), -1)
        for rows, offsets in scheme.lanes(bucket):
            windows = window_view[bounds[rows] + offsets * scheme.stride]
            is_repeat = scheme.are_repeats(arrays.factorize_rows(windows))
            np.minimum.at(first, rows[is_repeat], offsets[is_repeat])
            np.maximum.at(last, rows[is_repeat], offsets[is_repeat])
        start = bucket["start"].to_numpy()
        spans = [bucket["doc_id"], start + first, start + last + scheme.length]
        return pa.table(spans, ["doc_id", "start", "end"]).filter(last >= 0)

    n_buckets = max(
        4 * partition_count(excerpts.sparkSession),
        estimated_rows // _EXCERPTS_IN_MEMORY,
    )
    bucketed = excerpts.withColumn("bucket", F.pmod(F.xxhash64("anchor"), n_buckets))
    return (
        bucketed.drop("anchor")
        .groupBy("bucket")
        .applyInArrow(find_repeat_spans, _SPAN_SCHEMA)
    )


def _count_windows(excerpts: DataFrame, scheme: WindowScheme) -> DataFrame:
    """Return duplicate spans for hot anchors by counting windows per 128-bit SHA-256 prefix."""
    content_sql = f"substring(content, step * {scheme.stride} + 1, {scheme.width})"
    windows = excerpts.selectExpr(
        "*", "explode(sequence(0L, windows - 1)) AS step"
    ).selectExpr(
        f"unhex(left(sha2(concat({content_sql}, binary(string(anchor))), 256), 32)) AS digest",
        "struct(doc_id, start, step) AS place",
    )
    counts = windows.groupBy("digest").agg(
        F.expr("count(*) AS n"), F.min("place").alias("first")
    )
    repeats = balanced_join(windows, counts.filter("n > 1").hint("merge"), ["digest"])
    if scheme.keep_first:
        repeats = repeats.filter("place != first")
    offset_aggs = F.expr("min(place.step) AS low"), F.expr("max(place.step) AS high")
    by_excerpt = repeats.groupBy("place.doc_id", "place.start").agg(*offset_aggs)
    return by_excerpt.selectExpr(
        "doc_id", "start + low", f"start + high + {scheme.length}"
    )


def _remove_spans(texts: DataFrame, scheme: WindowScheme) -> DataFrame:
    """Remove ``spans`` from each text. Spans must be sorted and may overlap."""

    def remove_from_text(text: bytes, spans: Iterable[tuple[int, int]]) -> tuple:
        units = scheme.units(text)
        merged = _merge_spans(spans)
        bounds = [0, *(bound for span in merged for bound in span), len(units)]
        kept_text = scheme.text(
            units[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return len(units), sum(end - start for start, end in merged), merged, kept_text

    def remove_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            spans = zip(
                *(col.to_numpy().tolist() for col in chunk["spans"].flatten().flatten())
            )
            span_counts = chunk["spans"].value_lengths().fill_null(0).to_pylist()
            inputs = zip(chunk["text"].cast(pa.large_binary()).to_pylist(), span_counts)
            rows = [
                remove_from_text(text, islice(spans, n_spans))
                for text, n_spans in inputs
            ]
            columns = zip(("size", "n_removed", "spans", "kept"), map(list, zip(*rows)))
            yield dict(columns, doc_id=chunk["doc_id"])

    spans_field = "spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
    schema = f"doc_id BIGINT, size BIGINT, n_removed BIGINT, {spans_field}, kept BINARY"
    return map_batches(texts, remove_from_batches, schema)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
