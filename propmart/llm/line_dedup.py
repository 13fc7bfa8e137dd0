"""Remove near-duplicate lines using an exact set-similarity join.

Lines with identical word sets are deduplicated in one shuffle. The rest are joined on keys built
from their rarest words (the prefix filter), pruned by the length, bitmap and positional filters,
and verified against their words. The filters only discard pairs that cannot reach the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propmart.llm import arrays
from propmart.llm.corpus import join_annotations, deduplicate_by_id, select_texts
from propmart.llm.line_signatures import (
    BITMAP_COLUMNS,
    PrefixScheme,
    compute_line_signatures,
    find_shared_prefix_keys,
    with_bitmaps,
    estimate_word_frequencies,
)
from propmart.llm.tasks import (
    Columns,
    iter_chunks,
    map_batches,
    stage_and_free_shuffles,
)
from propmart.llm.text import WORD_PATTERN, let
from propmart.operators.dedup import top_per_group
from propmart.operators.joins import balanced_join
from propmart.operators.reshape import union_all
from propmart.sources.scratch import release_staged

_LINE_COLUMNS = ["doc_id", "line_no"]
_EARLIER_LINE_COLUMNS = ["earlier_doc_id", "earlier_line_no"]
_PAIR_COLUMNS = [*_LINE_COLUMNS, "size", *_EARLIER_LINE_COLUMNS, "earlier_size"]
_POSTING_COLUMNS = [*_LINE_COLUMNS, "size", "position"]

# Each line is first compared with this many of the earliest lines for each of its frequent keys.
_FIRST_WAVE_LINES = 2
# Unmatched lines then probe the full index in waves, with coverage growing by this factor per wave.
_WAVE_GROWTH = 8


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    drop_emptied: bool = False,
    frequency_slots: int = 1 << 20,
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, preserving all other columns of ``docs``.

    Text is split on line feeds. A line is removed if its word set has a Jaccard similarity of at
    least ``threshold`` with an earlier line in the same document or any line in a document with a
    smaller id. Lines are compared with the original input, including lines that are removed. Lines
    without words and null texts are always kept. With ``drop_emptied``, documents that lose all
    their words are dropped. Rows are deduplicated by id, rows with a null id are dropped, and empty
    input produces empty output.

    ``frequency_slots`` is the size in bytes of the broadcast word frequency table.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    docs = deduplicate_by_id(docs)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    duplicates = _find_duplicate_lines(
        select_texts(docs), exact_threshold, frequency_slots
    )
    removed = stage_and_free_shuffles(
        duplicates.groupBy("doc_id").agg(F.collect_list("line_no").alias("removed"))
    )

    def join_retained_lines(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    is_unchanged = F.isnull("removed")
    text = F.col("row.text")
    text = F.when(is_unchanged, text).otherwise(
        let(F.split(text, "\n"), join_retained_lines)
    )
    rows = join_annotations(
        docs.select("doc_id", F.struct("*").alias("row")), removed, "left"
    )
    rows = rows.withColumn("row", F.col("row").withField("text", text))
    if drop_emptied:
        rows = rows.filter(is_unchanged | F.col("row.text").rlike(WORD_PATTERN))
    return rows.select("row.*")


def _find_duplicate_lines(
    texts: DataFrame, threshold: Fraction, frequency_slots: int
) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of each line that is similar to an earlier one."""
    scheme = PrefixScheme(threshold)
    signatures = stage_and_free_shuffles(
        compute_line_signatures(
            texts, estimate_word_frequencies(texts, frequency_slots), scheme
        )
    )
    exact_duplicates = stage_and_free_shuffles(signatures.select(F.inline("copies")))

    positional_filter = scheme.leaves_room(
        "size", "position", "partner.size", "partner.position"
    )
    keys = find_shared_prefix_keys(signatures, scheme).filter(
        f"partner IS NULL OR {positional_filter}"
    )
    keys = stage_and_free_shuffles(
        keys.withColumn("key", F.expr("if(partner IS NULL, key, NULL)"))
    )
    release_staged(signatures)
    rare_hits = stage_and_free_shuffles(
        _aggregate_hits(_orient_pairs(keys.filter("key IS NULL")), scheme)
    )
    frequent_keys = keys.filter("key IS NOT NULL").drop("partner").hint("merge")

    rare_candidates = _filter_candidates(rare_hits, scheme)
    candidate_lines = union_all(
        [frequent_keys.select(*_LINE_COLUMNS), rare_candidates.select(*_LINE_COLUMNS)]
    )
    line_texts = stage_and_free_shuffles(
        with_bitmaps(
            _get_line_texts(
                texts,
                candidate_lines.union(rare_candidates.select(*_EARLIER_LINE_COLUMNS)),
            )
        )
    )
    postings = stage_and_free_shuffles(
        frequent_keys.join(line_texts.drop("line"), _LINE_COLUMNS)
    )
    release_staged(keys)

    # One match is enough to remove a line. In a large cluster of near-duplicates, most lines match
    # one of the earliest, so only the unmatched lines need to probe the full index.
    earliest_postings = top_per_group(
        postings, ["key"], _LINE_COLUMNS, _FIRST_WAVE_LINES, "rank"
    ).drop("rank")
    initial_candidates = _filter_candidates(
        _aggregate_hits(_probe_index(postings, earliest_postings, scheme), scheme),
        scheme,
    )
    matched = stage_and_free_shuffles(
        _verify_candidates(
            rare_candidates.union(initial_candidates).distinct(), line_texts, line_texts
        )
    )

    unmatched = stage_and_free_shuffles(_exclude_matched(postings, [matched]))
    wave_matches = _find_matches_by_wave(
        unmatched, postings, rare_hits, line_texts, scheme
    )
    release_staged(unmatched, postings, rare_hits, line_texts)
    return union_all([exact_duplicates, matched, *wave_matches])


def _find_matches_by_wave(
    probes: DataFrame,
    postings: DataFrame,
    rare_hits: DataFrame,
    line_texts: DataFrame,
    scheme: PrefixScheme,
) -> list[DataFrame]:
    """Return, for each wave of ``postings``, the lines of ``probes`` first matched in that wave.

    Matched lines are excluded from later waves. Lines with many matches exit early, so they
    generate few pairs regardless of cluster size. Unmatched lines are probed in every wave.
    """
    probe_lines = probes.select(*_LINE_COLUMNS).distinct().hint("merge")
    probe_texts = stage_and_free_shuffles(
        line_texts.select(*_LINE_COLUMNS, "line").join(
            probe_lines, _LINE_COLUMNS, "left_semi"
        )
    )
    rare_hits = rare_hits.toDF(*_PAIR_COLUMNS, "rare_keys", "rare_reach")
    matches = []
    for wave_filter in _build_wave_filters(postings):
        hits = _aggregate_hits(
            _probe_index(
                _exclude_matched(probes, matches), postings.filter(wave_filter), scheme
            ),
            scheme,
        )
        # A pair may share both frequent and rare keys, and the filters need all of them.
        hits = hits.join(rare_hits, _PAIR_COLUMNS, "left").selectExpr(
            *_PAIR_COLUMNS,
            "keys + nvl(rare_keys, 0) AS keys",
            "greatest(reach, rare_reach) AS reach",
        )
        candidates = stage_and_free_shuffles(_filter_candidates(hits, scheme))
        matches.append(
            stage_and_free_shuffles(
                _verify_candidates(
                    candidates, probe_texts, line_texts.filter(wave_filter)
                )
            )
        )
        release_staged(candidates)
    release_staged(probe_texts)
    return matches


def _build_wave_filters(postings: DataFrame) -> list[Column]:
    """Build predicates that split the postings by line into exponentially growing waves.

    The first wave holds only a few of the lines for the most frequent key. Lines are assigned by
    hash, so near-duplicates appear in early waves regardless of their position in the corpus.
    """
    max_key_count = (
        postings.groupBy("key").count().selectExpr("nvl(max(count), 1)").first()[0]
    )
    wave_ends = [max_key_count]
    while wave_ends[0] > _WAVE_GROWTH:
        wave_ends.insert(0, wave_ends[0] // _WAVE_GROWTH)
    bucket = F.pmod(F.xxhash64(*_LINE_COLUMNS), F.lit(max_key_count))
    return [bucket.between(start, end - 1) for start, end in pairwise([0, *wave_ends])]


def _exclude_matched(postings: DataFrame, matched: list[DataFrame]) -> DataFrame:
    """Drop the postings of lines that appear in any of the ``matched`` DataFrames."""
    if not matched:
        return postings
    return postings.join(union_all(matched).hint("merge"), _LINE_COLUMNS, "left_anti")


def _orient_pairs(pairs: DataFrame) -> DataFrame:
    """Order each line and its ``partner`` so the earlier one is in the ``earlier_`` columns."""
    is_later = "doc_id > partner.doc_id OR doc_id = partner.doc_id AND line_no > partner.line_no"
    # Drop self-pairs: a word hash collision can give one line the same key twice.
    return pairs.filter(
        "doc_id != partner.doc_id OR line_no != partner.line_no"
    ).selectExpr(
        *(
            f"if({is_later}, {name}, partner.{name}) AS {name}"
            for name in _POSTING_COLUMNS
        ),
        *(
            f"if({is_later}, partner.{name}, {name}) AS earlier_{name}"
            for name in _POSTING_COLUMNS
        ),
    )


def _probe_index(
    probes: DataFrame, index: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Join ``probes`` to earlier lines on ``key``, then apply the bitmap and positional filters."""
    earlier = index.toDF(
        *(name if name == "key" else f"earlier_{name}" for name in index.columns)
    )
    hamming_distance = " + ".join(
        f"bit_count({name} ^ earlier_{name})" for name in BITMAP_COLUMNS
    )
    return (
        balanced_join(probes, earlier.hint("merge"), ["key"])
        .filter(
            "earlier_doc_id < doc_id OR earlier_doc_id = doc_id AND earlier_line_no < line_no"
        )
        .selectExpr("*", *scheme.demands("size", "earlier_size"))
        .filter(f"{hamming_distance} <= size + earlier_size - 2 * needed")
        .filter(
            scheme.leaves_room("size", "position", "earlier_size", "earlier_position")
        )
        .select(*_PAIR_COLUMNS, "position", "earlier_position")
    )


def _aggregate_hits(hits: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Count each line pair's shared ``keys`` and compute ``reach``, an upper bound on its overlap.

    Before its first shared key, a pair has at most one word per class in common. From that key
    onward, the overlap is bounded by the shorter suffix.
    """
    prefix_bound = "least(classes, position, earlier_position)"
    suffix_bound = "least(size - position, earlier_size - earlier_position)"
    return (
        hits.selectExpr("*", *scheme.demands("size", "earlier_size"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.expr("count(*) AS keys"),
            F.expr(f"max({prefix_bound} + {suffix_bound}) AS reach"),
        )
    )


def _filter_candidates(hits: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return the pairs that pass the prefix and positional filters."""
    with_thresholds = hits.selectExpr("*", *scheme.demands("size", "earlier_size"))
    return with_thresholds.filter("keys >= needed_keys AND reach >= needed").select(
        *_PAIR_COLUMNS, "needed"
    )


def _get_line_texts(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up the text of each distinct line in ``lines`` and return it as ``line``."""

    def extract_lines(doc_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda n: F.struct(n.alias("line_no"), doc_lines[n].alias("line"))
        )

    line_nos_by_doc = (
        lines.distinct()
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("wanted"))
    )
    return join_annotations(texts, line_nos_by_doc).select(
        "doc_id", F.inline(let(F.split("text", "\n"), extract_lines))
    )


def _verify_candidates(
    candidates: DataFrame, line_texts: DataFrame, earlier_line_texts: DataFrame
) -> DataFrame:
    """Return the lines that share at least ``needed`` words with one of their candidates.

    Compares the actual words, checking the overlap as an upper bound on the size of their union.
    """

    def filter_by_overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            words = arrays.split_words(chunk["text"])
            row_word_keys = np.sort(
                arrays.parent_indices(words.bounds) << 32 | words.codes
            )
            union_size = np.bincount(
                row_word_keys[arrays.is_run_start(row_word_keys)] >> 32,
                minlength=len(chunk),
            )
            yield {
                name: chunk[name].filter(union_size <= chunk["most"].to_numpy())
                for name in _LINE_COLUMNS
            }

    earlier = earlier_line_texts.select(*_LINE_COLUMNS, "line").toDF(
        *_EARLIER_LINE_COLUMNS, "earlier_line"
    )
    pair_texts = balanced_join(
        candidates, line_texts.select(*_LINE_COLUMNS, "line"), _LINE_COLUMNS
    )
    pair_texts = balanced_join(pair_texts, earlier, _EARLIER_LINE_COLUMNS).selectExpr(
        *_LINE_COLUMNS,
        "concat(line, ' ', earlier_line) AS text",
        "size + earlier_size - needed AS most",
    )
    return map_batches(
        pair_texts, filter_by_overlap, "doc_id BIGINT, line_no INT"
    ).distinct()
