import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propmart.llm.recompression import (
    Symbols,
    largest_interior_symbols,
    remove_repeated_passages,
)
from propmart.llm.suffix_index import SuffixIndex, remove_repeated_bytes
from tests.llm.samples import apply_random_edits, table, split_words


def outcome(units, starts, length):
    """Remove the windows at ``starts``; return (size, removed count, removed spans, kept units)."""
    removed_mask = np.zeros(len(units), bool)
    for start in starts:
        removed_mask[start : start + length] = True
    spans = [
        list(span)
        for is_removed, span in groupby(range(len(units)), removed_mask.__getitem__)
        if is_removed
    ]
    kept_units = [
        unit for unit, is_removed in zip(units, removed_mask) if not is_removed
    ]
    return (
        len(units),
        len(units) - len(kept_units),
        [(span[0], span[-1] + 1) for span in spans],
        kept_units,
    )


def without_repeated_bytes(texts, length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(text):
        return (hash(text[i : i + length]) for i in range(len(text) - length + 1))

    counts = Counter(
        window for text in encoded.values() for window in hash_windows(text)
    )
    result = {}
    for doc_id, text in encoded.items():
        starts = [
            i for i, window in enumerate(hash_windows(text)) if counts[window] > 1
        ]
        *stats, kept_bytes = outcome(text, starts, length)
        result[doc_id] = (*stats, bytes(kept_bytes))
    return result


def without_repeated_words(texts, length):
    first_seen, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        starts = [
            i
            for i in range(len(words) - length + 1)
            if first_seen.setdefault(tuple(words[i : i + length]), (doc_id, i))
            != (doc_id, i)
        ]
        *stats, kept_words = outcome(words, starts, length)
        result[doc_id] = (*stats, " ".join(kept_words))
    return result


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: (row[1], row[2], list(map(tuple, row[3])), row[4]) for row in rows}


def test_repeated_bytes_match_brute_force(docs, texts):
    assert collect_by_id(
        remove_repeated_bytes(docs, batches=2)
    ) == without_repeated_bytes(texts, 200)


def test_index_merges_equal_sized_levels_and_can_be_reopened(spark, texts, tmp_path):
    short_texts = [
        (doc_id, text) for doc_id, text in texts.items() if len(text or "") < 5000
    ]
    level_sizes = []
    for batch in range(4):
        index = SuffixIndex(spark, str(tmp_path), min_bytes=40, key_bytes=12, shards=2)
        index.add(table(spark, short_texts[batch::4]))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4]]
    actual = collect_by_id(index.remove_repeats(table(spark, short_texts)))
    assert actual == without_repeated_bytes(dict(short_texts), 40)
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, str(tmp_path))


def test_merged_level_has_unique_keys_in_one_sorted_file_per_shard(spark, tmp_path):
    text = " ".join(f"word{n}" for n in range(200))
    index = SuffixIndex(spark, str(tmp_path), min_bytes=40, key_bytes=24, shards=2)
    for doc_id in range(2):
        index.add(table(spark, [(doc_id, text)]))
    [level_dir] = tmp_path.glob("level-*")
    shards = [
        pq.read_table(file).to_pydict() for file in level_dir.glob("part-*.parquet")
    ]
    assert {copies for shard in shards for copies in shard["copies"]} == {2}
    assert len(shards) == 2
    assert all(shard["key"] == sorted(set(shard["key"])) for shard in shards)


def test_repeated_passages_match_brute_force(docs, texts):
    assert collect_by_id(remove_repeated_passages(docs)) == without_repeated_words(
        texts, 20
    )


@pytest.mark.parametrize("length", [3, 50])
def test_custom_window_lengths_match_brute_force(spark, texts, length):
    short_texts = {
        doc_id: text for doc_id, text in texts.items() if len(text or "") < 5000
    }
    result_df = remove_repeated_passages(table(spark, short_texts.items()), length)
    assert collect_by_id(result_df) == without_repeated_words(short_texts, length)


@settings(max_examples=300)
@given(
    window=st.lists(st.integers(1, 4), min_size=1, max_size=40),
    before=st.lists(st.integers(1, 4), max_size=30),
    after=st.lists(st.integers(1, 4), max_size=30),
)
def test_window_symbol_is_independent_of_context(window, before, after):
    def select_symbol(left, right):
        symbol_ids = np.array(left + window + right, np.uint64)
        symbols = Symbols(
            symbol_ids,
            np.arange(len(symbol_ids)) - len(left),
            symbol_ids.astype(np.int64),
        )
        selected = largest_interior_symbols(symbols, np.array([len(left)]), len(window))
        return [column[0] for column in selected]

    assert select_symbol(before, after) == select_symbol([], [])


def test_removes_within_document_repeats_in_periodic_texts(spark):
    rng, texts = random.Random(3), {}
    for doc_id in range(400):
        period = [f"{doc_id}{rng.choice('abc')}" for _ in range(rng.randint(1, 12))]
        texts[doc_id] = " ".join(
            apply_random_edits(rng, (period * 90)[: rng.randint(15, 90)], doc_id % 3)
        )
    docs = table(spark, texts.items())
    assert collect_by_id(remove_repeated_passages(docs)) == without_repeated_words(
        texts, 20
    )
    assert collect_by_id(
        remove_repeated_bytes(docs, batches=1)
    ) == without_repeated_bytes(texts, 200)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_bytes(no_docs, batches=2).collect() == []
    assert remove_repeated_passages(no_docs).collect() == []
