import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from propmart.llm import arrays
from propmart.llm.line_dedup import remove_duplicate_lines
from propmart.llm.line_signatures import PrefixScheme
from tests.llm.samples import COLLIDING_COLUMNS, table, split_words
from tests.support import work_done


def brute_force(texts, threshold):
    seen, result = [], {}
    for doc_id, text in sorted(texts.items()):
        kept_lines = []
        for line in (text or "").split("\n"):
            words = set(split_words(line))
            candidates = (
                other for other in seen if len(words) < 2 * len(other) < 4 * len(words)
            )
            if not any(
                len(words & other) >= threshold * len(words | other)
                for other in candidates
            ):
                kept_lines.append(line)
            seen.append(words)
        result[doc_id] = None if text is None else "\n".join(kept_lines)
    return result


def make_texts_sharing_rarest_words(suffixes):
    """Build one line per suffix, plus a text making suffix words more frequent than the prefix."""
    prefix = [f"rare{n}" for n in range(20)]
    texts = {
        n: " ".join([*prefix, f"own{n}", *suffix]) for n, suffix in enumerate(suffixes)
    }
    common_words = sorted({word for suffix in suffixes for word in suffix})
    return texts | {len(texts): " ".join(common_words * 2 * len(texts))}


def test_edge_cases_match_brute_force_and_preserve_columns(docs, texts):
    result_df = remove_duplicate_lines(docs)
    rows = result_df.collect()
    assert result_df.columns == docs.columns and len(rows) == len(texts)
    assert {row[0]: row[1] for row in rows} == brute_force(texts, Fraction(4, 5))
    assert {row[5:] for row in rows} == {COLLIDING_COLUMNS}


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(51, 100), Fraction(19, 20)]
)
def test_pairs_near_threshold_match_brute_force(spark, threshold):
    """Unique words are the rarest, so they fill the prefix and push shared words to its end."""
    rng, texts = random.Random(1), {}
    for case, num_shared in enumerate(
        [*range(1, 90), *rng.sample(range(90, 700), 30)] * 3
    ):
        shared = [f"shared{case}.{n}" for n in range(num_shared)]
        num_unique = int(num_shared / threshold) - num_shared + rng.choice([0, 0, 1])
        unique = [f"own{case}.{n}" for n in range(num_unique)]
        split = rng.choice([0, num_unique // 2, num_unique])
        texts[case], texts[-1 - case] = " ".join(unique[:split] + shared), " ".join(
            shared + unique[split:]
        )
    result_df = remove_duplicate_lines(table(spark, texts.items()), float(threshold))
    assert dict(result_df.select("doc_id", "text").collect()) == brute_force(
        texts, threshold
    )


@pytest.mark.parametrize("percent", [51, 60, 67, 75, 80, 90, 95, 99, 100])
def test_prefixes_are_long_enough_for_every_pair_of_sizes(percent):
    """Each prefix has enough shared words for its keys, even if all unshared words sort first."""
    scheme = PrefixScheme(Fraction(percent, 100))
    short, long = (sizes + 1 for sizes in np.triu_indices(700))
    min_overlap = -(-(short + long) * percent // (100 + percent))
    short, long, min_overlap = (
        values[min_overlap <= short] for values in (short, long, min_overlap)
    )
    classes = scheme.classes(short)
    prefix_overlap = np.minimum(classes + 1 + scheme.extra_keys(classes), min_overlap)
    for size in (short, long):
        prefix_lengths = [
            np.where(level == classes, prefix, 0)
            for level, prefix in scheme.levels(size)
        ]
        assert (
            np.maximum(*prefix_lengths) >= size - min_overlap + prefix_overlap
        ).all()


def test_matches_against_removed_lines_and_drops_emptied_documents(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e\n"),
        (3, "new\nb c d e\n\nnew"),
        (4, None),
        (5, " "),
    ]
    result_df = remove_duplicate_lines(table(spark, rows), drop_emptied=True).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == {1: "a b c d", 3: "new\n", 4: None, 5: " "}


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_lines(no_docs).collect() == []


def test_lines_are_not_shuffled_individually(spark):
    lines = [" ".join(f"w{line}.{n}" for n in range(8)) for line in range(20_000)]
    texts = {doc_id: "\n".join(lines[doc_id::20]) for doc_id in range(20)}
    duplicates = {20: f"{lines[0]}\nnew", 21: f"{lines[-1]} more\nother"}
    with work_done(spark) as metrics:
        result_df = remove_duplicate_lines(table(spark, (texts | duplicates).items()))
        actual = dict(result_df.select("doc_id", "text").collect())
    assert actual == texts | {20: "new", 21: "other"}
    assert metrics["shuffled"] < len(lines) / 10


def test_near_duplicates_unlike_first_lines_of_group_avoid_quadratic_shuffle(spark):
    leading_suffix, duplicate_suffix = (
        [f"{kind}{n}" for n in range(20)] for kind in ("unlike", "alike")
    )
    shuffle_counts = []
    for num_copies in (300, 1200):
        texts = make_texts_sharing_rarest_words(
            [leading_suffix] * 5 + [duplicate_suffix] * num_copies
        )
        with work_done(spark) as metrics:
            result_df = remove_duplicate_lines(
                table(spark, texts.items()), drop_emptied=True
            )
            actual = dict(result_df.select("doc_id", "text").collect())
        assert actual == {doc_id: texts[doc_id] for doc_id in (0, 5, 5 + num_copies)}
        shuffle_counts.append(metrics["shuffled"])
    assert shuffle_counts[1] < 5 * shuffle_counts[0]


def test_finds_single_match_anywhere_in_large_group(strained):
    rng = random.Random(1)
    words = [f"common{n}" for n in range(80)]
    suffixes = [rng.sample(words, 20) for _ in range(400)]
    suffixes += suffixes[:300]
    rng.shuffle(suffixes)
    texts = make_texts_sharing_rarest_words(suffixes)
    result_df = remove_duplicate_lines(table(strained, texts.items()))
    actual = dict(result_df.select("doc_id", "text").collect())
    assert actual == brute_force(texts, Fraction(4, 5))
    assert list(actual.values()).count("") == 300


@pytest.mark.parametrize(
    "doc_id", [127, 128, -128, -129, 2**15, 2**31, 2**63 - 1, -(2**63)]
)
def test_ids_line_numbers_and_sizes_at_integer_type_boundaries(spark, doc_id):
    words = [f"w{n}" for n in range(127 + doc_id % 2)]
    texts = {0: "\n" * len(words) + " ".join(words), doc_id: " ".join(words[1:])}
    result_df = remove_duplicate_lines(
        table(spark, texts.items()), frequency_slots=10_000
    )
    assert dict(result_df.select("doc_id", "text").collect()) == brute_force(
        texts, Fraction(4, 5)
    )


@pytest.mark.parametrize("percent", [51, 67, 80, 95, 100])
def test_positional_filter_keeps_all_required_keys(spark, percent):
    """The last required key is at its highest position when all unshared words sort first."""
    scheme = PrefixScheme(Fraction(percent, 100))
    sizes_df = spark.range(700**2).selectExpr(
        "id DIV 700 + 1 AS a", "id % 700 + 1 AS b"
    )
    pairs_df = sizes_df.selectExpr("*", *scheme.demands("a", "b")).filter(
        "needed <= least(a, b)"
    )
    pos_a, pos_b = (f"({size} - needed + classes + needed_keys - 1)" for size in "ab")
    assert pairs_df.filter(
        f"NOT ({scheme.leaves_room('a', pos_a, 'b', pos_b)})"
    ).isEmpty()


def test_word_hashes_are_equal_iff_words_are_equal(texts):
    # Synthetic words that differ only in length, null bytes or byte order.
    similar_words = ["\0" * n + "a" * m for n in range(10) for m in range(20)]
    similar_words += [a * 8 + b * 8 + c * 8 for a in "xy" for b in "xy" for c in "xy"]
    inputs = [
        *(text or "" for text in texts.values()),
        *similar_words,
        " ".join(similar_words),
    ]
    hashes, line_offsets, text_offsets = arrays.hash_lines(
        pa.array(["left out", *inputs])[1:]
    )
    lines = [split_words(line) for text in inputs for line in text.split("\n")]
    assert np.diff(text_offsets).tolist() == [text.count("\n") + 1 for text in inputs]
    assert np.diff(line_offsets).tolist() == [len(line) for line in lines]
    words = [word for line in lines for word in line]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@pytest.mark.parametrize("highest", [4, 2**64])
def test_segment_argsort_orders_by_low_and_high_bits(highest):
    values = np.random.default_rng(1).integers(highest, size=500, dtype=np.uint64)
    offsets = np.array([0, 0, 1, 200, 200, 500])
    expected = np.concatenate(
        [np.sort(segment) for segment in np.split(values, offsets)]
    )
    assert (values[arrays.segment_argsort(values, offsets)] == expected).all()
