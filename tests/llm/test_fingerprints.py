import random

import pytest
from xxhash import xxh64_intdigest

from propmart.llm.fingerprints import (
    compare_texts,
    estimate_containment,
    merge_sketches,
    sketch_documents,
)
from tests.llm.samples import prose, table
from tests.support import get_final_plan, create_df


def sketch(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    ]
    hashes = sorted({xxh64_intdigest(shingle, 42) >> 1 for shingle in shingles})
    return [value for value in hashes if value < 2**60] or hashes[:1]


def test_sketches_match_brute_force_without_python_udfs(docs, texts):
    sketches_df = sketch_documents(docs)
    assert sorted(map(tuple, sketches_df.collect())) == [
        (doc_id, sketch(texts[doc_id])) for doc_id in sorted(texts)
    ]
    assert not any(
        name in get_final_plan(sketches_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_containment_detects_excerpt_with_low_resemblance(spark):
    rng = random.Random(6)
    book = prose(rng, 30_000)
    unrelated = prose(rng, 1000)
    pages = [book[5000:7000], book[:1000] + unrelated, unrelated]
    rows = [(" ".join(page), " ".join(book), "old") for page in pages]
    rows += [(None, "", "old"), ("one", "two", "old"), ("One", "one", "old")]
    input_df = create_df(spark, "text STRING, book STRING, text_sketch STRING", rows)
    actual = compare_texts(input_df, "text", ["book"]).collect()
    assert [row.book_containment for row in actual[:4]] == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        None,
    ]
    assert actual[0].book_resemblance == pytest.approx(1 / 15, abs=0.02)
    assert [row.book_resemblance for row in actual[3:]] == [1, 0, 1]


def test_merged_sketch_is_union_of_document_sketches(spark):
    rng = random.Random(9)
    first, second, third = (" ".join(prose(rng, 1500)) for _ in range(3))
    merged_df = merge_sketches(
        sketch_documents(table(spark, [(1, first), (2, second), (3, None)]))
    )
    assert sorted(row.hash for row in merged_df.collect()) == sorted(
        sketch(first) + sketch(second)
    )
    incoming_df = table(
        spark, [(1, f"{first} {second}"), (2, f"{second} {third}"), (3, "")]
    )
    result_df = estimate_containment(sketch_documents(incoming_df), merged_df).select(
        "doc_id", "containment"
    )
    expected = {1: pytest.approx(1, abs=0.02), 2: pytest.approx(0.5, abs=0.1), 3: None}
    assert dict(result_df.collect()) == expected


def test_empty_input_returns_no_sketches(no_docs):
    assert sketch_documents(no_docs).collect() == []
