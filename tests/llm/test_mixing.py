import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from propmart.llm.mixing import assign_cyclic_weights, mix_sources, permute_index
from tests.llm.samples import COLLIDING_COLUMNS, get_source, table, split_words
from tests.support import create_df, collect_sorted


def redistribute_excess(sizes, weights):
    """Compute per-source targets, capping each at 3x its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if scale * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def test_each_source_meets_target_word_count(docs, texts):
    sizes, sampled_counts = Counter(), Counter()
    for doc_id, text in texts.items():
        sizes[get_source(doc_id)] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_excess(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))

    report = (
        mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1])).report().collect()
    )
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        assert (row.size, row.source_size) == (
            len(split_words(texts[row.doc_id])),
            sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_blocks_and_documents_contain_same_words_across_sessions(spark, strained):
    rng = random.Random(8)
    rows = [
        (n, "\n".join(f"{n}.{pos}" for pos in range(rng.randrange(90))))
        for n in range(140)
    ]
    weights = [
        ("web", 1),
        ("books", 9),
        ("books", 1),
        (None, 2),
        ("", 0),
        ("absent", 4),
    ]

    def build_mix(session):
        weights_df = create_df(session, "source STRING, weight INT", weights)
        return mix_sources(
            table(session, rows), weights_df, 0.8, block_words=16, shard_blocks=40
        )

    mix = build_mix(spark)
    blocks = mix.blocks().collect()
    documents = mix.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in documents for word in row.text.split()
    )
    assert max(word_counts.values()) == 3 and {row[5:] for row in documents} == {
        COLLIDING_COLUMNS
    }
    assert word_counts.total() == pytest.approx(
        0.8 * sum(len(text.split()) for _, text in rows), abs=2
    )

    assert sorted(40 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    partial_blocks = Counter(
        (block.source, block.epoch) for block in blocks if len(block.words) != 16
    )
    assert max(partial_blocks.values()) == 1
    for shard in range(len(blocks) // 40):
        assert {block.source for block in blocks if block.shard == shard} == {
            "web",
            "books",
            None,
        }
    assert collect_sorted(
        build_mix(strained).segments.drop("origin")
    ) == collect_sorted(mix.segments.drop("origin"))


def test_permutations_are_bijective_and_differ_by_key(spark):
    cases = [
        (size, key, index)
        for size in (1, 2, 7, 500)
        for key in (0, 1)
        for index in range(size)
    ]
    input_df = create_df(spark, "size BIGINT, key INT, at BIGINT", cases)
    permuted = collect_sorted(
        input_df.withColumn(
            "to", permute_index(F.col("at"), F.col("size"), F.col("key"))
        )
    )
    assert sorted((size, key, target) for size, key, _, target in permuted) == cases
    first, second = (
        [target for size, key, _, target in permuted if (size, key) == (500, k)]
        for k in (0, 1)
    )
    assert sum(a == b for a, b in zip(first, second)) < 10


def test_empty_input_returns_empty_mix(no_docs):
    assert (
        mix_sources(no_docs, assign_cyclic_weights(no_docs, [1])).report().collect()
        == []
    )
