"""Test near-duplicate text detection against a brute-force pairwise comparison."""

import random
from itertools import combinations, product

import pytest

from propmart.operators.similarity import find_near_duplicates
from tests.support import create_df, collect_sorted


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def misspell(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "e", "é", "🏠", " "])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    # Synthetic street names with random typos.
    names = ["rue de la paix", "rue de la mer", "allée des pins", "quai"]
    return {
        "short": {
            "".join(word) for size in range(1, 7) for word in product("ab", repeat=size)
        },
        "streets": {misspell(rng, rng.choice(names)) for _ in range(220)},
        "alone": {"rue de la paix"},
    }


@pytest.fixture(scope="module")
def expected(groups):
    return sorted(
        (group, a, b, distance)
        for group, texts in groups.items()
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= 2
    )


@pytest.mark.parametrize("crowd_size", [0, 6, 1000])
def test_candidate_filters_find_all_pairs_separately_and_combined(
    spark, groups, expected, crowd_size
):
    rows = [(group, text) for group, texts in groups.items() for text in texts]
    texts_df = create_df(spark, "place STRING, name STRING", rows)
    assert (
        collect_sorted(find_near_duplicates(texts_df, ["place"], "name", crowd_size))
        == expected
    )
