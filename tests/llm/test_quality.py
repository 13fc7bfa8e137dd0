import math
import random
from collections import Counter

import pytest

from propmart.llm.quality import (
    binomial_upper_bound,
    drop_low_quality,
    evaluate_documents,
)
from tests.llm.samples import prose, split_words
from tests.support import create_df, collect_sorted

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def compute_base_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    num_repeated = len({start + offset for start in starts for offset in range(8)})
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_falls_back_to_base_rules_without_labels(strained, docs, texts):
    labels_df = create_df(strained, LABELS_SCHEMA, [(None, 1), (min(texts), None)])
    verdicts_df = evaluate_documents(docs, labels_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
    )
    expected = [
        (doc_id, *compute_base_signals(text)) for doc_id, text in sorted(texts.items())
    ]
    assert collect_sorted(verdicts_df) == [(*row, not row[-1]) for row in expected]


def test_per_stratum_thresholds_satisfy_risk_bound(spark):
    """Good code has the same symbol rate as bad prose. One stratum has too few labels to calibrate."""
    rng = random.Random(4)
    rows = []
    labels = []
    ground_truth = {}
    symbol_rates = {
        "prose": (0.01, 0.4),
        None: (0.01, 0.4),
        "code": (0.4, 1),
        "rare": (0.01, 0.4),
    }
    for lang, (good_rate, bad_rate) in symbol_rates.items():
        for _ in range(60 if lang == "rare" else 1000):
            doc_id, is_good = len(rows), rng.random() < 0.8
            symbol_mask = [
                rng.random() < (good_rate if is_good else bad_rate) for _ in range(60)
            ]
            text = " ".join(
                word + "#" * has_symbol
                for word, has_symbol in zip(prose(rng, 60), symbol_mask)
            )
            rows.append((doc_id, text, lang))
            ground_truth[doc_id] = is_good
            labels += [(doc_id, int(is_good))] * 2 * (doc_id % 2)
    docs = create_df(spark, "doc_id BIGINT, text STRING, lang STRING", rows)
    verdicts = (
        evaluate_documents(docs, create_df(spark, LABELS_SCHEMA, labels))
        .filter("doc_id % 2 = 0")
        .collect()
    )

    assert all(
        row.kept and row.risk_bound is None for row in verdicts if row.stratum == "rare"
    )
    for lang in ("prose", None, "code"):
        confusion = Counter(
            (ground_truth[row.doc_id], row.kept)
            for row in verdicts
            if row.stratum == lang
        )
        [bound] = {row.risk_bound for row in verdicts if row.stratum == lang}
        assert (
            confusion[True, False] / (confusion[True, False] + confusion[True, True])
            <= bound
            <= 0.05
        )
        assert confusion[False, False] >= 20 * confusion[False, True]


@pytest.mark.parametrize(("events", "trials"), [(0, 1), (0, 59), (3, 100), (40, 500)])
def test_binomial_upper_bound_is_exact(events, trials):
    rate = binomial_upper_bound(events, trials, 0.01)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert sum(terms) == pytest.approx(0.01)


def test_binomial_upper_bound_is_one_for_zero_trials():
    assert binomial_upper_bound(0, 0, 0.05) == 1


def test_empty_input_returns_no_rows(spark, no_docs):
    filtered_df = drop_low_quality(no_docs, create_df(spark, LABELS_SCHEMA, []))
    assert filtered_df.columns == no_docs.columns and filtered_df.collect() == []
