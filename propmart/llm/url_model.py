"""Classify URLs as accepted or rejected using two character-level language models.

Each class gets a variable-order Markov model with Witten-Bell smoothing. N-grams are never pruned,
and each prediction uses the longest context the model has seen. A URL is scored by its
log-likelihood ratio per character, and Platt scaling fitted on holdout URLs converts that score to
a probability.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propmart.llm.tasks import partition_count, stage_and_free_shuffles
from propmart.llm.text import let
from propmart.sources.scratch import release_staged

_CLASSES = ("accepted", "rejected")

# Control characters that mark the start and end of a URL.
_START, _END = "\x02", "\x03"
# Base probability for characters that a model has never seen.
_UNSEEN_PROBABILITY = 1 / 256
# Bin width and clipping bound for the holdout score histogram, giving at most 8,001 bins.
_SCORE_STEP, _MAX_SCORE = 0.005, 20


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the URL model, where ``order`` is the maximum n-gram length in characters.

    ``max_sequences`` caps the number of broadcast n-grams. The rest go through a shuffle join, so
    it does not affect scores.
    """

    order: int = 7
    max_sequences: int = 500_000
    holdout_percent: int = 20


def predict_rejection_probabilities(
    urls: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the labelled rows of ``urls`` and score every row.

    The input has a unique ``id``, an ``address`` and ``rejected``, which is null if unlabelled. The
    result has ``id``, ``score`` (positive favours the rejected class) and ``probability``, which is
    null unless both classes appear in both the training and the holdout set.
    """
    # Repartition up front: the input is small, but explodes into one row per character.
    urls = urls.repartition(partition_count(urls.sparkSession), "id")
    is_holdout = F.pmod(F.xxhash64("address"), 100) < settings.holdout_percent
    training = urls.withColumn("rejected", F.when(~is_holdout, F.col("rejected")))
    counts = stage_and_free_shuffles(_count_ngrams(training, settings.order))
    has_both_classes = all(
        counts.selectExpr(*(f"any({label} > 0)" for label in _CLASSES)).first()
    )
    model = stage_and_free_shuffles(_fit(counts, settings.order))
    release_staged(counts)
    urls = urls.withColumn("rejected", F.when(is_holdout, F.col("rejected")))
    scored = stage_and_free_shuffles(_score_addresses(urls, model, settings))
    release_staged(model)

    coefficients = (
        _calibrate(scored.filter("rejected IS NOT NULL")) if has_both_classes else None
    )
    probability = F.lit(None).cast("double")
    if coefficients is not None:
        probability = 1 / (
            1 + F.exp(-(coefficients[0] * F.col("score") + coefficients[1]))
        )
    return scored.select("id", "score", probability.alias("probability"))


def _explode_positions(urls: DataFrame, order: int) -> DataFrame:
    """Emit one row per URL character and end marker, with the n-gram ending there as ``history``."""

    def build_ngrams(characters: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(characters) - order + 1)
        return F.transform(
            starts, lambda start: F.concat_ws("", F.slice(characters, start, order))
        )

    padded = F.concat(F.lit(_START * (order - 1)), "address", F.lit(_END))
    ngram = F.explode(let(F.split(padded, ""), build_ngrams))
    return urls.select("id", "rejected", ngram.alias("history"))


def _count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Count each n-gram (``sequence``) across all URLs (``uses``) and per class.

    Unlabelled URLs count toward neither class, but their n-grams are kept so they also get context
    statistics: the distinct (``kinds``) and ``total`` counts of characters following the context.
    """
    suffixes = ", ".join(f"right(history, {length + 1})" for length in range(order))
    counts = (
        _explode_positions(urls, order)
        .groupBy("history")
        .agg(
            F.expr("count(*) AS uses"),
            F.expr("count_if(NOT rejected) AS accepted"),
            F.expr("count_if(rejected) AS rejected"),
        )
        .selectExpr("*", f"explode(array({suffixes})) AS sequence")
        .groupBy("sequence")
        .agg(*(F.sum(name).alias(name) for name in ("uses", *_CLASSES)))
    )
    # Frequent contexts cause no skew: each has at most one row per character of the alphabet.
    context_window = Window.partitionBy(F.expr("left(sequence, length(sequence) - 1)"))
    distinct_counts = (
        F.count_if(F.col(c) > 0).over(context_window).alias(f"{c}_kinds")
        for c in _CLASSES
    )
    totals = (F.sum(c).over(context_window).alias(f"{c}_total") for c in _CLASSES)
    return counts.select("*", *distinct_counts, *totals)


def _fit(counts: DataFrame, order: int) -> DataFrame:
    """Return each ``history``, its ``uses`` and its last character's probability ``log_ratio``.

    N-grams are smoothed from shortest to longest, each interpolated with its lower-order estimate.
    """
    smoothing_exprs = [
        f"nvl(try_divide({c} + {c}_kinds * p_{c}, {c}_total + {c}_kinds), p_{c}) AS p_{c}"
        for c in _CLASSES
    ]
    base_probabilities = {
        f"p_{label}": F.lit(_UNSEEN_PROBABILITY) for label in _CLASSES
    }
    ngrams = counts.filter("length(sequence) = 1").withColumns(base_probabilities)
    for length in range(2, order + 1):
        lower_order = ngrams.selectExpr("sequence AS ending", *smoothing_exprs)
        higher_order = counts.filter(F.length("sequence") == length)
        ngrams = higher_order.selectExpr("*", "substr(sequence, 2) AS ending").join(
            lower_order, "ending"
        )
    ngrams = ngrams.selectExpr("sequence AS history", "uses", *smoothing_exprs)
    return ngrams.selectExpr(
        "history", "uses", "ln(p_rejected / p_accepted) AS log_ratio"
    )


def _score_addresses(
    urls: DataFrame, model: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Score each URL by its mean log-likelihood ratio per character.

    Frequent n-grams use a broadcast join, which keeps hot keys out of the shuffle join that handles
    the rest.
    """
    total_uses = model.selectExpr("nvl(sum(uses), 0)").first()[0]
    # At most ``max_sequences`` n-grams can exceed this threshold, so no ranking is needed.
    is_frequent = F.col("uses") > total_uses // (settings.max_sequences + 1)
    frequent = F.broadcast(model.filter(is_frequent))
    rare = model.filter(~is_frequent)

    positions = _explode_positions(urls, settings.order)
    rare_positions = positions.join(frequent, "history", "left_anti")
    log_ratios = positions.join(frequent, "history").unionByName(
        rare_positions.join(rare, "history")
    )
    return log_ratios.groupBy("id", "rejected").agg(F.expr("avg(log_ratio) AS score"))


def _calibrate(holdout: DataFrame) -> tuple[float, float] | None:
    """Fit Platt scaling to binned scores. Return (slope, intercept), or None if a class is absent."""
    clipped = f"least(greatest(score, {-_MAX_SCORE}), {_MAX_SCORE})"
    bins = holdout.groupBy(F.expr(f"round({clipped} / {_SCORE_STEP}D)").alias("bin"))
    histogram = bins.agg(
        F.expr("count_if(NOT rejected)"), F.expr("count_if(rejected)")
    ).collect()
    bin_indices, accepted, rejected = (
        np.array(sorted(map(tuple, histogram)), float).reshape(-1, 3).T
    )
    if not accepted.any() or not rejected.any():
        return None

    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = rejected * (rejected.sum() + 1) / (rejected.sum() + 2) + accepted / (
        accepted.sum() + 2
    )
    total = accepted + rejected
    features = np.stack([bin_indices * _SCORE_STEP, np.ones(len(bin_indices))])
    coefficients = np.zeros(2)
    for _ in range(200):
        predicted = (1 + np.tanh(coefficients @ features / 2)) / 2
        hessian = features * (
            total * predicted * (1 - predicted)
        ) @ features.T + 1e-6 * np.eye(2)
        coefficients += (
            np.linalg.solve(hessian, features @ (targets - total * predicted)) / 2
        )
    return float(coefficients[0]), float(coefficients[1])
