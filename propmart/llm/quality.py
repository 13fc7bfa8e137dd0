"""Filter documents with quality rules calibrated to bound the false rejection rate.

Labelled documents are split into a training set and a holdout set. The training set yields a few
candidate cutoff sets per stratum, from lenient to strict. On the holdout set, each candidate gets
an exact binomial upper bound on its false rejection rate, with a Bonferroni correction across all
candidates and strata. Each stratum uses the best candidate whose bound is within the limit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propmart.functions.quoting import identifier
from propmart.llm.corpus import deduplicate_by_id, exclude_documents
from propmart.llm.quality_signals import SIGNALS, compute_text_signals
from propmart.llm.tasks import Columns, map_batches, stage_and_free_shuffles
from propmart.operators.dedup import dedup_keep_first
from propmart.operators.joins import balanced_join

# SQL expression for each rule's metric. A rule rejects documents whose metric exceeds its cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}

# Cost of rejecting a good document relative to keeping a bad one. Each proposal cost yields one
# candidate cutoff set, and the candidates within the risk limit are ranked at the selection cost.
_PROPOSAL_COSTS = (2, 8, 64)
_SELECTION_COST = 8

# Cutoffs lie on a logarithmic grid from 2^-12 to 2^12, which bounds the histogram size.
_STEPS_PER_DOUBLING = 16
_DOUBLINGS = 12


@dataclass(frozen=True)
class QualityPolicy:
    """Fixed base rule thresholds and the guarantee that the learned cutoffs must satisfy.

    With probability ``confidence``, no stratum loses more than ``max_false_rejection`` of its good
    documents that pass the base rules, provided that the labelled ones are a random sample.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_percent: int = 60


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the signals, ``base_failed``, ``failed_rules`` and ``kept`` flag for each ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels are ignored,
    and a document with both labels counts as good. A null text has no words and fails the base
    rules. Null is treated as a separate stratum. A stratum with too few labels for the guarantee
    gets no cutoffs and a null ``risk_bound``, so only the base rules apply to it. Rows are
    deduplicated by id, rows with a null id are dropped, and empty input produces no rows.
    """
    texts = deduplicate_by_id(docs).selectExpr(
        "bigint(doc_id) AS doc_id",
        f"string({identifier(policy.stratum)}) AS stratum",
        "coalesce(string(text), '') AS text",
    )
    too_repetitive = f"100 * n_repeat_words > {policy.max_repeated_percent} * n_words"
    # Wrap the stratum in a struct to make the join key null-safe.
    signals = stage_and_free_shuffles(compute_text_signals(texts)).selectExpr(
        "* EXCEPT (stratum)",
        "struct(stratum AS name) AS stratum",
        f"n_words < {policy.min_words} OR {too_repetitive} AS base_failed",
    )
    cutoffs = stage_and_free_shuffles(
        calibrate(signals.filter("NOT base_failed"), labels, policy)
    )
    with_cutoffs = balanced_join(signals, cutoffs, ["stratum"], "left")
    return with_cutoffs.withColumn("failed_rules", _failed_rules()).selectExpr(
        *("doc_id", *SIGNALS, "base_failed", "failed_rules"),
        "NOT base_failed AND size(failed_rules) = 0 AS kept",
        "stratum.name AS stratum",
        "risk_bound",
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the documents that pass ``evaluate_documents``, with all their columns."""
    rejected = evaluate_documents(docs, labels, policy).filter("NOT kept")
    return exclude_documents(docs, stage_and_free_shuffles(rejected.select("doc_id")))


def calibrate(
    signals: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Return per-rule ``cutoffs`` and their ``risk_bound`` for each ``stratum`` that qualifies."""
    doc_labels = labels.filter("quality IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.expr("max(int(quality)) > 0 AS good"))
    labelled = stage_and_free_shuffles(signals.join(doc_labels, "doc_id"))
    is_holdout = F.pmod(F.xxhash64("doc_id"), 100) < policy.holdout_percent
    candidates = stage_and_free_shuffles(_propose_cutoffs(labelled.filter(~is_holdout)))

    holdout = balanced_join(labelled.filter(is_holdout), candidates, ["stratum"])
    outcomes = (
        holdout.withColumn("rejected", F.size(_failed_rules()) > 0)
        .groupBy("stratum", "cost")
        .agg(
            F.expr("count_if(good) AS trials"),
            F.expr("count_if(good AND rejected) AS lost"),
            F.expr("count_if(NOT good AND rejected) AS caught"),
        )
    )
    with_bounds = _with_risk_bounds(
        outcomes, (1 - policy.confidence) / max(candidates.count(), 1)
    )
    eligible = with_bounds.filter(F.col("risk_bound") <= policy.max_false_rejection)
    score = F.expr(f"caught - {_SELECTION_COST} * lost")
    best = dedup_keep_first(eligible, ["stratum"], [score.desc(), F.desc("cost")])
    return best.join(candidates, ["stratum", "cost"]).select(
        "stratum", "cutoffs", "risk_bound"
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the rate at which at most ``events`` in ``trials`` has probability ``alpha``.

    This is the exact one-sided Clopper-Pearson bound, found by bisection.
    """
    if events >= trials:
        return 1.0
    k = np.arange(events + 1)
    log_binom = np.concatenate([[0.0], np.cumsum(np.log((trials - k[:-1]) / k[1:]))])
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        log_pmf = log_binom + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        low, high = (
            (rate, high)
            if np.logaddexp.reduce(log_pmf) > math.log(alpha)
            else (low, rate)
        )
    return high


def _failed_rules() -> Column:
    """Return the names of the rules whose metric exceeds its entry in ``cutoffs``."""
    checks = (
        f"if({metric} > cutoffs['{rule}'], '{rule}', NULL)"
        for rule, metric in RULES.items()
    )
    return F.array_compact(F.array(*map(F.expr, checks)))


def _propose_cutoffs(labelled: DataFrame) -> DataFrame:
    """Return the ``cutoffs`` that maximize each rule's gain, per ``stratum`` and ``cost``.

    A cutoff is the midpoint between the last value it keeps and the first it rejects. Its gain is
    penalized by one extra false rejection, so rules with little evidence are not used.
    """
    max_step = _STEPS_PER_DOUBLING * _DOUBLINGS
    metrics = ", ".join(f"'{rule}', {metric}" for rule, metric in RULES.items())
    step = f"least(greatest(ceil({_STEPS_PER_DOUBLING} * log2(value)), {-max_step}), {max_step})"
    histogram = (
        labelled.selectExpr(
            "stratum", "good", f"stack({len(RULES)}, {metrics}) AS (rule, value)"
        )
        .groupBy("stratum", "rule", F.expr(step).alias("step"))
        .agg(F.expr("count_if(good) AS n_good"), F.expr("count_if(NOT good) AS n_bad"))
    )
    window_sql = "OVER (PARTITION BY stratum, rule ORDER BY step DESC)"
    first_rejected = f"pow(2, (step - 1) / {_STEPS_PER_DOUBLING})"
    last_kept = f"pow(2, lead(step) {window_sql} / {_STEPS_PER_DOUBLING})"
    candidates = (
        histogram.selectExpr(
            *("stratum", "rule"),
            f"({first_rejected} + {last_kept}) / 2 AS cutoff",
            f"sum(n_good) {window_sql} AS lost",
            f"sum(n_bad) {window_sql} AS caught",
        )
        .withColumn("cost", F.explode(F.lit(list(_PROPOSAL_COSTS))))
        .withColumn("gain", F.expr("caught - cost * (lost + 1)"))
        .filter("gain > 0 AND cutoff IS NOT NULL")
    )
    order = [F.desc("gain"), F.desc("cutoff")]
    best = dedup_keep_first(candidates, ["stratum", "rule", "cost"], order)
    cutoffs = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    return best.groupBy("stratum", "cost").agg(cutoffs.alias("cutoffs"))


def _with_risk_bounds(outcomes: DataFrame, alpha: float) -> DataFrame:
    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            counts = zip(batch["lost"].to_pylist(), batch["trials"].to_pylist())
            bounds = [
                binomial_upper_bound(events, trials, alpha) for events, trials in counts
            ]
            yield dict(zip(batch.column_names, batch.columns), risk_bound=bounds)

    return map_batches(
        outcomes, compute_bounds, f"{outcomes.schema.toDDL()}, risk_bound DOUBLE"
    )
