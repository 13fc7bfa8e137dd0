"""Separate a table's skewed groups from the rest, so each can use a suitable execution plan."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from propmart.functions.quoting import identifier
from propmart.operators.joins import balanced_join
from propmart.operators.sizing import rows_per_task, task_count
from propmart.session import temporary_settings
from propmart.sources.scratch import stage

MAX_GROUP_ROWS_SETTING = "spark.propmart.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

_SAMPLED_ROWS_AT_LIMIT = 100


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and larger groups (None if there are none).

    Sizes are estimated from a sample, at the cost of one scan of ``keys``. Sampling only affects
    how a group is classified; every row is in exactly one output. ``max_rows`` can lower the
    session's group size limit.
    """
    small_df, large_df, *_ = _split_with_estimates(df, keys, max_rows)
    return small_df, large_df


def aggregate_per_group(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, a chain of aggregations whose grouping columns all include ``keys``.

    Small groups are repartitioned by key once, so the chain needs no further shuffle. Each task
    holds the state of all steps at once, so the task count scales with the row count. Large groups
    run the same chain with a partial aggregation and a shuffle per step, partitioned by that
    step's finer-grained keys. Their task count also scales with their row count.
    """
    small_df, large_df, total_rows, large_rows = _split_with_estimates(df, keys)
    result = agg_fn(
        small_df.repartition(task_count(df.sparkSession, total_rows), *keys)
    )
    return (
        result
        if large_df is None
        else result.unionByName(
            _aggregate_with_sized_shuffles(large_df, large_rows, agg_fn)
        )
    )


def _aggregate_with_sized_shuffles(
    df: DataFrame, num_rows: float, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn`` with enough shuffle partitions for ``num_rows`` at each step."""
    spark = df.sparkSession
    num_tasks = task_count(spark, num_rows)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return agg_fn(df)
    settings = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    # Evaluate eagerly, because the settings only apply to jobs that run inside the block.
    with temporary_settings(spark, settings):
        return stage(agg_fn(df.repartition(num_tasks)))


def _split_with_estimates(
    df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> tuple[DataFrame, DataFrame | None, float, float]:
    """Return the ``split_by_group_size`` outputs and estimated total and large-group row counts."""
    limit = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    limit = min(limit, max_rows)
    # The sample also sets the task count, so it must be large enough to estimate one task's rows.
    fraction = min(
        1.0, _SAMPLED_ROWS_AT_LIMIT / min(limit, rows_per_task(df.sparkSession))
    )
    group_hash = f"xxhash64({', '.join(map(identifier, keys))}) AS _group_hash"

    group_sizes = (
        df.sample(fraction, seed=0)
        .selectExpr(group_hash)
        .groupBy("_group_hash")
        .count()
    )
    group_sizes = stage(group_sizes)
    is_large = f"count > {limit * fraction}"
    totals = group_sizes.selectExpr(
        "coalesce(sum(count), 0)", f"sum(count) FILTER (WHERE {is_large})"
    )
    sampled_rows, sampled_large_rows = totals.first()
    if not sampled_large_rows:
        return df, None, sampled_rows / fraction, 0
    large_groups = stage(group_sizes.filter(is_large).drop("count"))

    def filter_groups(how: str) -> DataFrame:
        hashed_df = df.selectExpr("*", group_hash)
        return balanced_join(hashed_df, large_groups, ["_group_hash"], how).drop(
            "_group_hash"
        )

    return (
        filter_groups("left_anti"),
        filter_groups("left_semi"),
        sampled_rows / fraction,
        sampled_large_rows / fraction,
    )
