"""Compute exact quantiles per group.

Spark's ``percentile`` keeps all values of a group in one task's memory. These operators instead
count each distinct value, compute cumulative counts in sorted order across tasks, and keep only
the values at the target positions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.functions.quoting import identifier
from propmart.operators.cleaning import drop_null_keys
from propmart.operators.ordered import running_totals


def value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``count``, ``running`` and ``total`` for each group and distinct non-null value.

    Among the group's ``total`` sorted values, each value occupies the zero-based positions from
    ``running - count`` to ``running - 1``.
    """
    value_counts = drop_null_keys(df, [value_col]).groupBy(*keys, value_col).count()
    cumulative_df = running_totals(value_counts, keys, [value_col], ["count"])
    return cumulative_df.withColumnsRenamed(
        {"running_count": "running", "total_count": "total"}
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count`` and one column per named quantile for each group with non-null values.

    Quantile p of n sorted values is linearly interpolated at position p * (n - 1).
    """

    def build_value_expr(position: str) -> str:
        return (
            f"double(min({identifier(value_col)}) FILTER (WHERE running > {position}))"
        )

    def build_quantile_expr(p: float) -> str:
        lower, upper = (
            build_value_expr(f"{round_fn}({p} * (total - 1))")
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * double(mod({p} * (max(total) - 1), 1))"

    quantile_exprs = [
        f"{build_quantile_expr(p)} AS {identifier(name)}"
        for name, p in quantiles.items()
    ]
    return (
        value_positions(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.expr("max(total) AS value_count"), *map(F.expr, quantile_exprs))
    )


def discrete_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, p: float, output_col: str
) -> DataFrame:
    """Return the smallest value in each group whose cumulative distribution is at least ``p``."""
    upper_tail = value_positions(df, keys, value_col).filter(f"running >= {p} * total")
    return upper_tail.groupBy(*keys).agg(F.min(value_col).alias(output_col))
