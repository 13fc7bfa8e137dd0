"""Deduplicate rows.

Every operator here reduces each input partition before the shuffle, so even a heavily skewed key
sends only a few rows per partition to its final task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propmart.functions.quoting import identifier
from propmart.operators.cleaning import drop_null_keys


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column``."""
    return drop_null_keys(df, [column]).select(identifier(column)).distinct()


def distinct_rows(df: DataFrame, order: str | None = None) -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping its minimum. Nulls compare equal."""
    if order is None:
        return df.distinct()
    dedup_columns = [identifier(name) for name in df.columns if name != order]
    return df.groupBy(*dedup_columns).agg(F.min(order).alias(order))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group in ``order``, numbered from 1 in ``rank_col``.

    Spark optimises the row number filter into a window group limit applied before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{identifier(rank_col)} <= {k}"
    )


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key in ``order``. Its nulls are not filled from later rows."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")
