"""Compute ranks, running totals and lagged values within groups of any size.

A window function sends a whole group to one task, so these operators use one directly only for
small groups. Large groups are range partitioned into consecutive slices. The window runs per
slice, and a one-row summary of each slice propagates state to the following ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propmart.functions.quoting import identifier
from propmart.operators.joins import balanced_join
from propmart.operators.skew import split_by_group_size
from propmart.sources.scratch import materialize, stage

_SLICE_COLUMNS = ("_group", "_slice")


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add running and overall totals per group for each of ``columns``, which must be non-null.

    For a column ``x``, ``running_x`` includes the current row and ``total_x`` is the group total.
    """

    def add_totals(
        input_df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return input_df.withColumns(
            {
                f"running_{column}": F.sum(column).over(running_window)
                for column in columns
            }
            | {f"total_{column}": F.sum(column).over(full_window) for column in columns}
        )

    small_df, sliced_df = _slice_large_groups(df, keys, order)
    result = add_totals(small_df, keys, order)
    if sliced_df is None:
        return result

    slice_sums = sliced_df.groupBy(*_SLICE_COLUMNS).agg(
        *(F.sum(column).alias(column) for column in columns)
    )
    prefix_sums = add_totals(slice_sums, ["_group"], ["_slice"]).selectExpr(
        *_SLICE_COLUMNS, "struct(*) AS _sums"
    )
    large_df = add_totals(
        balanced_join(sliced_df, stage(prefix_sums), _SLICE_COLUMNS),
        _SLICE_COLUMNS,
        order,
    )
    for column in columns:
        running_col = f"running_{column}"
        total_col = f"total_{column}"
        sums = F.col("_sums")
        slice_offset = sums[running_col] - sums[column]
        large_df = large_df.withColumns(
            {running_col: F.col(running_col) + slice_offset, total_col: sums[total_col]}
        )
    return result.unionByName(large_df.drop(*_SLICE_COLUMNS, "_sums"))


def rank_in_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_col: str = "rank"
) -> DataFrame:
    """Add ``rank_col``, the 1-based row number within each group sorted by ``order``."""
    ranked_df = running_totals(df.selectExpr("*", "1 AS _row"), keys, order, ["_row"])
    return ranked_df.drop("_row", "total__row").withColumnRenamed(
        "running__row", rank_col
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``columns``, null for a group's first row.

    ``order`` must be unique within a group.
    """
    values = F.struct(*columns)
    small_df, sliced_df = _slice_large_groups(df, keys, order)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    result = small_df.withColumn("previous", F.lag(values).over(group_window))
    if sliced_df is None:
        return result

    last_rows = sliced_df.groupBy(*_SLICE_COLUMNS).agg(
        F.max_by(values, F.struct(*order)).alias("_carried")
    )
    cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
    boundary_rows = last_rows.withColumn(
        "_carried", F.lag("_carried").over(cross_slice_window)
    )
    slice_window = Window.partitionBy(*_SLICE_COLUMNS).orderBy(*order)
    large_df = balanced_join(
        sliced_df, stage(boundary_rows), _SLICE_COLUMNS
    ).withColumn("previous", F.coalesce(F.lag(values).over(slice_window), "_carried"))
    return result.unionByName(large_df.drop(*_SLICE_COLUMNS, "_carried"))


def _slice_large_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into small and large groups, tagging any large ones with ``_group`` and ``_slice``."""
    small_df, large_df = split_by_group_size(materialize(df), keys)
    if large_df is None:
        return small_df, None
    group_expr = f"struct({', '.join(map(identifier, keys))}) AS _group"
    partitioned_df = large_df.repartitionByRange(*keys, *order)
    # Range bounds come from sampling, so materialize the slices before they are read twice.
    return small_df, materialize(
        partitioned_df.selectExpr("*", group_expr, "spark_partition_id() AS _slice")
    )
