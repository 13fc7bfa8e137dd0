"""Generate gapless IDs and surrogate keys without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from propmart.functions.quoting import identifier
from propmart.sources.scratch import stage

# monotonically_increasing_id() puts a row counter in these low bits and the partition ID above.
_COUNTER_BITS = 33


def add_sequential_ids(
    df: DataFrame, order: Sequence[str], id_col: str, start: int = 1
) -> DataFrame:
    """Prepend an ``id_col`` column that numbers the rows in ``order``, nulls first."""
    return _add_row_index(
        df.repartitionByRange(*order).sortWithinPartitions(*order), id_col, start
    )


def add_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], id_col: str, start: int = 1
) -> DataFrame:
    """Prepend a gapless surrogate key ``id_col``, beginning at ``start``.

    Keys are assigned in ``natural_key`` order, so identical tables get identical keys. An empty
    ``natural_key`` numbers the rows in their existing order, which avoids a sort and a shuffle.
    """
    if natural_key:
        return add_sequential_ids(df, natural_key, id_col, start)
    return _add_row_index(df, id_col, start)


def next_key(existing_df: DataFrame, id_col: str) -> int:
    """Return the maximum ``id_col`` in ``existing_df`` plus one, or 1 if the table is empty."""
    return existing_df.selectExpr(
        f"coalesce(max({identifier(id_col)}), 0) + 1"
    ).first()[0]


def _add_row_index(df: DataFrame, id_col: str, start: int) -> DataFrame:
    """Number the rows within each partition, offset by the row counts of preceding partitions."""
    # Stage first so that a task retry cannot change a row's ID. The count below then reads only
    # one column.
    staged_df = stage(df.selectExpr("*", "monotonically_increasing_id() AS _position"))
    partition_expr = f"int(shiftright(_position, {_COUNTER_BITS}))"
    counter_expr = f"(_position & {2**_COUNTER_BITS - 1})"

    partition_sizes = dict(
        staged_df.selectExpr(f"{partition_expr} AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    preceding_sizes = (
        partition_sizes.get(part, 0) for part in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    return staged_df.selectExpr(
        f"array({offsets})[{partition_expr}] + {counter_expr} AS {identifier(id_col)}",
        "* EXCEPT (_position)",
    )
