"""Union tables, and pivot or unpivot numbered column groups."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.functions.quoting import identifier, literal, literals


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name and remove duplicates."""
    return union_all(dfs).distinct()


def unpivot_slots(
    df: DataFrame,
    id_columns: Sequence[str],
    patterns: Mapping[str, str],
    num_slots: int = 5,
) -> DataFrame:
    """Unpivot numbered column groups into ``id_columns``, ``slot`` and one column per pattern.

    ``patterns`` maps an output column to its source pattern, e.g. ``{"lot": "lot{}_numero"}``. A
    slot is skipped if its column for the first pattern is null or missing from ``df``.
    """
    first_name, first_pattern = next(iter(patterns.items()))
    present_slots = [
        slot
        for slot in range(1, num_slots + 1)
        if first_pattern.format(slot) in df.columns
    ]
    if not present_slots:
        raise ValueError(f"no column matches {first_pattern}")
    stack_args = ", ".join(
        ", ".join(
            [
                str(slot),
                *(identifier(pattern.format(slot)) for pattern in patterns.values()),
            ]
        )
        for slot in present_slots
    )
    aliases = ", ".join(map(identifier, ["slot", *patterns]))
    unpivoted_df = df.selectExpr(
        *map(identifier, id_columns),
        f"stack({len(present_slots)}, {stack_args}) AS ({aliases})",
    )
    return unpivoted_df.filter(f"{identifier(first_name)} IS NOT NULL")


def pivot_ranked(
    df: DataFrame,
    key: str,
    rank_col: str,
    patterns: Mapping[str, str],
    num_slots: int = 5,
) -> DataFrame:
    """Pivot the rows ranked 1 to ``num_slots`` into numbered columns, with one row per ``key``.

    ``patterns`` maps a source column to its output pattern, e.g. ``{"lot": "lot{}_numero"}``.
    """
    struct_expr = f"struct({', '.join(map(identifier, patterns))})"
    ranks = range(1, num_slots + 1)
    agg_exprs = [
        f"any_value({struct_expr}) FILTER (WHERE {identifier(rank_col)} = {n}) AS _{n}"
        for n in ranks
    ]
    select_exprs = [
        f"_{n}.{identifier(column)} AS {identifier(pattern.format(n))}"
        for n in ranks
        for column, pattern in patterns.items()
    ]
    return (
        df.groupBy(key)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(identifier(key), *select_exprs)
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count`` and ``column_count`` of ``df``."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, even if empty, in one aggregation."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = spark.sql(
        f"SELECT explode(array({literals(tables)})) AS table_name, 0 AS rows"
    )
    tagged_dfs = [
        df.selectExpr(f"{literal(name)} AS table_name", "1 AS rows")
        for name, df in tables.items()
    ]
    return (
        union_all([zero_counts, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.expr("sum(rows) AS row_count"))
    )
