"""Simulate an interrupted import to test recovery, and report what a reload changed."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.functions.quoting import literals
from propmart.model import Model
from propmart.operators.constraints import TableSpec
from propmart.operators.reshape import union_all
from propmart.plans.ingest.load import import_flat
from propmart.schema import TABLES
from propmart.sources.namespace import Namespace


class ImportStopped(Exception):
    """Raised to interrupt an import deliberately."""


def import_until(flat: DataFrame, target: Namespace, last_table: str) -> None:
    """Run an import and abort it once ``last_table`` is written, simulating a crash."""

    def stop_after_last_table(table_name: str) -> None:
        if table_name == last_table:
            raise ImportStopped(table_name)

    with suppress(ImportStopped):
        import_flat(flat, target, on_written=stop_after_last_table)


def diff_primary_keys(before: Mapping[str, DataFrame], after: Model) -> DataFrame:
    """Count each table's rows before and after a reload, and the primary keys removed and added.

    A table missing from ``before`` is treated as empty.
    """

    def select_keys(spec: TableSpec, df: DataFrame, is_old: bool) -> DataFrame:
        first_key, second_key, *_ = [f"string({key})" for key in spec.key] + ["''"]
        return df.selectExpr(
            f"'{spec.name}' AS table_name",
            f"{first_key} AS first_key",
            f"{second_key} AS second_key",
            f"{is_old} AS is_old",
        )

    old_keys = [select_keys(TABLES[name], df, True) for name, df in before.items()]
    new_keys = [select_keys(spec, after.read(spec), False) for spec in TABLES.values()]
    key_counts = (
        union_all(old_keys + new_keys)
        .groupBy("table_name", "first_key", "second_key")
        .agg(F.expr("count_if(is_old) AS old"), F.expr("count_if(NOT is_old) AS new"))
        .select("table_name", "old", "new")
    )
    zero_counts = key_counts.sparkSession.sql(
        f"SELECT explode(array({literals(TABLES)})) AS table_name, 0L AS old, 0L AS new"
    )
    return (
        key_counts.unionByName(zero_counts)
        .groupBy("table_name")
        .agg(
            F.expr("sum(old) AS rows_before"),
            F.expr("sum(new) AS rows_after"),
            F.expr("count_if(old > 0 AND new = 0) AS keys_gone"),
            F.expr("count_if(old = 0 AND new > 0) AS keys_new"),
        )
    )
