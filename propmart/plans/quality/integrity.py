"""Check a stored relational model against its own constraints, which Parquet does not enforce."""

from pyspark.sql import DataFrame

from propmart.model import Model
from propmart.operators.cleaning import drop_null_keys
from propmart.operators.reshape import union_all
from propmart.schema import TABLES


def constraint_violations(model: Model) -> DataFrame:
    """Count the key values and rows that violate each primary and foreign key constraint.

    Primary key violations are duplicate rows beyond the first per key. Foreign key violations are
    rows whose non-null key has no match in the parent table. Rows are counted per key before joining.
    """

    def summarise_violations(
        table_name: str, rule: str, key_columns: str, violations: DataFrame
    ) -> DataFrame:
        return violations.selectExpr(
            f"'{table_name}' AS table_name",
            f"'{rule}' AS rule",
            f"'{key_columns}' AS key_columns",
            "count(*) AS bad_values",
            "coalesce(sum(count), 0) AS bad_rows",
        )

    reports = []
    for name, spec in TABLES.items():
        table = model.read(spec)
        duplicate_counts = (
            table.groupBy(*spec.key).count().selectExpr("count - 1 AS count")
        )
        reports.append(
            summarise_violations(
                name,
                "primary_key",
                ",".join(spec.key),
                duplicate_counts.filter("count > 0"),
            )
        )
        for column, parent in spec.parents.items():
            key_counts = drop_null_keys(table, [column]).groupBy(column).count()
            orphans = key_counts.join(model.read(TABLES[parent]), column, "left_anti")
            reports.append(summarise_violations(name, "foreign_key", column, orphans))
    return union_all(reports)
