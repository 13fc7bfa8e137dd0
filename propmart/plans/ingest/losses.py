"""Trace rejected sales to their root cause. One invalid commune row can cascade to thousands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.operators.constraints import UNKNOWN_PARENT
from propmart.operators.joins import lookup_left
from propmart.plans.ingest.normalize import LoadedTable, normalize
from propmart.schema import COMMUNES, PARCELS, SALES, STREETS


def lost_sales_by_cause(flat: DataFrame) -> DataFrame:
    """Return the count and value of rejected sales per root-cause commune, parcel or street.

    Sales that are themselves invalid are grouped by reason only, with a null ``cause_key``.
    """
    table_names = [spec.name for spec in (COMMUNES, STREETS, PARCELS, SALES)]
    tables = {table.spec.name: table for table in normalize(flat, table_names)}

    def with_cause(table: LoadedTable, rejected: DataFrame, key: str) -> DataFrame:
        """Add ``cause``: the first rejected parent's for orphaned rows, otherwise the row's own."""
        inherited_causes = []
        for foreign_key, parent in table.spec.parents.items():
            rejected_parents = with_cause(
                tables[parent], tables[parent].lost, foreign_key
            )
            rejected_parents = rejected_parents.selectExpr(
                foreign_key, f"cause AS {parent}_cause"
            )
            rejected = lookup_left(
                rejected, rejected_parents, [foreign_key], [f"{parent}_cause"]
            )
            inherited_causes.append(
                f"if(reason = '{UNKNOWN_PARENT}', {parent}_cause, NULL)"
            )
        own_cause = (
            f"struct('{table.spec.name}' AS cause_table, {key} AS cause_key, reason)"
        )
        return rejected.selectExpr(
            "*", f"coalesce({', '.join([*inherited_causes, own_cause])}) AS cause"
        )

    sales = tables[SALES.name]
    return (
        with_cause(sales, sales.rows.filter("reason IS NOT NULL"), "string(NULL)")
        .groupBy("cause.cause_table", "cause.cause_key", "cause.reason")
        .agg(
            F.expr("count(*) AS lost_sales"),
            F.expr("sum(valeur_fonciere) AS lost_value"),
        )
    )
