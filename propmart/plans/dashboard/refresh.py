"""Dashboard refresh job: materialize the tables for all four pages from the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.operators.reshape import union_all
from propmart.plans.dashboard import reports
from propmart.plans.dashboard.sales import StarSales
from propmart.plans.star.build import read_star
from propmart.sources.namespace import Namespace, rebuild_tables
from propmart.sources.scratch import scratch_scope

# Reports by page. Each report's function name is used as its table name.
PAGES = {
    "overview": (
        reports.kpi_overview,
        reports.monthly_price_trend,
        reports.top_departments_by_value,
        reports.top_communes_by_value,
    ),
    "activity": (
        reports.sales_volume,
        reports.sales_seasonality,
        reports.top_departments_by_activity,
        reports.top_communes_by_activity,
    ),
    "value": (reports.value_map, reports.value_by_property_type),
    "area": (reports.value_vs_built_area,),
}


def refresh_pages(star: Namespace, target: Namespace) -> DataFrame:
    """Overwrite the dashboard tables in ``target``; return each one's page, row and sale counts."""
    with scratch_scope(target.spark):
        source = StarSales(read_star(star))
        tables = {
            report.__name__: report(source)
            for page in PAGES.values()
            for report in page
        }
        written = rebuild_tables(tables, target)

    values = [
        f"('{report.__name__}', '{name}')"
        for name, page in PAGES.items()
        for report in page
    ]
    pages = target.spark.sql(f"VALUES {', '.join(values)} AS listed(table_name, page)")
    counts = union_all(
        df.selectExpr(f"'{name}' AS table_name", "sale_count")
        for name, df in written.items()
    )
    totals = counts.groupBy("table_name").agg(
        F.expr("count(*) AS row_count"), F.expr("sum(sale_count) AS sale_count")
    )
    return pages.join(totals, "table_name", "left").fillna(0)
