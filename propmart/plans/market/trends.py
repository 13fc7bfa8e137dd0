"""Market trends over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.functions.dates import month_number
from propmart.functions.prices import SALE_COUNT, TOTAL_VALUE
from propmart.model import Model
from propmart.plans.places import with_department


def monthly_totals(model: Model) -> DataFrame:
    """Aggregate sales and prices by department and ``month`` (months since year 0)."""
    return (
        with_department(model.sales.filter("date_mutation IS NOT NULL"), model)
        .groupBy(
            "code_departement", F.expr(f"{month_number('date_mutation')} AS month")
        )
        .agg(
            *map(
                F.expr,
                [SALE_COUNT, TOTAL_VALUE, "count(valeur_fonciere) AS priced_count"],
            )
        )
    )


def rolling_market_trend(model: Model) -> DataFrame:
    """Compute rolling 12-month metrics and year-over-year ratios per department and month."""

    def sum_12m(column: str, years_back: int) -> str:
        month_offset = 12 * years_back
        return (
            f"sum({column}) OVER (PARTITION BY code_departement ORDER BY month "
            f"RANGE BETWEEN {month_offset + 11} PRECEDING AND {month_offset} PRECEDING)"
        )

    def mean_12m(years_back: int) -> str:
        total = sum_12m("total_value", years_back)
        count = sum_12m("priced_count", years_back)
        return f"try_divide(double({total}), {count})"

    return monthly_totals(model).selectExpr(
        "code_departement",
        "int(month DIV 12) AS annee",
        "month % 12 + 1 AS mois",
        "sale_count",
        f"{sum_12m('sale_count', 0)} AS sales_12m",
        f"{mean_12m(0)} AS mean_value_12m",
        f"try_divide({sum_12m('sale_count', 0)}, {sum_12m('sale_count', 1)}) AS volume_ratio",
        f"try_divide({mean_12m(0)}, {mean_12m(1)}) AS price_ratio",
    )
