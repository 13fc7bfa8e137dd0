"""Repeat-sales analysis of holding periods and price changes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from propmart.functions.dates import quarter_number
from propmart.model import Model
from propmart.operators.ordered import with_previous
from propmart.plans.homes import HOME_KEY, get_dated_home_sales


def repeat_sale_pairs(model: Model) -> DataFrame:
    """Pair each resale of a home with its previous sale, adding the days held and price ratio."""
    order_cols = ["date_mutation", "id_mutation"]
    sales = get_dated_home_sales(model).select(
        *HOME_KEY, *order_cols, "valeur_fonciere"
    )
    paired = with_previous(
        sales, HOME_KEY, order_cols, [*order_cols, "valeur_fonciere"]
    )
    return paired.where("previous IS NOT NULL").selectExpr(
        "id_mutation",
        "previous.id_mutation AS previous_id",
        *HOME_KEY,
        "date_mutation",
        "datediff(date_mutation, previous.date_mutation) AS days_held",
        "double(valeur_fonciere) / double(previous.valeur_fonciere) AS price_ratio",
    )


def resale_survival(model: Model) -> DataFrame:
    """Compute the Kaplan-Meier share of homes still held after each year, by home type.

    Every sale starts a holding period. Periods with no resale are right-censored at the latest
    sale date in the data.
    """
    last_day = model.sales.selectExpr("unix_date(max(date_mutation))").first()[0]
    daily_sales = _aggregate_daily_sales(model).withColumn(
        "next_date", F.lead("date_mutation").over(_home_date_window())
    )
    end_day = F.coalesce(F.unix_date("next_date"), F.lit(last_day))
    daily_sales = daily_sales.withColumn(
        "days_held", end_day - F.unix_date("date_mutation")
    )
    # When a home sells several times in a day, all but the last sale have a zero-day holding period.
    holdings = daily_sales.selectExpr(
        "code_type_local",
        "stack(2, 0, true, sales - 1, int(days_held DIV 365), next_date IS NOT NULL, 1L) "
        "AS (years_held, ended, holdings)",
    )
    yearly_counts = (
        holdings.where("holdings > 0")
        .groupBy("code_type_local", "years_held")
        .agg(
            F.expr("sum(if(ended, holdings, 0)) AS resold"),
            F.expr("sum(if(ended, 0, holdings)) AS censored"),
        )
    )
    type_window = Window.partitionBy("code_type_local")
    at_risk = F.sum(F.expr("resold + censored")).over(
        type_window.orderBy(F.desc("years_held"))
    )
    survival = F.product(F.expr("1 - resold / at_risk")).over(
        type_window.orderBy("years_held")
    )
    return yearly_counts.select(
        "code_type_local", "years_held", at_risk.alias("at_risk"), "resold", "censored"
    ).withColumn("survival", survival)


def repeat_sales_index(model: Model, max_ratio: int = 4) -> DataFrame:
    """Compute a quarterly price index per home type, following Bailey, Muth and Nourse (1963).

    Uses consecutive sales of a home in different quarters whose prices differ by at most a factor
    of ``max_ratio``. Spark aggregates them to a count and a sum per pair of quarters, which is all
    that least squares needs. The linear system therefore scales with quarters, not with sales.
    """
    closing_sale = F.struct("date_mutation", "last_price")
    pair_stats = (
        _aggregate_daily_sales(model)
        .withColumn("before", F.lag(closing_sale).over(_home_date_window()))
        .where(f"first_price <= {max_ratio} * before.last_price")
        .where(f"before.last_price <= {max_ratio} * first_price")
        .groupBy(
            "code_type_local",
            F.expr(f"{quarter_number('before.date_mutation')} AS bought"),
            F.expr(f"{quarter_number('date_mutation')} AS sold"),
        )
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("sum(ln(first_price) - ln(before.last_price)) AS growth"),
        )
        .where("bought != sold")
    )

    # Nested so that it is pickled by value and the executors need not import this package.
    def fit_index(pdf: pd.DataFrame) -> pd.DataFrame:
        quarters = np.union1d(pdf.bought, pdf.sold)
        bought_idx, sold_idx = np.searchsorted(quarters, [pdf.bought, pdf.sold])
        pairs, growth = np.zeros((2, len(quarters), len(quarters)))
        pairs[sold_idx, bought_idx], growth[sold_idx, bought_idx] = (
            pdf.pairs,
            pdf.growth,
        )
        pairs = pairs + pairs.T
        growth = (growth - growth.T).sum(axis=1)

        connected = quarters == quarters[0]
        while (frontier := pairs[connected].any(axis=0) & ~connected).any():
            connected |= frontier
        free_idx = np.flatnonzero(connected)[1:]
        normal_matrix = (np.diag(pairs.sum(axis=1)) - pairs)[np.ix_(free_idx, free_idx)]
        log_index = np.append(0.0, np.linalg.solve(normal_matrix, growth[free_idx]))
        return pd.DataFrame(
            {
                "code_type_local": pdf.code_type_local.iloc[0],
                "annee": quarters[connected] // 4,
                "trimestre": quarters[connected] % 4 + 1,
                "pair_count": pairs.sum(axis=1)[connected].astype("int64"),
                "price_index": 100 * np.exp(log_index),
            }
        )

    return pair_stats.groupBy("code_type_local").applyInPandas(
        fit_index,
        "code_type_local STRING, annee INT, trimestre INT, pair_count BIGINT, price_index DOUBLE",
    )


def _aggregate_daily_sales(model: Model) -> DataFrame:
    """Aggregate to one row per home and sale date, limiting skew from frequently sold homes."""
    return (
        get_dated_home_sales(model)
        .groupBy(*HOME_KEY, "date_mutation")
        .agg(
            F.expr("count(*) AS sales"),
            F.expr("min_by(valeur_fonciere, id_mutation) AS first_price"),
            F.expr("max_by(valeur_fonciere, id_mutation) AS last_price"),
        )
    )


def _home_date_window() -> WindowSpec:
    return Window.partitionBy(*HOME_KEY).orderBy("date_mutation")
