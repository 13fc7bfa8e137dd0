"""Top-down forecast of one year of monthly sales per department.

A department has too few monthly sales to estimate trend or seasonality reliably. Both are
therefore fitted on the national series, and each department is allocated its recency-weighted share
of that forecast. Its own seasonality is blended in with a weight that grows with its sales volume.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.model import Model
from propmart.plans.market.trends import monthly_totals
from propmart.sources.scratch import materialize

# Weight of each year relative to the following year.
_YEARLY_DECAY = 0.8
# Strength of the national seasonality prior, as an equivalent number of department sales.
_SEASON_PRIOR_SALES = 20_000
# Cap on the absolute annual log growth rate.
_MAX_GROWTH = 0.5
# A month below this fraction of typical sales probably has incomplete data.
_SPARSE_MONTH_RATIO = 0.25


def forecast_sales(model: Model, year: int) -> DataFrame:
    """Return forecast, actual and previous-year sales per department and month of ``year``.

    The forecast uses only sales before ``year``.
    """
    # Months are indexed from January of the forecast year, so historical months have t < 0.
    monthly_sales = materialize(
        monthly_totals(model).selectExpr(
            "code_departement", f"month - {12 * year} t", "sale_count"
        )
    )
    history = dict(
        monthly_sales.filter("t < 0").groupBy("t").sum("sale_count").collect()
    )
    national_forecast = _forecast_national(history)
    weighted_total = sum(
        count * _YEARLY_DECAY ** -(t // 12) for t, count in history.items()
    )

    weighted_sales = f"sale_count * pow({_YEARLY_DECAY}, -floor(t / 12))"
    department_months = (
        monthly_sales.selectExpr("*", "explode(sequence(1, 12)) AS mois")
        .selectExpr("*", "pmod(t, 12) + 1 = mois AS in_month")
        .groupBy("code_departement", "mois")
        .agg(
            F.expr(f"sum({weighted_sales}) FILTER (WHERE t < 0) AS recent"),
            F.expr(
                f"sum(if(t < 0 AND in_month, {weighted_sales}, 0)) AS recent_in_month"
            ),
            F.expr("sum(if(t = mois - 1, sale_count, 0)) AS actual_sales"),
            F.expr("sum(if(t = mois - 13, sale_count, 0)) AS last_year_sales"),
        )
        .filter("recent IS NOT NULL")
    )
    national = (
        f"array({', '.join(f'{sales}D' for sales in national_forecast)})[mois - 1]"
    )
    local = f"recent_in_month * {national_forecast.sum()}D"
    blended = f"({local} + {_SEASON_PRIOR_SALES} * {national}) / (recent + {_SEASON_PRIOR_SALES})"
    return department_months.selectExpr(
        "code_departement",
        "mois",
        f"coalesce(try_divide(recent, {weighted_total}D), 0) * {blended} AS forecast_sales",
        "actual_sales",
        "last_year_sales",
    )


def _forecast_national(history: dict[int, int]) -> np.ndarray:
    """Forecast twelve months ahead from one level per calendar month and a growth rate.

    All months are used, but the sparser a month is, the more it is downweighted. This prevents a few
    misdated sales long before the records begin, or the empty years after them, from being mistaken
    for growth.
    """
    if not history:
        return np.zeros(12)
    t, sales = np.array(sorted(history.items())).T
    monthly_rate = _estimate_growth_rate(history) / 12
    # Work in log space, as decay and trend over many centuries would underflow or overflow a float.
    log_decay = np.log(_YEARLY_DECAY) * (t[-1] // 12 - t // 12)
    log_levels = np.log(sales) - monthly_rate * (t - t[-1])
    log_median = _weighted_median(log_levels, np.exp(log_decay) * sales)
    log_weights = log_decay + 2 * np.minimum(
        log_levels - log_median - np.log(_SPARSE_MONTH_RATIO), 0
    )

    observed = np.bincount(t % 12, np.exp(log_weights) * sales, 12)
    exposure = np.bincount(t % 12, np.exp(log_weights + monthly_rate * (t - t[-1])), 12)
    average = np.full(12, observed.sum() / exposure.sum())
    levels = np.divide(observed, exposure, out=average, where=exposure > 0)
    # Extrapolate the trend across a gap in the data for at most two years.
    return levels * np.exp(monthly_rate * (np.arange(12) + min(-t[-1], 24)))


def _estimate_growth_rate(history: dict[int, int]) -> float:
    """Estimate annual growth as the weighted median of monthly year-over-year log ratios."""
    pairs = [
        (t, sales, history[t - 12]) for t, sales in history.items() if t - 12 in history
    ]
    # Less than two years of history is not enough to distinguish growth from noise.
    if len(pairs) < 12:
        return 0.0
    t, sales, prev_sales = np.array(pairs, float).T
    weights = (
        _YEARLY_DECAY ** ((t.max() - t) // 12)
        * sales
        * prev_sales
        / (sales + prev_sales)
    )
    return np.clip(
        _weighted_median(np.log(sales / prev_sales), weights), -_MAX_GROWTH, _MAX_GROWTH
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[order][
        np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)
    ]
