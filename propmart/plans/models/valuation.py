"""Hedonic valuation model for homes.

The log price per square metre is a linear function of type, size, land and date, plus a location
premium. The premium is estimated hierarchically: department, then commune, then parcel.
Each level is shrunk toward its parent according to its sample size, so a location with few or no
sales is valued like the surrounding area.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.model import Model
from propmart.operators.joins import lookup_left
from propmart.plans.homes import FLAT, get_dated_home_sales
from propmart.sources.namespace import Namespace, rebuild_tables
from propmart.sources.scratch import materialize, stage

COEFFICIENTS_TABLE = "valuation_coefficients"
LOCATION_STATS_TABLE = "valuation_places"

_IS_FLAT = f"double(code_type_local = '{FLAT}')"
FEATURES = {
    "is_flat": _IS_FLAT,
    "log_area": "ln(surface_reelle_bati)",
    "flat_log_area": f"{_IS_FLAT} * ln(surface_reelle_bati)",
    "house_log_land": f"(1 - {_IS_FLAT}) * ln(1 + greatest(surface_terrain, 0))",
    "house_without_land": f"(1 - {_IS_FLAT}) * double(greatest(surface_terrain, 0) = 0)",
    "is_auction": "double(nature_mutation <=> 'Adjudication')",
    "years": "unix_date(date_mutation) / 365.25D",
}
# Location levels, coarsest first, with the parent level's weight as a pseudo-count of sales.
LOCATION_LEVELS = {"code_departement": 2.0, "code_commune": 1.5, "id_parcelle": 2.5}

# Used only when the training set is empty.
_FALLBACK_M2_PRICE = 2500
# Clamping limits in log price: the maximum deviation from the commune median in the first pass,
# and from the first-pass prediction in the second.
_MAX_DEVIATION, _MAX_ERROR = 0.8, 0.4
# With fewer sales, a commune's median could itself be an outlier, so it is clamped to within this
# distance of the national median.
_MIN_SALES_FOR_MEDIAN, _MAX_UNCONFIRMED = 3, 1.0


def train_valuation(model: Model, train_before: date, store: Namespace) -> None:
    """Fit the model on home sales dated before ``train_before`` and write it to ``store``.

    Coefficients and location premiums are fitted alternately. Outliers are clamped rather than
    dropped: around the commune median in the first pass, then around the first-pass prediction.
    """
    sales = _with_features(
        get_dated_home_sales(model).filter(F.col("date_mutation") < train_before), model
    )
    sales = materialize(
        sales.selectExpr(*FEATURES, *LOCATION_LEVELS, "ln(m2_price) AS stated")
    )
    # Rounding leaves at most a few hundred distinct log prices, bounding the median's memory usage.
    median_expr = "median(round(stated, 1))"
    national_median = sales.selectExpr(median_expr).first()[0]

    weights = {"intercept": math.log(_FALLBACK_M2_PRICE)} | dict.fromkeys(FEATURES, 0.0)
    if national_median is None:
        sales = sales.withColumnRenamed("stated", "observed")
    else:
        clamped_median = _clamp_expr(
            median_expr, f"{national_median}D", _MAX_UNCONFIRMED
        )
        baseline_expr = f"if(count(*) >= {_MIN_SALES_FOR_MEDIAN}, {median_expr}, {clamped_median}) AS usual"
        commune_baselines = stage(
            sales.groupBy("code_commune").agg(F.expr(baseline_expr))
        )
        sales = lookup_left(sales, commune_baselines, ["code_commune"], ["usual"])
        clamped_log_price = _clamp_expr(
            "stated", f"coalesce(usual, {national_median}D)", _MAX_DEVIATION
        )
        sales = sales.withColumn("observed", F.expr(clamped_log_price))
        weights = _fit_regression(sales, "observed")
        sales = _with_location_premium(
            sales, stage(_aggregate_location_residuals(sales, weights))
        )
        clamped_log_price = _clamp_expr(
            "stated", f"({_linear_predictor_expr(weights)} + premium)", _MAX_ERROR
        )
        sales = materialize(sales.withColumn("observed", F.expr(clamped_log_price)))
        weights = _fit_regression(sales, "observed - premium")

    coefficients = store.spark.sql(
        f"SELECT {', '.join(f'{weights[name]}D AS {name}' for name in weights)}"
    )
    rebuild_tables(
        {
            COEFFICIENTS_TABLE: coefficients,
            LOCATION_STATS_TABLE: _aggregate_location_residuals(sales, weights),
        },
        store,
    )


def predict_home_values(model: Model, start_date: date, store: Namespace) -> DataFrame:
    """Predict values for home sales on or after ``start_date`` using the model in ``store``."""
    store.require_complete()
    weights = store.read(COEFFICIENTS_TABLE).first().asDict()
    sales = _with_features(
        get_dated_home_sales(model).filter(F.col("date_mutation") >= start_date), model
    )
    # Clamp to keep predictions finite and positive, even for dates far outside the training period.
    log_m2_price = (
        f"greatest(-50, least(50, {_linear_predictor_expr(weights)} + premium))"
    )
    return _with_location_premium(sales, store.read(LOCATION_STATS_TABLE)).selectExpr(
        "id_mutation",
        "valeur_fonciere",
        f"surface_reelle_bati * exp({log_m2_price}) AS predicted_value",
    )


def _clamp_expr(value: str, centre: str, max_deviation: float) -> str:
    return f"greatest({centre} - {max_deviation}, least({centre} + {max_deviation}, {value}))"


def _with_features(sales: DataFrame, model: Model) -> DataFrame:
    parcels = lookup_left(
        model.parcels, model.communes, ["code_commune"], ["code_departement"]
    )
    parcel_columns = ["code_departement", "code_commune", "surface_terrain"]
    enriched = lookup_left(sales, parcels, ["id_parcelle"], parcel_columns)
    return enriched.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    )


def _fit_regression(sales: DataFrame, label_expr: str) -> dict[str, float]:
    training = sales.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.expr(label_expr).alias("label"),
    )
    fit = LinearRegression(solver="normal", regParam=1e-3).fit(training)
    return {"intercept": fit.intercept} | dict(
        zip(FEATURES, map(float, fit.coefficients))
    )


def _linear_predictor_expr(weights: dict[str, float]) -> str:
    terms = [
        f"{weights['intercept']}D",
        *(f"{weights[name]}D * {name}" for name in FEATURES),
    ]
    return f"({' + '.join(terms)})"


def _aggregate_location_residuals(
    sales: DataFrame, weights: dict[str, float]
) -> DataFrame:
    """Count sales and sum the linear model's residuals per level and location."""
    stack_args = ", ".join(f"'{level}', {level}" for level in LOCATION_LEVELS)
    return (
        sales.selectExpr(
            f"stack({len(LOCATION_LEVELS)}, {stack_args}) AS (level, place)",
            f"observed - {_linear_predictor_expr(weights)} AS residual",
        )
        .filter("place IS NOT NULL")
        .groupBy("level", "place")
        .agg(F.expr("count(*) AS sales"), F.expr("sum(residual) AS residuals"))
    )


def _with_location_premium(sales: DataFrame, location_stats: DataFrame) -> DataFrame:
    sales = sales.withColumn("premium", F.lit(0.0))
    for level, pseudo_count in LOCATION_LEVELS.items():
        level_stats = location_stats.filter(f"level = '{level}'").withColumnRenamed(
            "place", level
        )
        smoothed_premium = (
            f"(residuals + {pseudo_count} * premium) / (sales + {pseudo_count})"
        )
        sales = (
            lookup_left(sales, level_stats, [level], ["sales", "residuals"])
            .withColumn("premium", F.expr(f"coalesce({smoothed_premium}, premium)"))
            .drop("sales", "residuals")
        )
    return sales
