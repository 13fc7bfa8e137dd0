"""Price distribution statistics: quartiles, outliers, robust means and concentration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.functions.prices import SALE_COUNT, TOTAL_VALUE, cast_to_sum_type
from propmart.model import Model
from propmart.operators.dates import add_date_parts
from propmart.operators.dedup import distinct_values
from propmart.operators.joins import balanced_join, lookup_left
from propmart.operators.quantiles import exact_quantiles, value_positions
from propmart.operators.reshape import union_all
from propmart.plans.homes import get_dated_home_sales, home_sales
from propmart.plans.places import with_department, with_parcel
from propmart.sources.scratch import materialize, stage

# A value must exceed a bound by this much, so that floating-point error cannot make it an outlier.
_FENCE_TOLERANCE = 1e-6
_CLIP_TOLERANCE = 1e-9
_WITHIN_BOUNDS = "x BETWEEN low AND high"


def m2_price_quartiles(model: Model) -> DataFrame:
    """Compute exact quartiles of the price per square metre by commune, year and home type."""
    group_cols = ["code_commune", "annee", "code_type_local"]
    sales = with_parcel(get_dated_home_sales(model), model, "code_commune")
    quartiles = {"q1": 0.25, "median_m2_price": 0.5, "q3": 0.75}
    stats = exact_quantiles(
        add_date_parts(sales, "date_mutation"), group_cols, "m2_price", quartiles
    )
    return stats.withColumnRenamed("value_count", "sale_count")


def price_outliers(
    model: Model, min_sales: int = 10, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Find home sales more than ``iqr_multiplier`` IQRs outside the quartiles of their market.

    A market is a commune and home type with at least ``min_sales`` sales.
    """
    market_key = ["code_commune", "code_type_local"]
    sales = with_parcel(home_sales(model), model, "code_commune")
    sales = materialize(sales.select("id_mutation", *market_key, "m2_price"))
    fences = (
        exact_quantiles(sales, market_key, "m2_price", {"q1": 0.25, "q3": 0.75})
        .filter(f"value_count >= {min_sales}")
        .selectExpr(
            *market_key,
            f"q1 - {iqr_multiplier} * (q3 - q1) AS low_fence",
            f"q3 + {iqr_multiplier} * (q3 - q1) AS high_fence",
        )
    )
    side = f"""CASE WHEN m2_price < low_fence - {_FENCE_TOLERANCE} THEN 'low'
                    WHEN m2_price > high_fence + {_FENCE_TOLERANCE} THEN 'high' END AS side"""
    return (
        balanced_join(sales, stage(fences), market_key)
        .selectExpr(*sales.columns, "low_fence", "high_fence", side)
        .filter("side IS NOT NULL")
    )


def clipped_mean_prices(model: Model, num_stddevs: float = 3) -> DataFrame:
    """Compute the sigma-clipped mean price per square metre by department and home type.

    Log prices more than ``num_stddevs`` standard deviations from the mean are dropped iteratively
    until convergence. The retained values always form an interval, so each iteration only narrows
    two bounds per group. It scans the sales without shuffling or rewriting them, and collects at
    most two rows per department.
    """
    group_cols = ["code_departement", "code_type_local"]
    sales = with_department(home_sales(model), model)
    sales = materialize(sales.selectExpr(*group_cols, "m2_price", "ln(m2_price) AS x"))
    threshold = f"({num_stddevs} * stddev_pop(x) + {_CLIP_TOLERANCE})"

    bounds, inliers = [], sales
    while True:
        summary = inliers.groupBy(*group_cols).agg(
            F.expr(f"greatest(min(x), avg(x) - {threshold}) AS low"),
            F.expr(f"least(max(x), avg(x) + {threshold}) AS high"),
            F.expr(
                f"min(x) < avg(x) - {threshold} OR max(x) > avg(x) + {threshold} AS drops"
            ),
            F.expr(f"{len(bounds)} AS round_count"),
        )
        collected = summary.toArrow()
        bounds.append(sales.sparkSession.createDataFrame(collected))
        if not any(collected["drops"].to_pylist()):
            break
        inliers = sales.join(
            F.broadcast(bounds[-1].filter("drops")), group_cols
        ).filter(_WITHIN_BOUNDS)

    return (
        sales.join(F.broadcast(union_all(bounds).filter("NOT drops")), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr(SALE_COUNT),
            F.expr(f"count_if({_WITHIN_BOUNDS}) AS kept_count"),
            F.expr("max(round_count) AS round_count"),
            F.expr(f"avg(m2_price) FILTER (WHERE {_WITHIN_BOUNDS}) AS mean_m2_price"),
        )
    )


def value_concentration(model: Model, num_buckets: int = 100) -> DataFrame:
    """Compute cumulative value shares over ``num_buckets`` equal-count buckets of sales by price.

    Only positive prices are included, and each distinct price is processed once. A frequent price
    can span several buckets, contributing one sale to each for every position it occupies there.
    """
    sales = model.sales.filter("valeur_fonciere > 0").selectExpr(
        "0 AS market", "valeur_fonciere"
    )
    prices = value_positions(sales, ["market"], "valeur_fonciere")

    def bucket_expr(position: str) -> str:
        return f"int({num_buckets} * ({position}) DIV total + 1)"

    def bucket_end_expr(bucket: str) -> str:
        return f"(({bucket}) * total + {num_buckets - 1}) DIV {num_buckets}"

    bucket_range = (
        f"sequence({bucket_expr('running - count')}, {bucket_expr('running - 1')})"
    )
    start = f"greatest(running - count, {bucket_end_expr('centile - 1')})"
    end = f"least(running, {bucket_end_expr('centile')})"
    centiles = (
        prices.selectExpr("*", f"explode({bucket_range}) AS centile")
        .selectExpr("centile", "valeur_fonciere AS price", f"{end} - {start} AS sales")
        .filter("sales > 0")
        .groupBy("centile")
        .agg(
            F.expr("sum(sales) AS sale_count"),
            F.expr("min(price) AS min_value"),
            F.expr("max(price) AS max_value"),
            F.expr(f"{cast_to_sum_type('sum(price * sales)')} AS total_value"),
        )
    )
    cumsum = "double(sum(total_value) OVER (ORDER BY centile))"
    return centiles.selectExpr(
        "*", f"{cumsum} / double(sum(total_value) OVER ()) cumulative_share"
    )


def aggregate_parcel_land(model: Model) -> DataFrame:
    """Sum each parcel's positive land-use areas as ``area`` and select its largest land use."""
    return (
        model.parcel_land_uses.filter("surface_nature_culture > 0")
        .groupBy("id_parcelle")
        .agg(
            F.expr("sum(surface_nature_culture) AS area"),
            F.expr("min(struct(-surface_nature_culture, code_nature_culture)) AS main"),
        )
        .select("id_parcelle", "area", "main.code_nature_culture")
    )


def get_land_sales(model: Model) -> DataFrame:
    """Return bare land sales with a positive price, joined to ``aggregate_parcel_land``."""
    built_sale_ids = distinct_values(
        model.properties.filter("code_type_local IS NOT NULL"), "id_mutation"
    )
    land_sales = model.sales.filter("valeur_fonciere > 0").join(
        built_sale_ids, "id_mutation", "left_anti"
    )
    return balanced_join(land_sales, aggregate_parcel_land(model), ["id_parcelle"])


def land_price_by_use(model: Model) -> DataFrame:
    """Compute the price of bare land per square metre by department and main land use."""
    group_cols = ["code_departement", "code_nature_culture"]
    totals = (
        with_department(get_land_sales(model), model)
        .groupBy(*group_cols)
        .agg(
            *map(
                F.expr,
                [
                    SALE_COUNT,
                    f"{cast_to_sum_type('sum(area)')} AS total_area",
                    TOTAL_VALUE,
                ],
            )
        )
    )
    labelled = lookup_left(
        totals, model.land_uses, ["code_nature_culture"], ["nature_culture"]
    )
    return labelled.selectExpr(
        *group_cols,
        "nature_culture",
        "sale_count",
        "total_area",
        "total_value",
        "double(total_value) / double(total_area) AS m2_price",
    )


def price_area_regression(model: Model, min_sales: int = 10) -> DataFrame:
    """Fit a least-squares regression of log price on log area per department and home type."""
    regr_args = "ln(valeur_fonciere), ln(surface_reelle_bati)"
    prices_differ = "min(valeur_fonciere) < max(valeur_fonciere)"
    return (
        with_department(home_sales(model), model)
        .groupBy("code_departement", "code_type_local")
        .agg(
            F.expr(SALE_COUNT),
            F.expr(f"regr_slope({regr_args}) AS slope"),
            F.expr(f"regr_intercept({regr_args}) AS intercept"),
            F.expr(
                f"CASE WHEN {prices_differ} THEN regr_r2({regr_args}) END AS r_squared"
            ),
            F.expr(
                "min(surface_reelle_bati) < max(surface_reelle_bati) AS areas_differ"
            ),
        )
        .filter(f"sale_count >= {min_sales} AND areas_differ")
        .drop("areas_differ")
    )
