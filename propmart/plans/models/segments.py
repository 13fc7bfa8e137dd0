"""Cluster communes into housing market segments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.concurrency import run_concurrently
from propmart.model import Model
from propmart.operators.quantiles import exact_quantiles
from propmart.plans.homes import FLAT, home_sales
from propmart.plans.places import with_parcel
from propmart.sources.scratch import materialize

FEATURES = ("ln(median_m2_price)", "ln(sale_count)", "ln(mean_area)", "flat_share")


def commune_profiles(model: Model, min_sales: int = 5) -> DataFrame:
    """Compute each commune's home sale count, median price per m², mean area and share of flats."""
    sales = with_parcel(home_sales(model), model, "code_commune")
    sales = materialize(
        sales.select(
            "code_commune", "code_type_local", "surface_reelle_bati", "m2_price"
        )
    )
    prices = exact_quantiles(
        sales, ["code_commune"], "m2_price", {"median_m2_price": 0.5}
    )
    home_stats = sales.groupBy("code_commune").agg(
        F.expr("avg(surface_reelle_bati) AS mean_area"),
        F.expr(f"avg(int(code_type_local = '{FLAT}')) AS flat_share"),
    )
    profiles = prices.withColumnRenamed("value_count", "sale_count").join(
        home_stats, "code_commune"
    )
    return profiles.filter(f"sale_count >= {min_sales}")


def market_segments(
    model: Model, num_segments: int = 6, num_restarts: int = 3
) -> DataFrame:
    """Return commune profiles with a ``segment`` label, numbered in ascending order of price.

    Runs k-means on the standardised features with several seeds and keeps the lowest-cost model.
    """
    # Fixed partitioning and row order make the seeded initialisation and segments reproducible.
    profiles = materialize(commune_profiles(model).orderBy("code_commune"))
    moments = profiles.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in FEATURES)
    ).first()
    if moments[0][0] is None:
        return profiles.withColumn("segment", F.lit(0))

    standardised = [
        F.expr(f"({feature} - {mean}D) / {stddev}D" if stddev > 1e-12 else "0D")
        for feature, (mean, stddev) in zip(FEATURES, moments)
    ]
    points = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    fit_tasks = {
        seed: partial(
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-2).fit, points
        )
        for seed in range(num_restarts)
    }
    fits = run_concurrently(points.sparkSession, fit_tasks)
    best_fit = min(fits.values(), key=lambda fit: fit.summary.trainingCost)

    clusters_by_price = sorted(
        range(len(best_fit.clusterCenters())),
        key=lambda i: best_fit.clusterCenters()[i][0],
    )
    segment = F.array_position(F.lit(clusters_by_price), F.col("prediction")) - 1
    return best_fit.transform(points).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )
