"""Geospatial sales analysis: map tiles and nearby comparable sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.functions.geo import HAS_VALID_COORDINATES
from propmart.functions.prices import SALE_COUNT, TOTAL_VALUE, cast_to_sum_type
from propmart.model import Model
from propmart.operators.nearest import Reach, find_nearest_earlier
from propmart.operators.quantiles import exact_quantiles
from propmart.plans.homes import get_dated_home_sales
from propmart.plans.places import with_parcel
from propmart.sources.scratch import materialize


def price_map_tiles(model: Model, levels: Sequence[int] = (1, 10, 100)) -> DataFrame:
    """Aggregate sales, parcels, total and median price on grids of ``levels`` cells per degree."""
    cell_key = ["cells_per_degree", "cell_x", "cell_y"]

    def assign_cells(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "cells_per_degree", F.explode(F.lit(list(levels)))
        ).selectExpr(
            "*",
            "int(floor(longitude * cells_per_degree)) AS cell_x",
            "int(floor(latitude * cells_per_degree)) AS cell_y",
        )

    sales = model.sales.select("id_parcelle", "valeur_fonciere")
    sales = materialize(
        with_parcel(sales, model, "longitude", "latitude").filter(HAS_VALID_COORDINATES)
    )
    parcel_totals = sales.groupBy("id_parcelle", "longitude", "latitude").agg(
        F.expr(SALE_COUNT), F.expr(TOTAL_VALUE)
    )
    cell_totals = (
        assign_cells(parcel_totals)
        .groupBy(*cell_key)
        .agg(
            F.expr("sum(sale_count) AS sale_count"),
            F.expr("count(*) AS parcel_count"),
            F.expr(f"{cast_to_sum_type('sum(total_value)')} AS total_value"),
        )
    )
    medians = exact_quantiles(
        assign_cells(sales), cell_key, "valeur_fonciere", {"median_value": 0.5}
    )
    return cell_totals.join(medians.drop("value_count"), cell_key, "left")


def comparable_sales(
    model: Model, k: int = 5, radius_m: int = 500, days: int = 365
) -> DataFrame:
    """Find each home sale's ``k`` nearest sales of the same type in the preceding ``days``."""
    sales = with_parcel(get_dated_home_sales(model), model, "longitude", "latitude")
    points = sales.filter(HAS_VALID_COORDINATES).selectExpr(
        "code_type_local",
        "id_mutation AS id",
        "double(longitude) AS longitude",
        "double(latitude) AS latitude",
        "unix_date(date_mutation) AS day",
        "m2_price AS value",
    )
    return find_nearest_earlier(
        points, ["code_type_local"], Reach(radius_m, days), k
    ).selectExpr(
        "id AS id_mutation",
        "rank AS comparable_rank",
        "neighbour_id AS comparable_id",
        "distance_m",
        "neighbour_value AS comparable_m2_price",
    )
