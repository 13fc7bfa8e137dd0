"""Impute parcel coordinates from parcels with adjacent IDs.

Surveyors number a commune's parcels block by block, so parcels with adjacent IDs are nearly always
geographically close.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.operators.joins import balanced_join
from propmart.operators.ordered import running_totals
from propmart.sources.scratch import stage


def impute_parcel_coordinates(
    parcels: DataFrame, neighbours_per_side: int = 3
) -> DataFrame:
    """Estimate each parcel's coordinates and use them to replace missing or invalid ones.

    The estimate is the weighted medoid of the ``neighbours_per_side`` geocoded parcels before and
    after it in its commune, with closer IDs weighted higher. This is robust to a single outlier or
    a block boundary. The estimate excludes the parcel's own coordinates and is null only if the
    commune has no other geocoded parcel.
    """
    flagged = parcels.selectExpr(
        *("id_parcelle", "code_commune"),
        "double(longitude) AS x",
        "double(latitude) AS y",
        "int((abs(x) <= 180 AND abs(y) <= 90) IS TRUE) AS located",
    )
    ranked = stage(
        running_totals(flagged, ["code_commune"], ["id_parcelle"], ["located"])
    )
    geocoded = ranked.filter("located = 1").selectExpr(
        "code_commune", "running_located rank", "x", "y"
    )
    neighbour_keys = ranked.selectExpr(
        "*",
        f"explode(array_remove(sequence({-neighbours_per_side}, {neighbours_per_side}), 0)) step",
    )
    neighbour_keys = neighbour_keys.selectExpr(
        *("id_parcelle", "code_commune"),
        "running_located + step + if(step < 0, 1 - located, 0) AS rank",
        "1 / abs(step) AS weight",
    )
    distance = "hypot((a.x - b.x) * cos(radians(a.y)), a.y - b.y)"
    medoid_cost = f"aggregate(near, 0D, (total, b) -> total + b.weight * {distance})"
    estimates = (
        balanced_join(neighbour_keys, geocoded.hint("merge"), ["code_commune", "rank"])
        .groupBy("id_parcelle")
        .agg(F.expr("sort_array(collect_list(struct(x, y, weight))) AS near"))
        .selectExpr(
            "*",
            f"array_min(transform(near, a -> array({medoid_cost}, a.x, a.y))) AS best",
        )
    )
    return ranked.join(estimates, "id_parcelle", "left").selectExpr(
        "id_parcelle",
        "located = 1 AS is_located",
        "best[1] AS estimated_longitude",
        "best[2] AS estimated_latitude",
        "if(is_located, x, estimated_longitude) AS longitude",
        "if(is_located, y, estimated_latitude) AS latitude",
    )
