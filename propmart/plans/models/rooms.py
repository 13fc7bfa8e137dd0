"""Impute missing room counts for houses and flats."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.model import Model
from propmart.operators.joins import lookup_left
from propmart.operators.quantiles import exact_quantiles
from propmart.plans.homes import IS_HOME
from propmart.sources.scratch import materialize, stage

# Areas are binned into bands about 4% wide; a band's median is used only if it has enough examples.
_BANDS_PER_LOG_UNIT = 25
_MIN_EXAMPLES = 10


def impute_rooms(model: Model, train_before: date) -> DataFrame:
    """Return the known, predicted and filled room counts for each house or flat with a built area.

    The prediction is the median for the same property type and area band, which minimises absolute
    error. Sparse bands fall back to the type's geometric mean area per room. Training uses only
    homes with a known room count that were sold before ``train_before``.
    """
    homes = model.properties.filter(f"{IS_HOME} AND surface_reelle_bati > 0")
    homes = lookup_left(
        homes, model.sales, ["id_mutation"], ["date_mutation"]
    ).selectExpr(
        "id_bien",
        "code_type_local",
        "surface_reelle_bati AS area",
        f"floor(ln(surface_reelle_bati) * {_BANDS_PER_LOG_UNIT}) AS band",
        "if(nombre_pieces_principales > 0, nombre_pieces_principales, NULL) AS known_rooms",
        f"(nombre_pieces_principales > 0 AND date_mutation < DATE'{train_before}') IS TRUE "
        "AS is_training",
    )
    homes = materialize(homes)

    training = homes.filter("is_training")
    band_keys = ["code_type_local", "band"]
    band_medians = exact_quantiles(
        training, band_keys, "known_rooms", {"usual_rooms": 0.5}
    )
    room_area_by_type = training.groupBy("code_type_local").agg(
        F.expr("exp(avg(ln(area / known_rooms))) AS room_area")
    )
    eligible_bands = band_medians.filter(f"value_count >= {_MIN_EXAMPLES}")
    homes = lookup_left(homes, stage(eligible_bands), band_keys, ["usual_rooms"])
    homes = lookup_left(
        homes, stage(room_area_by_type), ["code_type_local"], ["room_area"]
    )

    estimate = "round(coalesce(usual_rooms, least(area / room_area, area)))"
    return homes.selectExpr(
        "id_bien",
        "known_rooms",
        "is_training",
        f"int(greatest(1, if(room_area IS NULL, 1, {estimate}))) AS predicted_rooms",
    ).selectExpr("*", "coalesce(known_rooms, predicted_rooms) AS filled_rooms")
