"""Build the four dimension tables and the fact table of the star schema.

Dimension surrogate keys are assigned in natural key order, so they are deterministic for a model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.model import Model
from propmart.operators.dates import add_date_key, add_date_parts
from propmart.operators.dedup import distinct_rows, distinct_values, top_per_group
from propmart.operators.joins import (
    balanced_join,
    count_children,
    left_join_children,
    lookup_left,
    many_to_many_join,
)
from propmart.operators.keys import add_surrogate_keys
from propmart.operators.reshape import pivot_ranked
from propmart.plans.places import parcels_with_communes
from propmart.schema import LOT_TYPES, LOT_PATTERNS, LOT_SLOTS

ADDRESS_COLUMNS = ("adresse_numero", "adresse_suffixe", "adresse_code_voie")
LOCATION_KEY = ("id_parcelle", *ADDRESS_COLUMNS)
LOCATION_COLUMNS = (
    "id_parcelle",
    "ancien_id_parcelle",
    "surface_terrain",
    "longitude",
    "latitude",
    "adresse_numero",
    "adresse_suffixe",
    "adresse_code_voie",
    "adresse_nom_voie",
    "code_commune",
    "nom_commune",
    "code_postal",
    "ancien_nom_commune",
    "ancien_code_commune",
    "code_departement",
)
FACT_COLUMNS = (
    "id_mutation",
    "id_temps",
    "id_localisation",
    "id_bien",
    "id_nature_culture",
    "valeur_fonciere",
    "numero_disposition",
    "nature_mutation",
)


def dim_time(model: Model) -> DataFrame:
    """Build the time dimension with one row per distinct sale date."""
    return build_time_rows(model.sales)


def build_time_rows(sales: DataFrame) -> DataFrame:
    """Build the time dimension rows for the dates in ``sales``."""
    dates = add_date_key(distinct_values(sales, "date_mutation"), "date_mutation")
    return add_date_parts(dates.select("id_temps", "date_mutation"), "date_mutation")


def get_sale_addresses(model: Model) -> DataFrame:
    """Return the distinct sale addresses of each parcel. Unknown street codes become null."""
    streets = model.streets.selectExpr("*", "adresse_code_voie AS given_code")
    addresses = model.sales.selectExpr(
        "id_parcelle",
        "adresse_numero",
        "adresse_suffixe",
        "adresse_code_voie AS given_code",
    )
    enriched = lookup_left(
        addresses, streets, ["given_code"], ["adresse_code_voie", "adresse_nom_voie"]
    )
    return distinct_rows(enriched.drop("given_code"))


def dim_location(model: Model) -> DataFrame:
    """Return each parcel with its commune: one row per sale address, or one row if it has none."""
    locations = left_join_children(
        parcels_with_communes(model), get_sale_addresses(model), ["id_parcelle"]
    )
    return add_surrogate_keys(
        locations.selectExpr(*LOCATION_COLUMNS), LOCATION_KEY, "id_localisation"
    )


def keyed_properties(model: Model) -> DataFrame:
    """Add the surrogate key ``id_bien`` to properties, keeping the source id as ``id_bien_src``."""
    properties = model.properties.withColumnRenamed("id_bien", "id_bien_src")
    return add_surrogate_keys(properties, ["id_bien_src"], "id_bien")


def dim_property(model: Model) -> DataFrame:
    """Build the property dimension with the type label, lot count and first five lots.

    Lot numbers are sorted as strings, so "10" comes before "2".
    """
    property_lots = model.property_lots.withColumnRenamed("id_bien", "id_bien_src")
    matched_lots = balanced_join(property_lots, model.lots, ["lot_numero"])
    first_lots = top_per_group(
        matched_lots, ["id_bien_src"], ["lot_numero"], LOT_SLOTS, "rank"
    )
    patterns = {**LOT_PATTERNS, "numero_volume": "lot{}_volume"}
    pivoted_lots = pivot_ranked(first_lots, "id_bien_src", "rank", patterns, LOT_SLOTS)

    types = model.property_types
    with_labels = lookup_left(
        keyed_properties(model), types, ["code_type_local"], ["type_local"]
    )
    with_lot_counts = count_children(
        with_labels, property_lots, "id_bien_src", "nombre_lots"
    )
    return with_lot_counts.join(pivoted_lots, "id_bien_src", "left").selectExpr(
        "id_bien",
        "id_bien_src",
        "code_type_local",
        "type_local",
        "surface_reelle_bati",
        "nombre_pieces_principales",
        "int(nombre_lots) AS nombre_lots",
        "lot1_volume AS numero_volume",
        *LOT_TYPES,
    )


def dim_land_use(model: Model) -> DataFrame:
    """Build the land-use dimension with a numeric surrogate key."""
    return add_surrogate_keys(
        model.land_uses, ["code_nature_culture"], "id_nature_culture"
    )


def fact_transaction(
    model: Model,
    locations: DataFrame,
    properties: DataFrame,
    land_uses: DataFrame,
    natural_keys: bool = False,
) -> DataFrame:
    """Build the fact table with one row per sale, property, parcel location and parcel land use.

    The full price repeats on every row of a sale, so it must not be summed across them.
    Set ``natural_keys`` to include the natural key columns alongside the surrogate keys.
    """
    sale_properties = model.properties.selectExpr(
        "id_mutation", "id_bien AS id_bien_src"
    )
    sale_properties = sale_properties.join(
        properties.select("id_bien_src", "id_bien"), "id_bien_src", "left"
    )
    location_keys = locations.select(
        "id_parcelle", "id_localisation", *(ADDRESS_COLUMNS if natural_keys else ())
    )
    rows = fact_rows(
        model.sales, sale_properties, model.parcel_land_uses, location_keys, land_uses
    )
    natural_key_columns = (
        (*LOCATION_KEY, "id_bien_src", "code_nature_culture") if natural_keys else ()
    )
    return add_surrogate_keys(
        rows.select(*FACT_COLUMNS, *natural_key_columns), [], "id_fait"
    )


def fact_rows(
    sales: DataFrame,
    sale_properties: DataFrame,
    parcel_land_uses: DataFrame,
    locations: DataFrame,
    land_uses: DataFrame,
) -> DataFrame:
    """Join ``sales`` to ``sale_properties`` and to their parcel's land uses and ``locations``.

    The output parcel and address columns come from the location, and are null if none matches.
    """
    land_use_keys = parcel_land_uses.select("id_parcelle", "code_nature_culture")
    land_use_keys = lookup_left(
        land_use_keys, land_uses, ["code_nature_culture"], ["id_nature_culture"]
    )

    # The location join has the largest fan-out, so run it last to avoid shuffling its output.
    rows = left_join_children(
        add_date_key(sales, "date_mutation"), sale_properties, ["id_mutation"]
    )
    rows = balanced_join(
        rows.drop(*ADDRESS_COLUMNS), land_use_keys, ["id_parcelle"], "left"
    )
    rows = many_to_many_join(rows, locations, ["id_parcelle"], "left")
    return rows.withColumn(
        "id_parcelle", F.expr("if(id_localisation IS NULL, NULL, id_parcelle)")
    )
