"""A wide reporting table with one row per sale, partitioned by year so a year can be rebuilt."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.model import Model
from propmart.operators.joins import balanced_join, count_children, lookup_left
from propmart.sources.namespace import Namespace

EXTRACT_TABLE = "sale_extract"

_COLUMN_TYPES = {
    "id_mutation": "STRING",
    "annee": "INT",
    "date_mutation": "DATE",
    "nature_mutation": "STRING",
    "valeur_fonciere": "DECIMAL(15, 2)",
    "id_parcelle": "STRING",
    "code_commune": "STRING",
    "nom_commune": "STRING",
    "code_departement": "STRING",
    "property_count": "BIGINT",
    "built_area": "BIGINT",
    "lot_count": "BIGINT",
    "land_uses": "STRING",
}


def sale_extract(model: Model, sales: DataFrame | None = None) -> DataFrame:
    """Return each sale with its location and aggregated properties, lots and land uses.

    Pass a subset of the model's sales as ``sales`` to process only those rows.
    """
    properties, parcels, parcel_land_uses = (
        model.properties,
        model.parcels,
        model.parcel_land_uses,
    )
    if sales is None:
        sales = model.sales
    else:
        sale_ids = sales.select("id_mutation")
        properties = balanced_join(properties, sale_ids, ["id_mutation"], "left_semi")
        parcel_ids = sales.select("id_parcelle").distinct()
        parcels, parcel_land_uses = (
            df.join(parcel_ids, "id_parcelle", "left_semi")
            for df in (parcels, parcel_land_uses)
        )

    property_totals = properties.groupBy("id_mutation").agg(
        F.expr("count(*) AS property_count"),
        F.expr("sum(surface_reelle_bati) AS built_area"),
    )
    property_lots = balanced_join(model.property_lots, properties, ["id_bien"])
    lots = property_lots.select("id_mutation", "lot_numero").distinct()
    # A parcel has at most one row per land-use code, so the collected list stays small.
    land_uses = parcel_land_uses.groupBy("id_parcelle").agg(
        F.expr(
            "array_join(sort_array(collect_list(code_nature_culture)), '|') AS land_uses"
        )
    )
    parcels = lookup_left(
        parcels, model.communes, ["code_commune"], ["nom_commune", "code_departement"]
    )

    rows = sales.join(property_totals, "id_mutation", "left")
    rows = count_children(rows, lots, "id_mutation", "lot_count")
    rows = balanced_join(
        rows, parcels.join(land_uses, "id_parcelle", "full"), ["id_parcelle"], "left"
    )
    rows = rows.withColumn("annee", F.year("date_mutation"))
    return rows.fillna({"property_count": 0, "land_uses": ""}).selectExpr(
        *_COLUMN_TYPES
    )


def publish_all_years(model: Model, target: Namespace) -> None:
    """Create or replace the extract in ``target``. Undated sales go to the null year partition."""
    with target.rebuilding():
        target.write(EXTRACT_TABLE, sale_extract(model), partition_by=["annee"])


def republish_year(model: Model, target: Namespace, year: int | None) -> None:
    """Overwrite one year's partition of the extract, leaving all other partitions untouched."""
    target.replace_partition(
        EXTRACT_TABLE,
        sale_extract(model, get_sales_for_year(model, year)),
        "annee",
        year,
    )


def get_sales_for_year(model: Model, year: int | None) -> DataFrame:
    """Return a year's sales (undated sales for ``None``) with a filter that can be pushed down."""
    sale_date = F.col("date_mutation")
    return model.sales.filter(
        sale_date.isNull()
        if year is None
        else sale_date.between(date(year, 1, 1), date(year, 12, 31))
    )


def read_extract(target: Namespace) -> DataFrame:
    """Read the stored extract, failing if an interrupted publish left it incomplete."""
    target.require_complete()
    stored = target.read(
        EXTRACT_TABLE,
        ", ".join(f"{name} {dtype}" for name, dtype in _COLUMN_TYPES.items()),
    )
    return stored.selectExpr(*_COLUMN_TYPES)
