"""Aggregate flat rows to one row per sale or per co-ownership lot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.operators.dedup import dedup_keep_first
from propmart.operators.reshape import unpivot_slots
from propmart.operators.skew import aggregate_per_group
from propmart.plans.flat import select_keyed_rows
from propmart.schema import LOT_TYPES, LOT_NUMBER_COLUMNS, LOT_PATTERNS

# The deduplication key for each part of a sale.
_PARTS = {
    "disposition": ("numero_disposition",),
    "parcel": ("id_parcelle",),
    "commune": ("code_commune",),
    "premises": (
        "id_parcelle",
        "lot1_numero",
        "code_type_local",
        "surface_reelle_bati",
        "nombre_pieces_principales",
    ),
    "land": ("id_parcelle", "code_nature_culture", "surface_terrain"),
    "deed": ("date_mutation", "nature_mutation"),
}
_PART_COLUMNS = tuple(
    dict.fromkeys(name for columns in _PARTS.values() for name in columns)
)


def sale_summary(flat: DataFrame) -> DataFrame:
    """Summarise the dispositions, parcels, premises and land of each sale's latest version.

    Flat rows are combinations of these parts, so each part is duplicated. The first aggregation
    deduplicates the parts of every type, and the second computes the totals.
    """
    rows = select_keyed_rows(flat, ["id_mutation"], "valeur_fonciere", *_PART_COLUMNS)
    return aggregate_per_group(rows, ["id_mutation"], _summarise_sales)


def lots_by_parcel(flat: DataFrame) -> DataFrame:
    """Return the sale count, first and last sale dates and latest known area per parcel and lot."""
    with_lots = flat.filter(
        " OR ".join(f"{column} != ''" for column in LOT_NUMBER_COLUMNS)
    )
    rows = select_keyed_rows(
        with_lots, ["id_parcelle"], "id_mutation", "date_mutation", *LOT_TYPES
    )
    id_columns = ["row_order", "id_parcelle", "id_mutation", "date_mutation"]
    # Prefer later rows, then lower slots. A numeric key, unlike a struct, allows hash aggregation.
    recency_expr = "if(surface_carrez IS NULL, NULL, row_order - slot * 0.1) AS recency"
    lots = unpivot_slots(rows, id_columns, LOT_PATTERNS).selectExpr("*", recency_expr)
    latest_area = F.expr("max_by(surface_carrez, recency) AS surface_carrez")
    return (
        lots.groupBy("id_parcelle", "lot_numero", "id_mutation")
        .agg(
            F.expr("min(date_mutation) AS first_date"),
            F.expr("max(date_mutation) AS last_date"),
            F.expr("max(recency) AS recency"),
            latest_area,
        )
        .groupBy("id_parcelle", "lot_numero")
        .agg(
            F.expr("count(id_mutation) AS sale_count"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
            latest_area,
        )
    )


def _summarise_sales(rows: DataFrame) -> DataFrame:
    version_key = ["id_mutation", "date_publication"]
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{part}'",
                *(name if name in columns else "NULL" for name in _PART_COLUMNS),
            ]
        )
        for part, columns in _PARTS.items()
    )
    stack_expr = (
        f"stack({len(_PARTS)}, {stack_args}) AS (part, {', '.join(_PART_COLUMNS)})"
    )
    parts = (
        rows.selectExpr(*version_key, "row_order", "valeur_fonciere", stack_expr)
        .groupBy(*version_key, "part", *_PART_COLUMNS)
        .agg(
            F.expr("min(row_order) AS first_seen"),
            F.expr("min_by(valeur_fonciere, row_order) AS price"),
        )
    )
    measures = {
        "date_mutation": ("deed", "min_by(date_mutation, first_seen)"),
        "nature_mutation": ("deed", "min_by(nature_mutation, first_seen)"),
        "disposition_count": ("disposition", "count(*)"),
        "total_value": ("disposition", "sum(price)"),
        "parcel_count": ("parcel", "count(id_parcelle)"),
        "commune_count": ("commune", "count(code_commune)"),
        "premises_count": ("premises", "count(code_type_local)"),
        "built_area": (
            "premises",
            "sum(if(code_type_local IS NULL, NULL, surface_reelle_bati))",
        ),
        "land_area": ("land", "sum(surface_terrain)"),
    }
    versions = parts.groupBy(*version_key).agg(
        *(
            F.expr(f"{measure} FILTER (WHERE part = '{part}') AS {name}")
            for name, (part, measure) in measures.items()
        )
    )
    return dedup_keep_first(versions, ["id_mutation"], [F.desc("date_publication")])
