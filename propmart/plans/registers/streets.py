"""Street registers keyed by commune, since street codes are not unique across communes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.operators.joins import balanced_join
from propmart.operators.similarity import find_near_duplicates
from propmart.plans.flat import select_keyed_rows
from propmart.sources.scratch import materialize


def build_street_directory(flat: DataFrame) -> DataFrame:
    """Return each commune's streets with their most frequent name, breaking ties by row order."""
    street_key = ["code_commune", "adresse_code_voie"]
    detail_columns = ["adresse_nom_voie", "id_parcelle"]
    # Grouping sets yield one row per (street, name) and one per (street, parcel) in a single pass.
    names_and_parcels = (
        select_keyed_rows(flat, street_key, *detail_columns)
        .groupingSets(
            [[*street_key, column] for column in detail_columns],
            *street_key,
            *detail_columns,
        )
        .agg(
            F.expr("count(*) * grouping(id_parcelle) AS rows"),
            F.expr("min(row_order) AS first_seen"),
        )
    )
    top_name_expr = (
        "min_by(adresse_nom_voie, struct(adresse_nom_voie IS NULL, -rows, first_seen))"
    )
    return names_and_parcels.groupBy(*street_key).agg(
        F.expr(f"{top_name_expr} AS adresse_nom_voie"),
        F.expr("count(adresse_nom_voie) AS spelling_count"),
        F.expr("sum(rows) AS row_count"),
        F.expr("count(id_parcelle) AS parcel_count"),
    )


def similar_street_names(flat: DataFrame) -> DataFrame:
    """Find pairs of lowercased street names within a commune with an edit distance of 1 or 2."""
    names = materialize(
        select_keyed_rows(flat, ["code_commune", "adresse_nom_voie"])
        .groupBy("code_commune", F.expr("lower(adresse_nom_voie) AS name"))
        .count()
    )
    pairs = find_near_duplicates(names, ["code_commune"], "name")
    for side in "ab":
        counts = names.selectExpr(
            "code_commune", f"name AS text_{side}", f"count AS rows_{side}"
        )
        pairs = balanced_join(pairs, counts, ["code_commune", f"text_{side}"])
    return pairs.selectExpr(
        "code_commune",
        "text_a AS name_a",
        "text_b AS name_b",
        "edit_distance",
        "rows_a",
        "rows_b",
    )
