"""Parcel and commune relationships: renumberings, mergers and joint sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.functions.prices import SALE_COUNT, TOTAL_VALUE, cast_to_sum_type
from propmart.model import Model
from propmart.operators.cleaning import drop_null_keys, project_rename
from propmart.operators.dedup import dedup_keep_first
from propmart.operators.graph import connected_components, follow_chains
from propmart.operators.joins import balanced_join
from propmart.plans.flat import select_keyed_rows
from propmart.plans.places import with_parcel
from propmart.sources.scratch import materialize


def parcel_lineage(parcels: DataFrame) -> DataFrame:
    """Trace each parcel with a former id back to its original id, flagging cycles."""
    renumbered = drop_null_keys(parcels, ["ancien_id_parcelle"])
    edges = project_rename(
        renumbered, {"id_parcelle": "node", "ancien_id_parcelle": "successor"}
    )
    return follow_chains(edges).selectExpr(
        "node AS id_parcelle",
        "end AS origin_id",
        "int(steps) AS link_count",
        "end IS NULL AS loops",
    )


def resolve_current_communes(flat: DataFrame) -> DataFrame:
    """Map each former ``code_commune`` to its ``current_code`` by following its merger chain.

    A former commune's successor is the code it most often appears with. Codes whose chain contains
    a cycle are omitted, so callers keep the original code.
    """
    mergers = (
        select_keyed_rows(flat, ["ancien_code_commune", "code_commune"])
        .filter("ancien_code_commune != code_commune")
        .groupBy(
            F.expr("ancien_code_commune AS node"), F.expr("code_commune AS successor")
        )
        .count()
    )
    resolved = follow_chains(
        dedup_keep_first(mergers, ["node"], [F.desc("count"), "successor"])
    )
    return resolved.filter("end IS NOT NULL").selectExpr(
        "node AS code_commune", "end AS current_code"
    )


def sales_by_current_commune(flat: DataFrame, model: Model) -> DataFrame:
    """Aggregate stored sales by current commune and count the former communes they come from."""
    sales = with_parcel(model.sales, model, "code_commune")
    commune_totals = sales.groupBy("code_commune").agg(
        F.expr(SALE_COUNT), F.expr(TOTAL_VALUE)
    )
    return (
        commune_totals.join(resolve_current_communes(flat), "code_commune", "left")
        .groupBy(F.expr("coalesce(current_code, code_commune) AS code_commune"))
        .agg(
            F.expr("count(current_code) AS merged_count"),
            F.expr("sum(sale_count) AS sale_count"),
            F.expr(f"{cast_to_sum_type('sum(total_value)')} AS total_value"),
        )
    )


def land_assemblies(flat: DataFrame) -> DataFrame:
    """Group parcels into land assemblies: the connected components of parcels sold together."""
    sale_parcels = select_keyed_rows(flat, ["id_mutation", "id_parcelle"]).select(
        "id_mutation", "id_parcelle"
    )
    sale_parcels = materialize(sale_parcels.distinct())
    # Linking each parcel to its sale's minimum parcel id connects them with one edge per parcel.
    anchors = sale_parcels.groupBy("id_mutation").agg(
        F.expr("min(id_parcelle) AS anchor")
    )
    edges = balanced_join(sale_parcels, anchors, ["id_mutation"]).selectExpr(
        "id_parcelle a", "anchor b"
    )
    edges = materialize(edges.groupBy("a", "b").count())
    components = connected_components(edges).toDF("id_parcelle", "assembly_id")

    # Each sale adds exactly one self-loop on its anchor, so self-loop counts are sale counts.
    sale_counts = edges.filter("a = b").selectExpr("a AS id_parcelle", "count AS sales")
    sizes = (
        components.join(sale_counts, "id_parcelle", "left")
        .groupBy("assembly_id")
        .agg(F.expr("count(*) AS parcel_count"), F.expr("sum(sales) AS sale_count"))
    )
    return balanced_join(components, sizes, ["assembly_id"]).select(
        "id_parcelle", "assembly_id", "parcel_count", "sale_count"
    )
