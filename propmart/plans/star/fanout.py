"""Handle prices duplicated by fact table fan-out: audit the overcounting or allocate the price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.functions.prices import cast_to_sum_type
from propmart.model import Model
from propmart.operators.joins import balanced_join, count_children, left_join_children
from propmart.operators.ordered import running_totals
from propmart.plans.places import parcels_with_communes
from propmart.plans.star.tables import get_sale_addresses


def audit_fanout(model: Model) -> DataFrame:
    """Compare price totals and means at sale grain and fact grain for each department.

    Each sale's fan-out is derived from three counts, without building the fact table.
    """
    parcels = parcels_with_communes(model).select("id_parcelle", "code_departement")
    parcels = count_children(
        parcels, get_sale_addresses(model), "id_parcelle", "addresses"
    )
    parcels = count_children(parcels, model.parcel_land_uses, "id_parcelle", "uses")
    sales = count_children(model.sales, model.properties, "id_mutation", "properties")
    weighted = balanced_join(sales, parcels, ["id_parcelle"]).selectExpr(
        "code_departement",
        "valeur_fonciere AS price",
        "greatest(addresses, 1) * greatest(properties, 1) * greatest(uses, 1) AS fanout",
    )
    priced_count_expr = "sum(fanout) FILTER (WHERE price IS NOT NULL)"
    return weighted.groupBy("code_departement").agg(
        F.expr("count(*) AS sale_count"),
        F.expr("sum(fanout) AS fact_rows"),
        F.expr("max(fanout) AS max_fanout"),
        F.expr("sum(price) AS sale_total"),
        F.expr("try_divide(double(sum(price)), count(price)) AS sale_mean"),
        F.expr(f"{cast_to_sum_type('sum(price * fanout)')} AS fact_total"),
        F.expr(f"double(sum(price * fanout)) / {priced_count_expr} AS fact_mean"),
    )


def allocate_prices(model: Model) -> DataFrame:
    """Allocate each sale's price to its properties by built area, reconciling to the cent.

    Cumulative amounts are rounded instead of individual shares, so rounding errors cannot
    accumulate. A sale with no built area is split evenly; one with no properties keeps its full
    price.
    """
    weighted = model.properties.selectExpr(
        "id_mutation",
        "id_bien",
        "code_type_local",
        "greatest(surface_reelle_bati, 0) AS area",
    ).selectExpr("*", "1 AS unit")
    cumulative = running_totals(
        weighted, ["id_mutation"], ["id_bien"], ["area", "unit"]
    )
    shares = cumulative.selectExpr(
        "id_mutation",
        "id_bien",
        "code_type_local",
        "if(total_area > 0, running_area - area, running_unit - 1) AS weight_before",
        "if(total_area > 0, running_area, running_unit) AS weight_through",
        "if(total_area > 0, total_area, total_unit) AS weight",
    )

    def prorate_cents(weight_column: str) -> str:
        """Build SQL for cumulative cents, rounded half up. Integer math avoids precision loss."""
        return f"((2 * cents * {weight_column} + weight) DIV (2 * weight))"

    sales = model.sales.selectExpr(
        "id_mutation",
        "valeur_fonciere AS price",
        "CAST(abs(valeur_fonciere) * 100 AS DECIMAL(15, 0)) AS cents",
    )
    share_expr = (
        f"({prorate_cents('weight_through')} - {prorate_cents('weight_before')}) * 0.01"
    )
    allocation_expr = f"if(id_bien IS NULL, price, if(price < 0, -1, 1) * {share_expr})"
    return left_join_children(sales, shares, ["id_mutation"]).selectExpr(
        "id_mutation",
        "id_bien",
        "code_type_local",
        f"CAST({allocation_expr} AS DECIMAL(15, 2)) AS allocated_value",
    )
