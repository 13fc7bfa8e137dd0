"""Aggregations for the dashboard tables.

A sale is counted once per report row. Totals and means use all non-null prices, including
outliers. Communes are identified by code, and ranking ties are broken by ascending code.
Window functions run only over aggregated rows, one per month, department or commune.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propmart.functions.geo import HAS_VALID_COORDINATES
from propmart.functions.prices import (
    MEAN_VALUE,
    PRICE_MEASURES,
    SALE_COUNT,
    TOTAL_VALUE,
    cast_to_sum_type,
)
from propmart.operators.cleaning import drop_null_keys
from propmart.operators.dates import add_date_parts
from propmart.operators.dedup import top_per_group
from propmart.operators.joins import lookup_left
from propmart.plans.dashboard.sales import SaleSource

Ranking = Literal["total", "mean"]

_COMMUNE_COLUMNS = ("code_commune", "nom_commune", "code_departement")
_MEASURE_NAMES = ("sale_count", "total_value", "mean_value")
_PRICED_COUNT = "count(valeur_fonciere) AS priced_count"


def kpi_overview(source: SaleSource) -> DataFrame:
    """Return one row with sale and property counts, total and mean price, and the date range."""
    sales = source.sales.selectExpr(
        "true AS is_sale", "valeur_fonciere", "date_mutation"
    )
    properties = source.properties.selectExpr("false AS is_sale")
    return sales.unionByName(properties, allowMissingColumns=True).selectExpr(
        "count_if(is_sale) AS sale_count",
        "count_if(NOT is_sale) AS property_count",
        TOTAL_VALUE,
        MEAN_VALUE,
        "min(date_mutation) AS first_date",
        "max(date_mutation) AS last_date",
    )


def monthly_price_trend(source: SaleSource) -> DataFrame:
    """Aggregate sale counts and prices by year and month, excluding sales with a null date."""
    return (
        _get_dated_sales(source)
        .groupBy("annee", "mois")
        .agg(*map(F.expr, PRICE_MEASURES))
    )


def top_departments_by_value(
    source: SaleSource, k: int = 10, by: Ranking = "total"
) -> DataFrame:
    """Return the top ``k`` departments by total or mean price."""
    departments = _aggregate_prices(source, ["code_departement"])
    ranked = _rank_by_value(departments, "code_departement", k, [by])
    return ranked.selectExpr("value_rank", "code_departement", *_MEASURE_NAMES)


def top_communes_by_value(
    source: SaleSource, k: int = 10, by: Sequence[Ranking] = ("total", "mean")
) -> DataFrame:
    """Return the top ``k`` communes for each ranking in ``by``, among those with a priced sale."""
    communes = _aggregate_prices(source, _COMMUNE_COLUMNS).filter("priced_count > 0")
    ranked = _rank_by_value(communes, "code_commune", k, by)
    return ranked.selectExpr(
        "ranked_by", "value_rank", *_COMMUNE_COLUMNS, *_MEASURE_NAMES
    )


def sales_volume(source: SaleSource) -> DataFrame:
    """Count sales by year and transaction type; a null year or type forms its own group."""
    sales = add_date_parts(source.sales, "date_mutation")
    return sales.groupBy("annee", "nature_mutation").agg(F.expr(SALE_COUNT))


def sales_seasonality(source: SaleSource) -> DataFrame:
    """Return each calendar month's share of dated sales across all years."""
    months = (
        _get_dated_sales(source).groupBy("mois", "trimestre").agg(F.expr(SALE_COUNT))
    )
    return months.selectExpr("*", "sale_count / sum(sale_count) OVER () AS sale_share")


def top_departments_by_activity(source: SaleSource, k: int = 10) -> DataFrame:
    """Return the top ``k`` departments by sale count, with their share of ``placed_sales``."""
    departments = source.placed_sales.groupBy("code_departement").agg(
        F.expr(SALE_COUNT)
    )
    shares = departments.selectExpr(
        "*", "sale_count / sum(sale_count) OVER () AS sale_share"
    )
    return _rank_by_activity(shares, "code_departement", k)


def top_communes_by_activity(source: SaleSource, k: int = 10) -> DataFrame:
    """Return the top ``k`` communes by sale count, with their share of their department's sales."""
    communes = source.placed_sales.groupBy(*_COMMUNE_COLUMNS).agg(F.expr(SALE_COUNT))
    department_total = F.sum("sale_count").over(Window.partitionBy("code_departement"))
    shares = communes.withColumn(
        "department_share", F.col("sale_count") / department_total
    )
    return _rank_by_activity(shares, "code_commune", k)


def value_map(source: SaleSource) -> DataFrame:
    """Return mean coordinates, sale counts and prices per commune and per department."""
    unpivot_areas = "stack(2, 'commune', code_commune, 'departement', code_departement)"
    mean_coordinates = [
        f"try_divide(double(sum({axis}) FILTER (WHERE positioned)), count_if(positioned)) AS {axis}"
        for axis in ("longitude", "latitude")
    ]
    return (
        source.placed_sales.selectExpr("*", f"{HAS_VALID_COORDINATES} AS positioned")
        .selectExpr("*", f"{unpivot_areas} AS (area_level, area_code)")
        .groupBy("area_level", "area_code")
        .agg(*map(F.expr, [*mean_coordinates, *PRICE_MEASURES]))
    )


def value_by_property_type(source: SaleSource) -> DataFrame:
    """Aggregate sale counts and prices by property type; null means bare land or no property.

    A sale with several types is counted in full under each, so the rows are not additive.
    """
    exploded = _with_types(source.sales, source).selectExpr(
        "valeur_fonciere", "inline(types)"
    )
    totals = exploded.groupBy("code_type_local").agg(*map(F.expr, PRICE_MEASURES))
    labelled = lookup_left(
        totals, source.type_labels, ["code_type_local"], ["type_local"]
    )
    return labelled.selectExpr("code_type_local", "type_local", *_MEASURE_NAMES)


def value_vs_built_area(source: SaleSource, width: int = 25) -> DataFrame:
    """Aggregate priced sales by total built area, in bands of ``width`` square metres."""
    areas = source.properties.groupBy("id_mutation").agg(
        F.expr("sum(surface_reelle_bati) AS area")
    )
    return (
        drop_null_keys(source.sales, ["valeur_fonciere"])
        .join(areas.filter("area > 0"), "id_mutation")
        .groupBy(F.expr(f"area DIV {width} * {width} AS band_start"))
        .agg(
            F.expr(SALE_COUNT),
            F.expr(MEAN_VALUE),
            F.expr("double(sum(valeur_fonciere)) / sum(area) AS m2_price"),
        )
    )


def filter_totals(source: SaleSource) -> DataFrame:
    """Return totals for all combinations of the year, department, nature and type filters.

    ``unset_mask`` is a bitmask of the unset filters: 8, 4, 2 and 1 respectively. A plain cube would
    count a sale once per property type when that filter is unset, so sales are pre-aggregated by
    their full set of types, and only those few groups are exploded into the 16 combinations.
    """
    sales = _with_types(add_date_parts(source.located_sales, "date_mutation"), source)
    groups = sales.groupBy("annee", "code_departement", "nature_mutation", "types").agg(
        *map(F.expr, [SALE_COUNT, TOTAL_VALUE, _PRICED_COUNT])
    )
    exploded = groups.selectExpr(
        "*", "explode(sequence(0, 15)) AS unset_mask"
    ).selectExpr(
        "unset_mask",
        "if(unset_mask & 8 = 0, annee, NULL) AS annee",
        "if(unset_mask & 4 = 0, code_departement, NULL) AS code_departement",
        "if(unset_mask & 2 = 0, nature_mutation, NULL) AS nature_mutation",
        "explode_outer(if(unset_mask & 1 = 0, types.code_type_local, NULL)) AS code_type_local",
        "sale_count",
        "total_value",
        "priced_count",
    )
    return exploded.groupBy(
        "unset_mask", "annee", "code_departement", "nature_mutation", "code_type_local"
    ).agg(
        F.expr("sum(sale_count) AS sale_count"),
        F.expr(f"{cast_to_sum_type('sum(total_value)')} AS total_value"),
        F.expr("try_divide(double(sum(total_value)), sum(priced_count)) AS mean_value"),
    )


def _get_dated_sales(source: SaleSource) -> DataFrame:
    return add_date_parts(
        drop_null_keys(source.sales, ["date_mutation"]), "date_mutation"
    )


def _with_types(sales: DataFrame, source: SaleSource) -> DataFrame:
    """Add ``types``, the sale's distinct property types (bounded by the number of type codes)."""
    # Wrap in a struct because collect_set would otherwise drop the null type.
    types = source.properties.groupBy("id_mutation").agg(
        F.expr("sort_array(collect_set(struct(code_type_local))) AS types")
    )
    default_types = F.expr("array(struct(string(NULL) AS code_type_local))")
    joined = sales.join(types, "id_mutation", "left")
    return joined.withColumn("types", F.coalesce("types", default_types))


def _aggregate_prices(source: SaleSource, keys: Sequence[str]) -> DataFrame:
    return source.placed_sales.groupBy(*keys).agg(
        *map(F.expr, [*PRICE_MEASURES, _PRICED_COUNT])
    )


def _rank_by_value(
    groups: DataFrame, key: str, k: int, rankings: Sequence[Ranking]
) -> DataFrame:
    """Return the top ``k`` groups for each ranking, with ``ranked_by`` and ``value_rank``."""
    if unknown := set(rankings) - {"total", "mean"}:
        raise ValueError(f"cannot rank by {', '.join(sorted(unknown))}")
    exploded = groups.withColumn("ranked_by", F.explode(F.lit(list(rankings))))
    # Compare means as whole cents plus a fraction: floating-point error could break exact ties.
    cents = "(total_value * 100)"
    divisor = "if(ranked_by = 'mean', nullif(priced_count, 0), 1)"
    remainder = f"pmod({cents}, {divisor})"
    order: list[str | Column] = [
        F.expr(f"({cents} - {remainder}) / {divisor}").desc(),
        F.expr(f"double({remainder}) / {divisor}").desc(),
        key,
    ]
    return top_per_group(exploded, ["ranked_by"], order, k, "value_rank")


def _rank_by_activity(groups: DataFrame, key: str, k: int) -> DataFrame:
    ranked = top_per_group(groups, [], [F.desc("sale_count"), key], k, "activity_rank")
    return ranked.selectExpr("activity_rank", *groups.columns)
