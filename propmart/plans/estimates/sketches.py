"""Approximate distinct counts, price percentiles and heavy hitters, with known error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.functions.quoting import literals
from propmart.model import Model
from propmart.operators.cleaning import drop_null_keys
from propmart.operators.dates import add_date_parts
from propmart.plans.flat import select_clean_columns
from propmart.plans.places import with_department
from propmart.sources.namespace import Namespace

SKETCH_TABLE = "release_sketches"
KEY_COLUMNS = ("code_commune", "adresse_code_voie", "id_parcelle", "lot1_numero")

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# This size keeps the normalized rank error below 0.15% with 99% confidence.
_KLL_K = 2000
_PERCENTILES = (10, 50, 90, 99)
_SKETCH_SCHEMA = "code_departement STRING, row_count BIGINT, sales BINARY, parcels BINARY, date_publication DATE"


def write_release_sketches(flat: DataFrame, target: Namespace) -> None:
    """Write HyperLogLog sketches of sales and parcels per department and release.

    Dynamic partition overwrite replaces only the releases in ``flat``, so a new release can be
    added without reprocessing the others.
    """
    sketches = (
        select_clean_columns(flat, "code_departement", "id_mutation", "id_parcelle")
        .groupBy("code_departement", "date_publication")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"hll_sketch_agg(id_mutation, {_HLL_PRECISION}) AS sales"),
            F.expr(f"hll_sketch_agg(id_parcelle, {_HLL_PRECISION}) AS parcels"),
        )
    )
    writer = sketches.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("date_publication").parquet(target.path(SKETCH_TABLE))


def estimate_distinct_counts(source: Namespace) -> DataFrame:
    """Estimate distinct sales and parcels per department and nationally from stored sketches."""
    sketches = source.read(SKETCH_TABLE, _SKETCH_SCHEMA)
    measures = (
        "coalesce(sum(row_count), 0) AS row_count",
        "hll_sketch_estimate(hll_union_agg(sales)) AS approx_sales",
        "hll_sketch_estimate(hll_union_agg(parcels)) AS approx_parcels",
    )
    departments = (
        drop_null_keys(sketches, ["code_departement"])
        .groupBy(F.expr("'departement' AS area_level"), "code_departement")
        .agg(*map(F.expr, measures))
    )
    national = sketches.selectExpr(
        "'national' AS area_level", "'' AS code_departement", *measures
    )
    return departments.unionByName(national)


def estimate_price_percentiles(model: Model) -> DataFrame:
    """Estimate the p10, p50, p90 and p99 prices by department and year, with subtotals.

    Builds one KLL sketch per department and year, then merges the sketches for the subtotals.
    """
    group_keys = ["code_departement", "annee"]
    sales = drop_null_keys(model.sales, ["date_mutation", "valeur_fonciere"])
    estimates = [
        f"kll_sketch_get_quantile_double(prices, {p / 100}D) AS p{p}"
        for p in _PERCENTILES
    ]
    return (
        add_date_parts(with_department(sales, model), "date_mutation")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr(
                f"kll_sketch_agg_double(double(valeur_fonciere), {_KLL_K}) AS prices"
            ),
        )
        .cube(*group_keys)
        .agg(
            F.expr("sum(sale_count) AS sale_count"),
            F.expr(f"kll_merge_agg_double(prices, {_KLL_K}) AS prices"),
        )
        .selectExpr(*group_keys, "sale_count", *estimates)
    )


def find_heavy_hitters(
    flat: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Return the values found in at least ``min_share`` of a string column's non-null rows.

    The first pass finds candidates with a few hundred counters per column (Misra-Gries, no false
    negatives). The second pass counts only those candidates. Neither pass shuffles rare values.
    """
    df = select_clean_columns(flat, *columns)
    candidates = df.freqItems(list(columns), support=min_share / 2).first()
    stack_args = ", ".join(
        f"'{name}', if({name} IN ({literals(filter(None, values)) or 'NULL'}), {name}, NULL), "
        f"{name} IS NOT NULL"
        for name, values in zip(columns, candidates)
    )
    return (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, key_value, filled)"
        )
        .filter("filled")
        .groupBy("column_name", "key_value")
        .agg(F.expr("count(*) AS approx_rows"))
        .selectExpr(
            "*", "sum(approx_rows) OVER (PARTITION BY column_name) AS filled_rows"
        )
        .filter(f"key_value IS NOT NULL AND approx_rows >= {min_share} * filled_rows")
    )
