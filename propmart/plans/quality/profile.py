"""Profile data loss from cleaning, functional dependency violations and unknown codes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType

from propmart.functions import cleaning
from propmart.functions.quoting import literals
from propmart.model import Model
from propmart.operators.reshape import union_all
from propmart.operators.skew import aggregate_per_group
from propmart.plans.flat import select_clean_columns, select_keyed_rows
from propmart.schema import LOT_NUMBER_COLUMNS, SOURCE_COLUMNS, SOURCE_TYPES

# Functional dependencies assumed by the relational model: key -> dependent columns.
DEPENDENCIES = {
    "id_mutation": (
        "date_mutation",
        "numero_disposition",
        "nature_mutation",
        "valeur_fonciere",
        "id_parcelle",
    ),
    "id_parcelle": ("code_commune", "surface_terrain", "longitude"),
    "code_commune": ("nom_commune", "code_postal", "code_departement"),
    "adresse_code_voie": ("adresse_nom_voie", "code_commune"),
    "code_nature_culture": ("nature_culture", "code_nature_culture_speciale"),
    "code_type_local": ("type_local",),
}
_DEPENDENCY_PAIRS = [
    (key, value) for key, values in DEPENDENCIES.items() for value in values
]


def profile_columns(flat: DataFrame) -> DataFrame:
    """Count missing, nulled, invalid, truncated and distinct values per source column.

    Raw values are grouped first, so each distinct value is cleaned only once.
    """
    data_types = list(SOURCE_TYPES.values())

    def dispatch_by_type(build_expr: Callable[[DataType], str]) -> str:
        branches = [
            f"WHEN position IN ({', '.join(str(i) for i, column_type in enumerate(data_types) if column_type == data_type)}) "
            f"THEN {build_expr(data_type)}"
            for data_type in dict.fromkeys(data_types)
        ]
        return f"CASE {' '.join(branches)} END"

    cleaned_expr = dispatch_by_type(
        lambda data_type: f"string({cleaning.cleaned('raw', data_type)})"
    )
    status_expr = f"""CASE WHEN raw IS NULL THEN 'missing'
                    WHEN {dispatch_by_type(partial(cleaning.is_invalid, "raw", "cleaned"))} THEN 'invalid'
                    WHEN cleaned IS NULL THEN 'nulled'
                    WHEN {dispatch_by_type(partial(cleaning.is_cut, "raw"))} THEN 'cut' END"""

    unpivoted = flat.selectExpr(
        f"posexplode(array({', '.join(SOURCE_COLUMNS)})) AS (position, raw)"
    )
    spine = _build_report_spine(flat, len(data_types)).selectExpr(
        "*", "string(NULL) AS raw", "0L AS count"
    )
    value_counts = (
        unpivoted.groupBy("position", "raw")
        .count()
        .unionByName(spine)
        .selectExpr("position", "nullif(raw, '') AS raw", "count")
        .selectExpr("*", f"{cleaned_expr} AS cleaned")
        .selectExpr("*", f"{status_expr} AS fate")
    )
    metric_conditions = {"row_count": "true"} | {
        f"{name}_count": f"fate = '{name}'"
        for name in ("missing", "nulled", "invalid", "cut")
    }
    return (
        value_counts.groupBy("position", "cleaned")
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            ),
            F.expr("max(length(raw)) AS max_length"),
        )
        .groupBy(F.expr(f"array({literals(SOURCE_COLUMNS)})[position] AS column_name"))
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in metric_conditions),
            F.expr("count(cleaned) AS distinct_count"),
            F.expr("max(max_length) AS max_length"),
        )
    )


def dependency_report(flat: DataFrame) -> DataFrame:
    """Count conflicting keys and values lost to keep-first deduplication, per assumed dependency.

    A key is *fillable* if the value is null in its first row but non-null in a later row.
    """

    def compute_key_stats(key: str) -> DataFrame:
        rows = select_keyed_rows(flat, [key], *DEPENDENCIES[key])
        if key in ("id_mutation", "id_parcelle"):
            return aggregate_per_group(rows, [key], partial(_aggregate_key_stats, key))
        # Codes have low cardinality, so partial aggregation leaves very few rows to shuffle.
        return _aggregate_key_stats(key, rows)

    key_columns, value_columns = zip(*_DEPENDENCY_PAIRS)
    key_stats = union_all(map(compute_key_stats, DEPENDENCIES))
    return (
        key_stats.unionByName(
            _build_report_spine(flat, len(_DEPENDENCY_PAIRS)), allowMissingColumns=True
        )
        .groupBy("position")
        .agg(
            F.expr(f"array({literals(key_columns)})[position] AS key_column"),
            F.expr(f"array({literals(value_columns)})[position] AS value_column"),
            F.expr("count(variants) AS key_count"),
            F.expr("count_if(variants > 1) AS conflicting_keys"),
            F.expr("coalesce(sum(filled - agreeing), 0) AS overruled_rows"),
            F.expr("count_if(agreeing = 0 AND filled > 0) AS fillable_keys"),
        )
        .drop("position")
    )


def find_unknown_codes(flat: DataFrame, model: Model) -> DataFrame:
    """Return flat-file codes missing from the stored model, with row count and first occurrence."""
    lookup_tables = {
        "code_commune": model.communes,
        "code_departement": model.communes,
        "adresse_code_voie": model.streets,
        "code_type_local": model.property_types,
        "code_nature_culture": model.land_uses,
    }
    stack_args = [f"'{column}', {column}" for column in lookup_tables]
    for index, lot_column in enumerate(LOT_NUMBER_COLUMNS):
        # Count a lot number once per row, even if it appears in several lot columns.
        previous_columns = ", ".join(["NULL", *LOT_NUMBER_COLUMNS[:index]])
        stack_args.append(
            f"'lot_numero', if({lot_column} IN ({previous_columns}), NULL, {lot_column})"
        )
    source_codes = (
        select_clean_columns(flat, *lookup_tables, *LOT_NUMBER_COLUMNS)
        .selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, code)",
        )
        .filter("code IS NOT NULL")
        .groupBy("column_name", "code")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(row_order) AS first_row_order"),
            F.expr("min(date_publication) AS first_publication"),
        )
    )
    known_codes = union_all(
        table.selectExpr(f"'{column}' AS column_name", f"{column} AS code")
        for column, table in (lookup_tables | {"lot_numero": model.lots}).items()
    )
    return source_codes.join(known_codes, ["column_name", "code"], "left_anti")


def _aggregate_key_stats(key: str, rows: DataFrame) -> DataFrame:
    """Count distinct values, non-null rows and first-row matches per key and dependent column."""
    stack_args = [
        f"{_DEPENDENCY_PAIRS.index((key, column))}, {_comparable_expr(column)}"
        for column in DEPENDENCIES[key]
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, text, number)"
    )
    return (
        rows.selectExpr(key, "row_order", stack_expr)
        .groupBy(key, "position", "text", "number")
        .agg(
            F.expr("if(text IS NULL AND number IS NULL, 0, count(*)) AS filled"),
            F.expr("min(row_order) AS first_seen"),
        )
        .groupBy(key, "position")
        .agg(
            F.expr("count_if(filled > 0) AS variants"),
            F.expr("sum(filled) AS filled"),
            F.expr("min_by(filled, first_seen) AS agreeing"),
        )
        .drop(key)
    )


def _comparable_expr(column: str) -> str:
    """Encode a cleaned column as (string, double), with one null. Doubles preserve all 15 digits."""
    data_type = SOURCE_TYPES[column]
    if cleaning.is_text(data_type):
        return f"{column}, double(NULL)"
    numeric_expr = f"unix_date({column})" if isinstance(data_type, DateType) else column
    return f"string(NULL), double({numeric_expr})"


def _build_report_spine(flat: DataFrame, num_rows: int) -> DataFrame:
    """Return one row per report entry, so that all entries appear even for empty input."""
    return flat.sparkSession.range(num_rows, numPartitions=1).selectExpr(
        "int(id) AS position"
    )
