"""Detect duplicate rows and deeds in the flat file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.operators.cleaning import blank_to_null
from propmart.operators.dedup import dedup_keep_first
from propmart.operators.joins import balanced_join
from propmart.operators.skew import aggregate_per_group
from propmart.plans.flat import select_keyed_rows
from propmart.schema import FLAT_SCHEMA, LOT_NUMBER_COLUMNS, SOURCE_COLUMNS
from propmart.sources.namespace import Namespace
from propmart.sources.scratch import materialize

DISTINCT_ROWS_TABLE = "distinct_rows"


def deduplicate_rows(flat: DataFrame, target: Namespace) -> DataFrame:
    """Write the flat table deduplicated on all raw source columns, keeping the first occurrence.

    Each written row includes its occurrence count. Returns the rows that had duplicates.
    """
    stat_columns = ("last_row_order", "copies", "release_count")
    deduplicated = (
        blank_to_null(flat)
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.expr("min(row_order) AS row_order"),
            F.expr("min_by(date_publication, row_order) AS date_publication"),
            F.expr("max(row_order) AS last_row_order"),
            F.expr("count(*) AS copies"),
            F.expr("bigint(size(collect_set(date_publication))) AS release_count"),
        )
    )
    written = target.write(
        DISTINCT_ROWS_TABLE, deduplicated.selectExpr(*FLAT_SCHEMA.names, *stat_columns)
    )
    return written.filter("copies > 1").selectExpr(
        "row_order AS first_row_order",
        "last_row_order",
        "id_mutation",
        "copies",
        "release_count",
    )


def double_recorded_sales(flat: DataFrame) -> DataFrame:
    """Find sales whose first published versions have the same date, price, parcels and lots.

    ``kept_id`` is the smallest sale ID in each duplicate group.
    """
    deed_keys = ["date_mutation", "valeur_fonciere", "fingerprint"]
    rows = select_keyed_rows(
        flat, ["id_mutation"], *deed_keys[:2], "id_parcelle", *LOT_NUMBER_COLUMNS
    )
    sales = materialize(aggregate_per_group(rows, ["id_mutation"], _fingerprint_sales))
    groups = sales.groupBy(*deed_keys).agg(
        F.expr("min(id_mutation) AS kept_id"), F.expr("count(*) AS group_size")
    )
    return balanced_join(sales, groups.filter("group_size > 1"), deed_keys).select(
        "id_mutation", "kept_id", "group_size", "date_mutation", "valeur_fonciere"
    )


def _fingerprint_sales(rows: DataFrame) -> DataFrame:
    """Fingerprint the parcels and lots of each sale that has a date, positive price and parcel.

    The number of parcels and lots per sale is unbounded, so they are never collected. Instead,
    ``fingerprint`` is the XOR of their 192-bit hashes, so equal sets match regardless of order.
    """
    # The empty-string placeholder keeps rows with no parcel, as one may be the sale's first row.
    member_exprs = [
        "coalesce('parcel ' || id_parcelle, '')",
        *(f"'lot ' || {column}" for column in LOT_NUMBER_COLUMNS),
    ]
    first_row_aggs = [
        F.expr("min(row_order) AS row_order"),
        F.expr("min_by(date_mutation, row_order) AS date_mutation"),
        F.expr("min_by(valeur_fonciere, row_order) AS valeur_fonciere"),
    ]
    hash_exprs = [
        f"bit_xor(xxhash64({seed}, member)) FILTER (WHERE member != '')"
        for seed in range(3)
    ]
    versions = (
        rows.selectExpr("*", f"explode(array({', '.join(member_exprs)})) AS member")
        .filter("member IS NOT NULL")
        .groupBy("id_mutation", "date_publication", "member")
        .agg(*first_row_aggs)
        .groupBy("id_mutation", "date_publication")
        .agg(
            *first_row_aggs,
            F.expr("any(startswith(member, 'parcel')) AS has_parcel"),
            F.expr(f"array({', '.join(hash_exprs)}) AS fingerprint"),
        )
    )
    return (
        dedup_keep_first(versions, ["id_mutation"], ["date_publication"])
        .filter("date_mutation IS NOT NULL AND valeur_fonciere > 0 AND has_parcel")
        .select("id_mutation", "date_mutation", "valeur_fonciere", "fingerprint")
    )
