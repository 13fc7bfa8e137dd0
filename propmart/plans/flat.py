"""Projections of the flat source rows, shared across jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from propmart.operators.cleaning import blank_to_null, coerce_to_schema, drop_null_keys
from propmart.operators.dedup import dedup_keep_first
from propmart.schema import METADATA_TYPES, get_source_types


def select_raw_columns(flat: DataFrame, *columns: str) -> DataFrame:
    """Select ``row_order`` and the raw ``columns``, converting empty strings to null."""
    return blank_to_null(flat.selectExpr("row_order", *columns))


def select_clean_columns(
    flat: DataFrame, *columns: str, invalid: str | None = None
) -> DataFrame:
    """Select ``row_order``, ``date_publication`` and the cleaned, typed ``columns``."""
    df = flat.selectExpr(*METADATA_TYPES, *columns)
    return coerce_to_schema(df, get_source_types(*columns), invalid)


def select_keyed_rows(flat: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Apply ``select_clean_columns`` to ``keys`` and ``columns``, dropping rows with a null key."""
    return drop_null_keys(select_clean_columns(flat, *keys, *columns), keys)


def select_rows_by_key(
    flat: DataFrame,
    keys: Sequence[str],
    row_filter: Callable[[DataFrame], DataFrame],
    *columns: str,
    invalid: str | None = None,
) -> DataFrame:
    """Like ``select_clean_columns``, but apply ``row_filter`` after cleaning only the keys.

    Rows whose first key is null are dropped. Non-key columns are cleaned after filtering.
    """
    source_keys = [key for key in keys if key not in METADATA_TYPES]
    non_key_columns = [column for column in columns if column not in keys]
    df = flat.selectExpr(*METADATA_TYPES, *source_keys, *non_key_columns)
    df = drop_null_keys(coerce_to_schema(df, get_source_types(*source_keys)), keys[:1])
    return coerce_to_schema(row_filter(df), get_source_types(*non_key_columns), invalid)


def select_first_rows(
    flat: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *columns: str,
    invalid: str | None = None,
) -> DataFrame:
    """Deduplicate on cleaned keys via ``select_rows_by_key``, keeping the first row by ``order``."""
    deduplicate = partial(dedup_keep_first, keys=keys, order=order)
    return select_rows_by_key(flat, keys, deduplicate, *columns, invalid=invalid)
