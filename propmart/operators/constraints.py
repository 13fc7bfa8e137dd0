"""Enforce type, NOT NULL and key constraints, which Parquet tables do not provide.

Checks never drop rows. Each sets the ``reason`` column on failing rows unless an earlier check
already set it, so checks can be chained and every rejected row can be accounted for.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from propmart.functions.cleaning import is_text
from propmart.functions.quoting import identifier
from propmart.operators.cleaning import coerce_to_schema
from propmart.operators.joins import balanced_join

INVALID_VALUE = "invalid_value"
MISSING_VALUE = "missing_value"
UNKNOWN_PARENT = "unknown_parent"
DUPLICATE_KEY = "duplicate_key"

_SALT_VALUES = 4096


@dataclass(frozen=True)
class TableSpec:
    """A table's column types and constraints. ``parents`` maps foreign keys to parent tables."""

    name: str
    kinds: Mapping[str, DataType]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table's storage schema."""
        return storage_schema(self.kinds)


def storage_schema(column_types: Mapping[str, DataType]) -> StructType:
    """Build a schema from ``column_types``, mapping text types of any length to ``StringType``."""
    return StructType(
        [
            StructField(name, StringType() if is_text(dtype) else dtype)
            for name, dtype in column_types.items()
        ]
    )


@dataclass(frozen=True)
class CheckedTable:
    """A table's validation result: typed rows with ``raw`` values and any rejection ``reason``."""

    spec: TableSpec
    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The rows that passed every check, projected to the table's columns."""
        return self.rows.filter("reason IS NULL").selectExpr(
            *map(identifier, self.spec.kinds)
        )

    @property
    def rejected(self) -> DataFrame:
        """The ``raw`` values and rejection ``reason`` of the rows that failed a check."""
        return self.rows.filter("reason IS NOT NULL").selectExpr("raw", "reason")


@dataclass(frozen=True)
class MissingKeys:
    """The distinct keys missing from a parent table.

    When all other keys are known to exist, foreign key checks can use this much smaller list.
    """

    missing: DataFrame


Parent = DataFrame | MissingKeys


def load_with_rejects(
    raw_df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, Parent],
    order: Sequence[str],
) -> CheckedTable:
    """Validate the text rows of ``raw_df`` as if inserted into a database one by one in ``order``.

    ``parents`` holds the tables referenced by the foreign keys in ``spec``, keyed by name.
    """
    checked_df = check_values(raw_df, spec, parents)
    return CheckedTable(spec, enforce_primary_key(checked_df, spec.key, order))


def check_values(
    raw_df: DataFrame, spec: TableSpec, parents: Mapping[str, Parent]
) -> DataFrame:
    """Run every check in ``spec`` except the primary key, saving the input in a ``raw`` struct."""
    string_columns = {name for name, dtype in raw_df.dtypes if dtype == "string"}
    df = raw_df.selectExpr(
        "*", f"struct({', '.join(map(identifier, spec.kinds))}) AS raw"
    )
    df = enforce_types(
        df,
        {name: dtype for name, dtype in spec.kinds.items() if name in string_columns},
    )
    df = enforce_not_null(df, [*spec.key, *spec.required])
    for column, parent_name in spec.parents.items():
        df = enforce_foreign_key(df, parents[parent_name], [column])
    return df


def enforce_types(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Clean and cast the columns, rejecting rows with an invalid date or a numeric overflow."""
    typed_df = coerce_to_schema(df, column_types, invalid="_invalid")
    return _mark_rejected(typed_df, "_invalid != ''", INVALID_VALUE).drop("_invalid")


def enforce_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reject rows with a null in any of ``columns``."""
    return _mark_rejected(df, _any_null_expr(columns), MISSING_VALUE)


def enforce_foreign_key(
    df: DataFrame, parent: Parent, keys: Sequence[str]
) -> DataFrame:
    """Reject rows whose ``keys`` match no primary key in ``parent``. Null keys are allowed."""
    if isinstance(parent, MissingKeys):
        lookup_df, is_orphan = parent.missing, "_listed"
    else:
        lookup_df = parent
        is_orphan = f"_listed IS NULL AND NOT ({_any_null_expr(keys)})"
    lookup_df = lookup_df.selectExpr(*map(identifier, keys), "true AS _listed")
    return _mark_rejected(
        balanced_join(df, lookup_df, keys, "left"), is_orphan, UNKNOWN_PARENT
    ).drop("_listed")


def enforce_primary_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Accept the first valid row per key in ``order`` and reject later valid rows as duplicates.

    To limit skew, rows are deduplicated per salted key first. Only the first valid row of each
    salt bucket is then shuffled to the key's final task.
    """
    salted_keys = [*keys, "_salt"]
    df = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(_SALT_VALUES)))
    df = settle_key(df, salted_keys, order).withColumn(
        "_salt", F.expr("if(reason IS NULL, -1, _salt)")
    )
    return settle_key(df, salted_keys, order).drop("_salt", "leads")


def settle_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Single-shuffle variant of ``enforce_primary_key`` for tables with few rows per key.

    Adds ``leads``, true on one row per key: the accepted one, or the first if all are rejected.
    """
    if "reason" not in df.columns:
        df = df.selectExpr("*", "string(NULL) AS reason")
    key_window = Window.partitionBy(*keys).orderBy(F.expr("reason IS NOT NULL"), *order)
    ranked_df = df.withColumn("leads", F.row_number().over(key_window) == 1)
    return _mark_rejected(ranked_df, "NOT leads", DUPLICATE_KEY)


def _any_null_expr(columns: Sequence[str]) -> str:
    return " OR ".join(f"{identifier(column)} IS NULL" for column in columns)


def _mark_rejected(df: DataFrame, condition: str, reason: str) -> DataFrame:
    reason_expr = f"CASE WHEN {condition} THEN '{reason}' END"
    if "reason" in df.columns:
        reason_expr = f"coalesce(reason, {reason_expr})"
    return df.withColumn("reason", F.expr(reason_expr))
