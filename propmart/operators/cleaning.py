"""Clean and cast the columns of an all-string DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, IntegerType, VarcharType

from propmart.functions import cleaning
from propmart.functions.quoting import identifier, literal


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is preserved."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return _with_column_exprs(
        df, {name: f"nullif({identifier(name)}, '')" for name in string_columns}
    )


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns listed in ``mapping``."""
    return df.selectExpr(
        *(f"{identifier(old)} AS {identifier(new)}" for old, new in mapping.items())
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna``, this allows filter pushdown."""
    return df.filter(" AND ".join(f"{identifier(key)} IS NOT NULL" for key in keys))


def coerce_to_schema(
    df: DataFrame, types: Mapping[str, DataType], invalid: str | None = None
) -> DataFrame:
    """Clean and cast the string columns listed in ``types``, without dropping any rows.

    Invalid values become null. If ``invalid`` is given, a column of that name lists each row's
    invalid columns, comma-separated in alphabetical order.
    """
    cast_exprs = {
        name: cleaning.cleaned(identifier(name), dtype) for name, dtype in types.items()
    }
    if invalid is None:
        return _with_column_exprs(df, cast_exprs)

    non_text_columns = sorted(
        name for name, dtype in types.items() if not cleaning.is_text(dtype)
    )
    raw_aliases = {
        name: f"_text_{index}" for index, name in enumerate(non_text_columns)
    }
    invalid_names_sql = "".join(
        f", if({cleaning.is_invalid(alias, identifier(name), types[name])}, {literal(name)}, NULL)"
        for name, alias in raw_aliases.items()
    )
    return (
        _with_column_exprs(
            df,
            cast_exprs,
            *(f"{identifier(name)} AS {alias}" for name, alias in raw_aliases.items()),
        )
        .selectExpr("*", f"concat_ws(','{invalid_names_sql}) AS {identifier(invalid)}")
        .drop(*raw_aliases.values())
    )


def clean_text_columns(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Trim the columns, replace missing-value markers with null and truncate to ``max_lengths``."""
    return coerce_to_schema(
        df, {name: VarcharType(length) for name, length in max_lengths.items()}
    )


def clean_decimal_columns(df: DataFrame, types: Mapping[str, DecimalType]) -> DataFrame:
    """Parse numbers such as ``1 234,50`` as decimals. Malformed values and overflows become null."""
    return coerce_to_schema(df, types)


def clean_integer_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse numbers as integers, truncating toward zero.

    Malformed values, values containing commas and overflows become null.
    """
    return coerce_to_schema(df, dict.fromkeys(columns, IntegerType()))


def _with_column_exprs(
    df: DataFrame, exprs: Mapping[str, str], *extra_exprs: str
) -> DataFrame:
    """Replace columns in place with the SQL expressions in ``exprs`` and append ``extra_exprs``."""
    columns = df.columns
    if missing_columns := sorted(set(exprs) - set(columns)):
        raise ValueError(f"no such column: {', '.join(missing_columns)}")
    select_exprs = [
        f"{exprs[name]} AS {identifier(name)}" if name in exprs else identifier(name)
        for name in columns
    ]
    return df.selectExpr(*select_exprs, *extra_exprs)
