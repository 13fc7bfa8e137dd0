"""Add calendar columns to a table."""

from pyspark.sql import DataFrame

from propmart.functions.dates import date_key
from propmart.functions.quoting import identifier


def add_date_key(df: DataFrame, column: str, output_col: str = "id_temps") -> DataFrame:
    """Add a yyyyMMdd integer date key derived from ``column``, preserving nulls."""
    return df.selectExpr(
        "*", f"{date_key(identifier(column))} AS {identifier(output_col)}"
    )


def add_date_parts(df: DataFrame, column: str) -> DataFrame:
    """Add the year (``annee``), quarter (``trimestre``) and month (``mois``) of ``column``."""
    date_col = identifier(column)
    return df.selectExpr(
        "*",
        f"year({date_col}) AS annee",
        f"quarter({date_col}) AS trimestre",
        f"month({date_col}) AS mois",
    )
