"""Home sales: sales whose price can be attributed to a single house or flat."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.model import Model

HOUSE, FLAT = "1", "2"
IS_HOME = f"code_type_local IN ('{HOUSE}', '{FLAT}')"

# Sales that match on this composite key are assumed to be sales of the same home.
HOME_KEY = ("id_parcelle", "code_type_local", "surface_reelle_bati")


def home_sales(model: Model) -> DataFrame:
    """Return sales with exactly one house or flat, a positive price and a positive built area.

    Adds the home's type, built area and ``m2_price`` to the sale's columns.
    """
    homes = (
        model.properties.filter(IS_HOME)
        .groupBy("id_mutation")
        .agg(
            F.expr("count(*) AS homes"),
            F.expr(
                f"if(any(code_type_local = '{FLAT}'), '{FLAT}', '{HOUSE}') AS code_type_local"
            ),
            F.expr("max(surface_reelle_bati) AS surface_reelle_bati"),
        )
        .filter("homes = 1 AND surface_reelle_bati > 0")
        .drop("homes")
    )
    sales = model.sales.filter("valeur_fonciere > 0").join(homes, "id_mutation")
    m2_price = "try_divide(double(valeur_fonciere), surface_reelle_bati)"
    return sales.selectExpr("*", f"{m2_price} AS m2_price")


def get_dated_home_sales(model: Model) -> DataFrame:
    """Return home sales with a non-null date."""
    return home_sales(model).filter("date_mutation IS NOT NULL")
