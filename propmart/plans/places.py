"""Join sales to the location hierarchy: parcel, commune and department."""

from pyspark.sql import DataFrame

from propmart.model import Model
from propmart.operators.joins import balanced_join, join_hierarchy


def parcels_with_communes(model: Model) -> DataFrame:
    """Inner join parcels to communes, keeping the columns of both."""
    return join_hierarchy(model.parcels, [(model.communes, "code_commune")])


def with_parcel(sales: DataFrame, model: Model, *columns: str) -> DataFrame:
    """Add the given parcel columns to each sale, dropping sales with no matching parcel."""
    return balanced_join(
        sales, model.parcels.selectExpr("id_parcelle", *columns), ["id_parcelle"]
    )


def with_department(sales: DataFrame, model: Model) -> DataFrame:
    """Add the commune and department codes, dropping sales with no matching parcel or commune."""
    parcels = model.parcels.selectExpr("id_parcelle", "code_commune")
    communes = model.communes.selectExpr("code_commune", "code_departement")
    return join_hierarchy(sales, [(parcels, "id_parcelle"), (communes, "code_commune")])
