"""Run release jobs on a data directory. Any writes go to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from propmart.plans.releases import history
from propmart.plans.star.tables import LOCATION_KEY, dim_location
from propmart.sources.dataset import read_flat_rows, read_stored_model
from propmart.sources.namespace import Namespace


def sale_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales republished with a different date, price, nature or set of parcels."""
    return history.sale_revisions(read_flat_rows(spark, data_dir))


def commune_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each commune's name history with validity dates."""
    target = Namespace.temporary(spark, "history")
    return history.write_commune_name_history(read_flat_rows(spark, data_dir), target)


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the publication lag and completeness of each quarter at each release."""
    return history.publication_lag(read_flat_rows(spark, data_dir))
