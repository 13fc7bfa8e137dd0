"""Entry points that run the approximate queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from propmart.plans.estimates import sketches
from propmart.sources.dataset import read_flat_rows, read_stored_model
from propmart.sources.namespace import Namespace


def approx_distinct_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sale and parcel counts per department and nationally."""
    namespace = Namespace.temporary(spark, "sketches")
    sketches.write_release_sketches(read_flat_rows(spark, data_dir), namespace)
    return sketches.estimate_distinct_counts(namespace)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per department and year, with subtotals."""
    return sketches.estimate_price_percentiles(read_stored_model(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent communes, street codes, parcels and lot numbers in the flat file."""
    return sketches.find_heavy_hitters(read_flat_rows(spark, data_dir))
