"""Run star schema jobs on the relational tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from propmart.concurrency import run_concurrently
from propmart.plans.star import extract, fanout, tables
from propmart.sources.dataset import read_stored_model
from propmart.sources.namespace import Namespace


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the distinct sale dates."""
    return tables.dim_time(read_stored_model(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from parcels, their communes and their sale addresses."""
    return tables.dim_location(read_stored_model(spark, data_dir))


def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the property dimension with type, size and the first five lots."""
    return tables.dim_property(read_stored_model(spark, data_dir))


def dim_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the land-use dimension."""
    return tables.dim_land_use(read_stored_model(spark, data_dir))


def fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with both natural and surrogate keys."""
    model = read_stored_model(spark, data_dir)
    dimension_jobs = {
        "locations": partial(tables.dim_location, model),
        "properties": partial(tables.keyed_properties, model),
        "land_uses": partial(tables.dim_land_use, model),
    }
    return tables.fact_transaction(
        model, **run_concurrently(spark, dimension_jobs), natural_keys=True
    )


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much fact table fan-out inflates price totals and means per department."""
    return fanout.audit_fanout(read_stored_model(spark, data_dir))


def allocate_price_to_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each sale's price to its properties by built area, reconciling to the cent."""
    return fanout.allocate_prices(read_stored_model(spark, data_dir))


def publish_sale_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sale extract, overwrite the latest year's partition, and read the table back."""
    model = read_stored_model(spark, data_dir)
    target = Namespace.temporary(spark, "reporting")
    extract.publish_all_years(model, target)
    latest_year = model.sales.selectExpr("year(max(date_mutation))").first()[0]
    extract.republish_year(model, target, latest_year)
    return extract.read_extract(target)
