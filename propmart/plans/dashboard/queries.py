"""Entry points that run the dashboard jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from propmart.plans.dashboard import reports
from propmart.plans.dashboard.end_to_end import load_and_rank
from propmart.plans.dashboard.refresh import refresh_pages
from propmart.plans.dashboard.sales import RelationalSales
from propmart.sources.dataset import read_flat_rows, read_stored_model
from propmart.sources.namespace import Namespace


def flat_file_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat file, build the star schema, and rank the departments by total price."""
    relational = Namespace.temporary(spark, "model")
    star = Namespace.temporary(spark, "star")
    return load_and_rank(read_flat_rows(spark, data_dir), relational, star)


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: sale and property counts, prices and the date range."""
    return reports.kpi_overview(RelationalSales(read_stored_model(spark, data_dir)))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale counts and prices by month."""
    return reports.monthly_price_trend(
        RelationalSales(read_stored_model(spark, data_dir))
    )


def top_departments_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departments by total price."""
    return reports.top_departments_by_value(
        RelationalSales(read_stored_model(spark, data_dir))
    )


def top_communes_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten communes by total price and the top ten by mean price."""
    return reports.top_communes_by_value(
        RelationalSales(read_stored_model(spark, data_dir))
    )


def sales_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by year and transaction type."""
    return reports.sales_volume(RelationalSales(read_stored_model(spark, data_dir)))


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar month's share of sales."""
    return reports.sales_seasonality(
        RelationalSales(read_stored_model(spark, data_dir))
    )


def top_departments_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departments by sale count."""
    return reports.top_departments_by_activity(
        RelationalSales(read_stored_model(spark, data_dir))
    )


def top_communes_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten communes by sale count."""
    return reports.top_communes_by_activity(
        RelationalSales(read_stored_model(spark, data_dir))
    )


def value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean coordinates, sale counts and prices per commune and per department."""
    return reports.value_map(RelationalSales(read_stored_model(spark, data_dir)))


def value_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale counts and prices by property type."""
    return reports.value_by_property_type(
        RelationalSales(read_stored_model(spark, data_dir))
    )


def value_vs_built_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by built area, in bands of 25 square metres."""
    return reports.value_vs_built_area(
        RelationalSales(read_stored_model(spark, data_dir))
    )


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for all combinations of the year, department, nature and type filters."""
    return reports.filter_totals(RelationalSales(read_stored_model(spark, data_dir)))
