"""Replay a data folder's flat rows through the streaming jobs, out of order and with restarts."""

from pyspark.sql import DataFrame, SparkSession

from propmart.sources.dataset import read_flat_rows, read_stored_model
from propmart.sources.namespace import Namespace
from propmart.streaming.ingest import FirstSales, RowLoader
from propmart.streaming.replay import replay
from propmart.streaming.signals import ParcelBursts, PriceAlerts
from propmart.streaming.totals import MonthlyTotals


def stream_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows to a clean or quarantine table and return counts per release and outcome."""
    job = RowLoader(
        Namespace.temporary(spark, "stream"),
        read_stored_model(spark, data_dir).communes,
    )
    return replay(read_flat_rows(spark, data_dir), job)


def stream_first_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming rows, keeping the first row of each sale."""
    job = FirstSales(Namespace.temporary(spark, "stream"))
    return replay(read_flat_rows(spark, data_dir), job)


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales and prices per department, retracting superseded values."""
    job = MonthlyTotals(Namespace.temporary(spark, "stream"))
    return replay(read_flat_rows(spark, data_dir), job)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming sales priced above their department's historical 99th percentile."""
    job = PriceAlerts(
        Namespace.temporary(spark, "stream"), read_stored_model(spark, data_dir)
    )
    return replay(read_flat_rows(spark, data_dir), job)


def stream_parcel_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more sales of a parcel, each within 90 days of the previous one."""
    job = ParcelBursts(Namespace.temporary(spark, "stream"))
    return replay(read_flat_rows(spark, data_dir), job)
