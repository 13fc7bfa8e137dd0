"""Run the data quality reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from propmart.plans.quality import integrity, profile, repeats
from propmart.sources.dataset import read_flat_rows, read_stored_model
from propmart.sources.namespace import Namespace


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning would discard or truncate in each source column."""
    return profile.profile_columns(read_flat_rows(spark, data_dir))


def key_dependency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the relational model's functional dependencies in the flat file."""
    return profile.dependency_report(read_flat_rows(spark, data_dir))


def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes in the releases that are missing from the stored lookup tables."""
    return profile.find_unknown_codes(
        read_flat_rows(spark, data_dir), read_stored_model(spark, data_dir)
    )


def repeated_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the flat file and report the rows that had duplicates."""
    target = Namespace.temporary(spark, "staging")
    return repeats.deduplicate_rows(read_flat_rows(spark, data_dir), target)


def double_recorded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deeds recorded under multiple sale IDs, which the dashboard would double-count."""
    return repeats.double_recorded_sales(read_flat_rows(spark, data_dir))


def model_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values and rows that violate each primary and foreign key of the stored model."""
    return integrity.constraint_violations(read_stored_model(spark, data_dir))
