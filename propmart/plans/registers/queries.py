"""Entry points that build the registers from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from propmart.plans.registers import addresses, sales, streets, territory
from propmart.sources.dataset import read_flat_rows, read_stored_model


def sale_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale, aggregated over its dispositions, parcels and premises."""
    return sales.sale_summary(read_flat_rows(spark, data_dir))


def lots_by_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-ownership lots keyed by parcel and number, as numbers repeat across buildings."""
    return sales.lots_by_parcel(read_flat_rows(spark, data_dir))


def streets_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streets keyed by commune and code, with their most frequent spelling."""
    return streets.build_street_directory(read_flat_rows(spark, data_dir))


def similar_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street names within a commune that are likely misspellings of each other."""
    return streets.similar_street_names(read_flat_rows(spark, data_dir))


def parcel_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each renumbered or subdivided parcel back to its original id."""
    return territory.parcel_lineage(read_stored_model(spark, data_dir).parcels)


def sales_by_current_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored sales by current commune, accounting for mergers."""
    flat = read_flat_rows(spark, data_dir)
    model = read_stored_model(spark, data_dir)
    return territory.sales_by_current_commune(flat, model)


def land_assemblies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parcels connected by shared sales into land assemblies."""
    return territory.land_assemblies(read_flat_rows(spark, data_dir))


def resolve_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each address variant in the releases and stored sales to its canonical id."""
    return addresses.resolve_addresses(
        read_flat_rows(spark, data_dir), read_stored_model(spark, data_dir)
    )
