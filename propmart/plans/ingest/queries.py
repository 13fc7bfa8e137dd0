"""Ingest jobs that run on a data folder and write their output to the shared scratch folder."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from propmart import schema
from propmart.model import Model
from propmart.plans.ingest import deliveries, load, losses, recovery
from propmart.plans.ingest.normalize import validate_table, normalize
from propmart.plans.star.extract import sale_extract
from propmart.sources import dataset
from propmart.sources.csv_files import write_lines
from propmart.sources.dataset import read_flat_rows
from propmart.sources.namespace import Namespace, rebuild_tables
from propmart.sources.scratch import create_scratch_folder


def import_flat_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat file into the relational model; count inserted and skipped rows per table."""
    return load.import_flat(
        read_flat_rows(spark, data_dir), Namespace.temporary(spark, "model")
    ).tables


def clean_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat file to a typed staging table that lists each row's invalid values."""
    return load.write_staging(
        read_flat_rows(spark, data_dir), Namespace.temporary(spark, "staging")
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected candidate row, with its table, raw key and rejection reason."""
    tables = normalize(read_flat_rows(spark, data_dir))
    return load.write_quarantine(tables, Namespace.temporary(spark, "rejects")).drop(
        "raw_values"
    )


def lost_sales_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rejected sales by the commune, parcel or street row that caused the rejection."""
    return losses.lost_sales_by_cause(read_flat_rows(spark, data_dir))


def load_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the departments from the flat file."""
    return validate_table(
        read_flat_rows(spark, data_dir), schema.DEPARTMENTS.name
    ).accepted


def load_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the communes in the flat file that have a department."""
    return validate_table(
        read_flat_rows(spark, data_dir), schema.COMMUNES.name
    ).accepted


def load_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the street codes in the flat file that first occur in an accepted commune."""
    return validate_table(read_flat_rows(spark, data_dir), schema.STREETS.name).accepted


def load_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parcels in the flat file that belong to an accepted commune."""
    return validate_table(read_flat_rows(spark, data_dir), schema.PARCELS.name).accepted


def load_land_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the land-use codes from the flat file, keeping the first label for each."""
    return validate_table(
        read_flat_rows(spark, data_dir), schema.LAND_USES.name
    ).accepted


def load_parcel_land_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the area per land use for each accepted parcel."""
    return validate_table(
        read_flat_rows(spark, data_dir), schema.PARCEL_LAND_USES.name
    ).accepted


def load_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the property types from the flat file, keeping the first label for each."""
    return validate_table(
        read_flat_rows(spark, data_dir), schema.PROPERTY_TYPES.name
    ).accepted


def load_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lot numbers from the five lot slots of the flat file."""
    return validate_table(read_flat_rows(spark, data_dir), schema.LOTS.name).accepted


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales in the flat file that have valid values and an accepted parcel and street."""
    return validate_table(read_flat_rows(spark, data_dir), schema.SALES.name).accepted


def load_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct properties of each accepted sale, numbered by first appearance."""
    return validate_table(
        read_flat_rows(spark, data_dir), schema.PROPERTIES.name
    ).accepted


def load_property_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bridge table linking each accepted property to every lot of its sale."""
    return validate_table(
        read_flat_rows(spark, data_dir), schema.PROPERTY_LOTS.name
    ).accepted


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, missing columns and malformed lines of each archived delivery."""
    return deliveries.audit_files(dataset.read_archived_lines(spark, data_dir))


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived deliveries as files and read them into one table of string columns."""
    archive = dataset.read_archived_lines(spark, data_dir)
    rows = deliveries.ingest_to_landing(
        _restore_archive(archive), Namespace.temporary(spark, "landing")
    )
    return deliveries.with_archive_line_numbers(rows.drop("row_order"), archive)


def import_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived deliveries as files, import them and return the loaded sales."""
    folder = _restore_archive(dataset.read_archived_lines(spark, data_dir))
    target = Namespace.temporary(spark, "model")
    deliveries.import_folder(folder, Namespace.temporary(spark, "landing"), target)
    return sale_extract(Model.stored_in(target)).select(
        "id_mutation",
        "date_mutation",
        "valeur_fonciere",
        "id_parcelle",
        "code_commune",
        "code_departement",
        "property_count",
        "lot_count",
    )


def rebuild_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the previous load with an interrupted import, rerun it and return the diff."""
    flat = read_flat_rows(spark, data_dir)
    previous = dataset.read_stored_tables(spark, data_dir)
    target = Namespace.temporary(spark, "model")
    rebuild_tables(previous, target)
    recovery.import_until(flat, target, last_table=schema.PARCELS.name)
    load.import_flat(flat, target)
    return recovery.diff_primary_keys(previous, Model.stored_in(target))


def _restore_archive(archive: DataFrame) -> str:
    folder = f"{create_scratch_folder(archive.sparkSession, 'deliveries')}/files"
    write_lines(archive, folder)
    return folder
