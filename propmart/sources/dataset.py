"""Readers for the Parquet tables in a data directory, used by the built-in queries.

* ``mutation_rows``: the flat source rows from all releases.
* ``csv_lines``: an archive of delivered CSV files, one row per line.
* ``rel_*``: the relational model written by a previous load.
"""

from pyspark.sql import DataFrame, SparkSession

from propmart import schema
from propmart.model import Model
from propmart.operators.constraints import TableSpec
from propmart.operators.dedup import distinct_values
from propmart.sources import files
from propmart.sources.namespace import Namespace

# Maps model table names to their names in a data directory. Departments are derived from communes.
STORED_NAMES = {
    schema.COMMUNES.name: "rel_commune",
    schema.STREETS.name: "rel_voie",
    schema.PARCELS.name: "rel_parcelle",
    schema.LAND_USES.name: "rel_nature_culture",
    schema.PARCEL_LAND_USES.name: "rel_parcelle_culture",
    schema.PROPERTY_TYPES.name: "rel_type_local",
    schema.LOTS.name: "rel_lot",
    schema.SALES.name: "rel_mutation",
    schema.PROPERTIES.name: "rel_bien",
    schema.PROPERTY_LOTS.name: "rel_lot_bien",
}


def read_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat source rows from all releases."""
    return spark.read.schema(schema.FLAT_SCHEMA).parquet(
        f"{data_dir}/mutation_rows.parquet"
    )


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the delivered CSV files."""
    reader = spark.read.schema("file_name STRING, line_no BIGINT, line_text STRING")
    return reader.parquet(f"{data_dir}/csv_lines.parquet")


def read_stored_model(spark: SparkSession, data_dir: str) -> Model:
    """Read the previously loaded relational model. ``data_dir`` may also be an import target."""
    namespace = Namespace(spark, data_dir)
    if files.exists(spark, namespace.path(schema.SALES.name)):
        return Model.stored_in(namespace)

    def read_table(spec: TableSpec) -> DataFrame:
        if spec is schema.DEPARTMENTS:
            return distinct_values(read_table(schema.COMMUNES), "code_departement")
        path = f"{data_dir}/{STORED_NAMES[spec.name]}.parquet"
        return spark.read.schema(spec.schema).parquet(path)

    return Model(read_table)


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the ten previously loaded tables, keyed by model table name with parent tables first."""
    model = read_stored_model(spark, data_dir)
    return {name: model.read(schema.TABLES[name]) for name in STORED_NAMES}
