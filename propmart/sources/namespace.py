"""A namespace is a folder that holds one Parquet folder per table."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propmart.concurrency import run_concurrently
from propmart.functions.quoting import identifier, literal
from propmart.sources import files, scratch
from propmart.sources.batched import LAYOUT_FILE, open_batched_table

_STATE_FILE = "_STATE"
_BUILDING, _COMPLETE = "building", "complete"
# The folder name under which Spark stores a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncompleteNamespace(RuntimeError):
    """Raised when a rebuild has not finished, so the tables may be a mix of old and new."""


@dataclass(frozen=True)
class Namespace:
    """A collection of tables stored under ``folder``, which is created on the first write."""

    spark: SparkSession
    folder: str

    @classmethod
    def temporary(cls, spark: SparkSession, prefix: str) -> Self:
        """Create an empty namespace in the shared scratch folder."""
        return cls(spark, scratch.create_scratch_folder(spark, prefix))

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.folder}/{table}"

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read ``table``. Pass ``schema`` to skip schema inference.

        For a batched table, return only the current rows rather than every stored version.
        """
        if batched_table := open_batched_table(self, table):
            requested_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            return batched_table.read().select(
                *(requested_schema or batched_table.schema).names
            )
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(table))

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(table))
        return self.read(table, df.schema)

    def replace_partition(
        self, table: str, df: DataFrame, column: str, value: int | None
    ) -> None:
        """Overwrite one partition of ``table`` with the matching rows of ``df``, if any.

        If interrupted, the namespace stays incomplete until the same partition is rewritten.
        """
        partition = f"{table}/{column}={_NULL_PARTITION if value is None else value}"
        state = f"{_BUILDING} {partition}"
        if files.read_text_file(self.spark, self.path(_STATE_FILE)) != state:
            self.require_complete()
        with self.rebuilding(state):
            self.write(partition, df.filter(df[column].eqNullSafe(value)).drop(column))

    @contextmanager
    def rebuilding(self, state: str = _BUILDING) -> Iterator[None]:
        """Mark the namespace as incomplete until the block exits successfully."""
        files.write_text_file(self.spark, self.path(_STATE_FILE), state)
        yield
        files.write_text_file(self.spark, self.path(_STATE_FILE), _COMPLETE)

    def require_complete(self) -> None:
        """Raise ``IncompleteNamespace`` if a rebuild is in progress or was interrupted."""
        if files.read_text_file(self.spark, self.path(_STATE_FILE)) not in (
            None,
            _COMPLETE,
        ):
            raise IncompleteNamespace(
                f"{self.folder} is half rebuilt; run its job again"
            )

    def register(self, database: str) -> None:
        """Register every stored table in the catalog as a view named ``database.table``."""
        location = literal(self.path("_catalog"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {location}"
        )
        for marker_path in files.glob(
            self.spark, self.path(f"*/{{_SUCCESS,{LAYOUT_FILE}}}")
        ):
            table = marker_path.split("/")[-2]
            batched_table = open_batched_table(self, table)
            parquet_query = f"SELECT * FROM parquet.{identifier(self.path(table))}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {identifier(database)}.{identifier(table)} "
                f"AS {batched_table.as_sql() if batched_table else parquet_query}"
            )


def rebuild_tables(
    tables: Mapping[str, DataFrame], namespace: Namespace
) -> dict[str, DataFrame]:
    """Idempotently overwrite all ``tables`` in ``namespace`` and return the written tables."""
    write_tasks = {
        name: partial(namespace.write, name, df) for name, df in tables.items()
    }
    with namespace.rebuilding():
        return run_concurrently(namespace.spark, write_tasks)


def insert_select(
    df: DataFrame, namespace: Namespace, table: str, columns: Sequence[str]
) -> None:
    """Append ``columns`` of ``df`` to an unpartitioned table by name; other columns are null."""
    schema = namespace.read(table).schema
    if unknown_columns := sorted(set(columns) - set(schema.names)):
        raise ValueError(f"{table} has no column {', '.join(unknown_columns)}")
    df.select(*columns).to(schema).write.mode("append").parquet(namespace.path(table))
