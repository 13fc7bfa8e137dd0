"""Streaming ingestion: cast and validate flat rows, and deduplicate them by sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from propmart.concurrency import run_concurrently
from propmart.operators.cleaning import coerce_to_schema
from propmart.operators.constraints import storage_schema
from propmart.operators.joins import lookup_left
from propmart.plans.flat import select_keyed_rows
from propmart.schema import FLAT_SCHEMA, METADATA_TYPES, SALES, SOURCE_TYPES
from propmart.sources.batched import AppendTable, KeyedTable
from propmart.sources.namespace import Namespace
from propmart.streaming.job import StreamJob, cached


class RowLoader(StreamJob):
    """Append typed valid rows to ``clean_rows`` and raw invalid rows to ``quarantined_rows``."""

    def __init__(self, target: Namespace, communes: DataFrame):
        super().__init__(target)
        self.communes = communes.selectExpr("code_commune", "true AS commune_known")
        clean_schema = storage_schema(METADATA_TYPES | SOURCE_TYPES)
        self.accepted = AppendTable(
            target, "clean_rows", clean_schema, ["date_publication"]
        )
        quarantine_schema = StructType(list(FLAT_SCHEMA)).add("outcome", "string")
        self.quarantine = AppendTable(target, "quarantined_rows", quarantine_schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        outcome_expr = """CASE WHEN invalid != '' THEN 'invalid_value'
                          WHEN id_mutation IS NULL OR id_parcelle IS NULL OR code_commune IS NULL
                          THEN 'missing_key'
                          WHEN commune_known THEN 'accepted'
                          ELSE 'unknown_commune' END AS outcome"""
        typed_df = coerce_to_schema(
            batch_df.selectExpr("*", "struct(*) AS raw"), SOURCE_TYPES, "invalid"
        )
        validated_df = lookup_left(
            typed_df, self.communes, ["code_commune"], ["commune_known"]
        )
        validated_df = validated_df.selectExpr("*", outcome_expr)
        accepted_df = validated_df.filter("outcome = 'accepted'")
        rejected_df = validated_df.filter("outcome != 'accepted'").select(
            "raw.*", "outcome"
        )
        # Validating the batch twice is cheaper than caching both its raw and typed columns.
        write_tasks = {
            "accepted": lambda: self.accepted.write(accepted_df, batch_id),
            "rejected": lambda: self.quarantine.write(rejected_df, batch_id),
        }
        run_concurrently(self.target.spark, write_tasks)

    def result(self) -> DataFrame:
        """Return the row count and ``row_order`` range per release and validation outcome."""
        accepted_df = self.accepted.read().selectExpr(
            *METADATA_TYPES, "'accepted' AS outcome"
        )
        return (
            accepted_df.unionByName(
                self.quarantine.read().select(*METADATA_TYPES, "outcome")
            )
            .groupBy("date_publication", "outcome")
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("min(row_order) AS first_row_order"),
                F.expr("max(row_order) AS last_row_order"),
            )
        )


class FirstSales(StreamJob):
    """Upsert each sale's row with the lowest ``row_order`` seen so far into ``first_sales``."""

    columns = tuple(SALES.kinds)

    def __init__(self, target: Namespace):
        super().__init__(target)
        column_types = SALES.kinds | {"row_order": LongType(), "rows_seen": LongType()}
        self.sales = KeyedTable(
            target, "first_sales", storage_schema(column_types), SALES.key
        )

    def transform(self, flat_df: DataFrame) -> DataFrame:
        """Aggregate the stream by sale, emitting only the sales updated in each batch."""
        sale_key, *value_columns = SALES.kinds
        first_row_expr = (
            f"min_by(struct({', '.join(value_columns)}, row_order), row_order) AS first"
        )
        return (
            select_keyed_rows(flat_df, [sale_key], *value_columns)
            .groupBy(sale_key)
            .agg(F.expr(first_row_expr), F.expr("count(*) AS rows_seen"))
            .select(sale_key, "first.*", "rows_seen")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Spark commits streaming state only when the batch is evaluated, so evaluate it
            # exactly once, even if it was already written before a restart.
            batch_df.count()
            self.sales.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per sale, with the number of source rows received for it."""
        return self.sales.read()
