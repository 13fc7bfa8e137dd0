"""Incremental monthly aggregates that stay correct when a later release revises a sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propmart.functions.prices import cast_to_sum_type
from propmart.operators.cleaning import drop_null_keys
from propmart.operators.constraints import storage_schema
from propmart.operators.dates import add_date_parts
from propmart.operators.dedup import dedup_keep_first
from propmart.operators.reshape import union_all
from propmart.plans.flat import select_keyed_rows
from propmart.schema import METADATA_TYPES, get_source_types
from propmart.sources.batched import AppendTable, KeyedTable
from propmart.sources.namespace import Namespace
from propmart.streaming.job import (
    BATCH_TIMESTAMP_EXPR,
    StreamJob,
    cached,
    collect_batch_timestamps,
)

_MONTH_KEY = ("code_departement", "annee", "mois")
_TOTALS_SCHEMA = """code_departement STRING, annee INT, mois INT,
                    sale_count BIGINT, priced_count BIGINT, total_value DECIMAL(25, 2)"""


class MonthlyTotals(StreamJob):
    """Maintain sale counts and price totals per department and month in ``monthly_totals``.

    Each sale is represented by the first row of its latest release. When a higher-precedence row
    arrives, the old row is retracted from the totals and the new one is added. Spark's state store
    tracks each sale's top-ranked row and the batches the sale appeared in, so only revised sales
    are looked up in ``counted_sales``, and only in those batches.
    """

    columns = ("id_mutation", "date_mutation", "code_departement", "valeur_fonciere")

    def __init__(self, target: Namespace):
        super().__init__(target)
        sales_schema = storage_schema(METADATA_TYPES | get_source_types(*self.columns))
        self.sales = AppendTable(target, "counted_sales", sales_schema)
        totals_schema = StructType.fromDDL(_TOTALS_SCHEMA)
        self.totals = KeyedTable(target, "monthly_totals", totals_schema, _MONTH_KEY)

    def transform(self, flat_df: DataFrame) -> DataFrame:
        """Emit the highest-precedence row seen so far for each sale in a batch."""
        sale_key, *value_columns = self.columns
        sort_fields = "-unix_date(date_publication) AS age, row_order, stamp"
        best_row_expr = f"min(struct({sort_fields}, date_publication, {', '.join(value_columns)})) AS best"
        return (
            select_keyed_rows(flat_df, [sale_key], *value_columns)
            .withColumn("stamp", F.expr(BATCH_TIMESTAMP_EXPR))
            .groupBy(sale_key)
            .agg(F.expr(best_row_expr), F.expr("collect_set(stamp) AS seen"))
            .selectExpr(sale_key, "best.*", f"{BATCH_TIMESTAMP_EXPR} AS now", "seen")
            .withColumn("stamps", F.expr("if(stamp = now, seen, NULL)"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_timestamp, previous_timestamps = collect_batch_timestamps(batch_df)
            changes_df = batch_df.filter("stamp = now")
            if batch_timestamp is not None:
                self.sales.write(changes_df, batch_timestamp)
            revised_ids_df = changes_df.filter("size(seen) > 1").select("id_mutation")
            previous_df = self.sales.read_batch(*previous_timestamps).join(
                revised_ids_df, "id_mutation", "left_semi"
            )
            order_by = [F.desc("date_publication"), "row_order"]
            superseded_df = dedup_keep_first(previous_df, ["id_mutation"], order_by)
            deltas = [
                _compute_deltas(changes_df, +1),
                _compute_deltas(superseded_df, -1),
            ]
            totals = union_all([self.totals.read(before=batch_id), *deltas]).groupBy(
                *_MONTH_KEY
            )
            totals = totals.agg(
                F.expr("sum(sale_count) AS sale_count"),
                F.expr("sum(priced_count) AS priced_count"),
                F.expr(f"{cast_to_sum_type('sum(total_value)')} AS total_value"),
            )
            self.totals.replace(totals, batch_id)

    def result(self) -> DataFrame:
        """Return one row per department and month with at least one sale."""
        monthly_df = self.totals.read().filter("sale_count > 0")
        return monthly_df.selectExpr(
            *_MONTH_KEY,
            "sale_count",
            "if(priced_count > 0, total_value, NULL) AS total_value",
            "try_divide(double(total_value), priced_count) AS mean_value",
        )


def _compute_deltas(sales_df: DataFrame, sign: int) -> DataFrame:
    """Return each sale's delta to the monthly totals; a negative ``sign`` retracts the sale."""
    valid_df = drop_null_keys(sales_df, ["date_mutation", "code_departement"])
    return add_date_parts(valid_df, "date_mutation").selectExpr(
        *_MONTH_KEY,
        f"{sign} AS sale_count",
        f"if(valeur_fonciere IS NULL, 0, {sign}) AS priced_count",
        f"{sign} * valeur_fonciere AS total_value",
    )
