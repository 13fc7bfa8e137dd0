"""Monitor incoming sales for price outliers and bursts of sales on the same parcel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propmart.model import Model
from propmart.operators.constraints import storage_schema
from propmart.operators.joins import balanced_join
from propmart.operators.quantiles import discrete_quantile
from propmart.plans.flat import select_keyed_rows
from propmart.plans.places import with_department
from propmart.schema import AMOUNT_TYPE, get_source_types
from propmart.sources.batched import AppendTable, KeyedTable
from propmart.sources.namespace import Namespace
from propmart.streaming.job import (
    BATCH_TIMESTAMP_EXPR,
    StreamJob,
    cached,
    collect_batch_timestamps,
)

_ALERT_COLUMNS = ["id_mutation", "code_departement", "valeur_fonciere"]
_EVENT_COLUMNS = ["id_parcelle", "id_mutation", "date_mutation"]
_BURSTS_SCHEMA = "id_parcelle STRING, runs ARRAY<STRUCT<first_date: DATE, last_date: DATE, sale_count: BIGINT>>"


class PriceAlerts(StreamJob):
    """Append sales priced above their department's threshold to ``price_alerts``, deduplicated.

    A department's threshold is the ``quantile`` of its positive prices in ``history``. Thresholds
    are persisted when the job is first initialized, so they stay the same across restarts.
    """

    columns = _ALERT_COLUMNS

    def __init__(self, target: Namespace, history: Model, quantile: float = 0.99):
        super().__init__(target)
        threshold_types = {"threshold_value": AMOUNT_TYPE}
        self.alerts = AppendTable(
            target,
            "price_alerts",
            storage_schema(get_source_types(*_ALERT_COLUMNS) | threshold_types),
        )
        self.thresholds = AppendTable(
            target,
            "price_thresholds",
            storage_schema(get_source_types("code_departement") | threshold_types),
        )
        if not self.thresholds.batches():
            sales_df = with_department(
                history.sales.filter("valeur_fonciere > 0"), history
            )
            thresholds_df = discrete_quantile(
                sales_df,
                ["code_departement"],
                "valeur_fonciere",
                quantile,
                "threshold_value",
            )
            self.thresholds.write(thresholds_df, batch=0)

    def transform(self, flat_df: DataFrame) -> DataFrame:
        prices_df = select_keyed_rows(flat_df, _ALERT_COLUMNS).select(*_ALERT_COLUMNS)
        joined_df = prices_df.join(self.thresholds.read(), "code_departement")
        return joined_df.filter("valeur_fonciere > threshold_value").dropDuplicates(
            _ALERT_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation to commit the deduplication state, even if already written.
            batch_df.count()
            self.alerts.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per sale, department and price that raised an alert."""
        return self.alerts.read()


class ParcelBursts(StreamJob):
    """Upsert each parcel's bursts of at least ``min_sales`` sales into ``parcel_bursts``.

    Consecutive sales in a burst are at most ``max_gap_days`` apart. A late sale can extend or merge
    bursts, so all events are retained and each batch recomputes the parcels it affects. Spark's
    state store tracks which batches contain a parcel's events, and only those are read.
    """

    columns = _EVENT_COLUMNS

    def __init__(self, target: Namespace, max_gap_days: int = 90, min_sales: int = 3):
        super().__init__(target)
        self.max_gap_days = max_gap_days
        self.min_sales = min_sales
        self.events = AppendTable(
            target, "parcel_events", storage_schema(get_source_types(*_EVENT_COLUMNS))
        )
        self.bursts = KeyedTable(
            target, "parcel_bursts", StructType.fromDDL(_BURSTS_SCHEMA), ["id_parcelle"]
        )

    def transform(self, flat_df: DataFrame) -> DataFrame:
        """Emit each batch's events, plus one row per affected parcel with its batch timestamps."""
        events_df = select_keyed_rows(flat_df, _EVENT_COLUMNS).selectExpr(
            *_EVENT_COLUMNS, f"{BATCH_TIMESTAMP_EXPR} AS now"
        )
        parcels_df = events_df.groupBy("id_parcelle").agg(
            F.expr("collect_set(now) AS stamps")
        )
        return events_df.unionByName(parcels_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_timestamp, timestamps = collect_batch_timestamps(batch_df)
            if batch_timestamp is not None:
                self.events.write(
                    batch_df.filter("now IS NOT NULL")
                    .select(*_EVENT_COLUMNS)
                    .distinct(),
                    batch_timestamp,
                )
                timestamps.append(batch_timestamp)
            affected_parcels_df = batch_df.filter("now IS NULL").select("id_parcelle")
            stored_df = self.events.read_batch(*timestamps)
            events_df = balanced_join(
                stored_df, affected_parcels_df, ["id_parcelle"], "left_semi"
            )
            # Bursts only grow, so a parcel that had one still has one and no deletes are needed.
            self.bursts.write(self._bursts(events_df), batch_id)

    def result(self) -> DataFrame:
        """Return one row per burst, with its first date, last date and sale count."""
        return self.bursts.read().selectExpr("id_parcelle", "inline(runs)")

    def _bursts(self, events_df: DataFrame) -> DataFrame:
        # Sessionize over distinct dates, which keeps the window small even for skewed parcels.
        day_keys = ["id_parcelle", "date_mutation"]
        window = Window.partitionBy("id_parcelle").orderBy("date_mutation")
        gap_days = F.datediff("date_mutation", F.lag("date_mutation").over(window))
        days_df = (
            events_df.select(*day_keys)
            .distinct()
            .withColumn("breaks", gap_days > self.max_gap_days)
        )
        days_df = days_df.withColumn("run", F.count_if("breaks").over(window))
        return (
            balanced_join(events_df, days_df, day_keys)
            .groupBy("id_parcelle", "run")
            .agg(
                F.expr("min(date_mutation) AS first_date"),
                F.expr("max(date_mutation) AS last_date"),
                F.expr("count(DISTINCT id_mutation) AS sale_count"),
            )
            .filter(f"sale_count >= {self.min_sales}")
            .groupBy("id_parcelle")
            .agg(
                F.expr(
                    "collect_list(struct(first_date, last_date, sale_count)) AS runs"
                )
            )
        )
