"""Incremental Parquet tables with idempotent batch writes that tolerate failures and reruns.

Each batch is a ``batch=N`` directory, committed once Spark writes its ``_SUCCESS`` marker.
Rewriting a committed batch is a no-op, while an uncommitted batch is overwritten. A layout file in
the table directory records the schema and key, so any reader of the namespace sees the right rows.
"""

import json
import logging
from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propmart.functions.quoting import identifier
from propmart.operators.dedup import dedup_keep_first
from propmart.operators.joins import balanced_join
from propmart.sources import files

if TYPE_CHECKING:
    from propmart.sources.namespace import Namespace

log = logging.getLogger(__name__)

LAYOUT_FILE = "_LAYOUT"

_BATCH_ID_EXPR = "bigint(regexp_extract(_metadata.file_path, '.*/batch=([0-9]+)'))"

# Directories created by this run, which are the only ones it may delete.
_created: set[str] = set()


class SnapshotExpired(LookupError):
    """Raised when the requested table version is no longer available after compaction."""


class AppendTable:
    """An append-only table that reads as the union of its batches."""

    key: Sequence[str] = ()
    snapshot_every: int | None = None

    def __init__(
        self,
        namespace: "Namespace",
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.namespace = namespace
        self.name = name
        self.schema = schema
        self.partition_by = partition_by

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(int(label) for label in self._complete() if label.isdigit())

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def has_batch(self, batch: int | str) -> bool:
        """Return whether ``batch`` is committed."""
        return files.exists(self.namespace.spark, self._path(batch, "_SUCCESS"))

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write ``rows`` as the given batch, unless that batch is already committed."""
        self._store(rows, batch)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the version preceding batch ``before``."""
        return self.read_batch(
            *(n for n in self.batches() if before is None or n < before)
        )

    def read_batch(self, *batches: int | str) -> DataFrame:
        """Read the given batches without listing or opening any other directory."""
        reader = self.namespace.spark.read.schema(self.schema)
        if batches:
            reader = reader.option("basePath", self.namespace.path(self.name))
        return reader.parquet(*map(self._path, batches)).selectExpr(*self.schema.names)

    def as_sql(self) -> str:
        """Return a SQL query that reads the table, including batches written later."""
        return f"SELECT {self._column_list} FROM {self._sql_source}"

    @property
    def _column_list(self) -> str:
        return ", ".join(map(identifier, self.schema.names))

    @property
    def _sql_source(self) -> str:
        return f"parquet.{identifier(self.namespace.path(self.name))}"

    def _store(self, rows: DataFrame, batch: int | str) -> None:
        if self.has_batch(batch):
            return
        spark = self.namespace.spark
        layout_path = self.namespace.path(f"{self.name}/{LAYOUT_FILE}")
        if not files.read_text_file(spark, layout_path):
            layout = {
                "kind": type(self).__name__,
                "key": self.key,
                "columns": self.schema.json(),
            }
            layout["snapshot_every"] = self.snapshot_every
            files.write_text_file(spark, layout_path, json.dumps(layout))
        output_df = rows.selectExpr(*self.schema.names)
        self.namespace.write(f"{self.name}/batch={batch}", output_df, self.partition_by)
        _created.add(self._path(batch))

    def _complete(self) -> list[str]:
        marker_paths = files.glob(self.namespace.spark, self._path("*", "_SUCCESS"))
        return [path.split("/")[-2].removeprefix("batch=") for path in marker_paths]

    def _path(self, batch: int | str, file_name: str = "") -> str:
        return self.namespace.path(f"{self.name}/batch={batch}/{file_name}")


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where each batch is applied as an upsert.

    Batch IDs are consecutive and start at 0. A batch normally stores only its own rows, so write
    cost does not grow with the table. Read cost is bounded either by a full snapshot every
    ``snapshot_every`` batches or by calling ``compact``.
    """

    def __init__(
        self,
        namespace: "Namespace",
        name: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int | None = 16,
    ):
        super().__init__(namespace, name, schema)
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def write(self, rows: DataFrame, batch: int) -> None:
        """Upsert ``rows`` as the given batch. Keys must be unique and non-null."""
        if (
            self.snapshot_every is None
            or len(self._layers(batch)) < self.snapshot_every
        ):
            super().write(rows, batch)
        else:
            self.replace(
                self._overlay(self.read(batch), rows.select(*self.schema.names)), batch
            )

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Write a full snapshot as the given batch. ``rows`` must include every existing key."""
        if not self.has_batch(batch):
            super().write(rows, batch)
            # If the job fails here, the batch is read as a large delta, which is still correct.
            files.write_text_file(self.namespace.spark, self._path(batch, "_SNAPSHOT"))

    def read(
        self, before: int | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or the version preceding batch ``before``.

        If ``keys_df`` is given, stored rows are filtered to those keys before merging. When Spark
        estimates the keys to be small, it broadcasts them and avoids shuffling unmatched rows.
        """

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys_df is None
                else balanced_join(rows, keys_df, self.key, "left_semi")
            )

        layers = self._layers(self.next_batch() if before is None else before)
        rows = filter_by_keys(self.read_batch(*layers[:1]))
        if delta_batches := layers[1:]:
            changes_df = self.read_batch(*delta_batches).withColumn(
                "batch", F.expr(_BATCH_ID_EXPR)
            )
            rows = self._overlay(
                rows, self._latest(filter_by_keys(changes_df)).drop("batch")
            )
        return rows.selectExpr(*self.schema.names)

    def versions(self) -> DataFrame:
        """Return all stored rows, including those not visible in any readable table version."""
        return self.read_batch(*self._complete())

    def compact(self, oldest_batch: int) -> None:
        """Compact history, retaining only rows visible in versions from ``oldest_batch`` onward.

        Earlier rows that are still live are merged into one *base*. Readers switch to it once it
        is committed, and only then are the superseded batches deleted, so a failure loses no data.
        Superseded directories from earlier runs are no longer read, but are left for their owner
        to delete.
        """
        if self.snapshot_every is not None:
            raise ValueError("a table that takes snapshots is not compacted")
        if oldest_batch < max(self.oldest_kept(), 1):
            return
        if not self.has_batch(_base(oldest_batch)):
            updated_keys = self.read_batch(oldest_batch).select(*self.key)
            self._store(
                self.read(oldest_batch).join(updated_keys, self.key, "left_anti"),
                _base(oldest_batch),
            )
        compacted_labels = [
            label for label in self._complete() if _number(label) < oldest_batch
        ]
        for label in sorted(set(compacted_labels) - {_base(oldest_batch)}, key=_number):
            if (batch_dir := self._path(label)) in _created:
                file_system, path = files.resolve_hadoop_path(
                    self.namespace.spark, batch_dir
                )
                file_system.delete(path, True)
                _created.remove(batch_dir)
            else:
                log.warning("%s is outdated and can be removed", batch_dir)

    def oldest_kept(self) -> int:
        """Return the oldest batch ID whose table version has not been expired by compaction."""
        return max(
            (_number(label) + 1 for label in self._complete() if "base" in label),
            default=0,
        )

    def as_sql(self) -> str:
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {_BATCH_ID_EXPR} DESC)"
        ranked_query = f"SELECT *, {rank_expr} AS _rank FROM {self._sql_source}"
        return f"SELECT {self._column_list} FROM ({ranked_query}) WHERE _rank = 1"

    def _layers(self, before: int) -> list[int | str]:
        """List the batches that make up a table version, in order from its snapshot or base."""
        if self.snapshot_every is None:
            oldest_batch = self.oldest_kept()
            if oldest_batch and before <= oldest_batch:
                raise SnapshotExpired(
                    f"{self.name} no longer keeps its state before batch {before}"
                )
            base = [_base(oldest_batch)] if oldest_batch else []
            return base + [
                batch for batch in self.batches() if oldest_batch <= batch < before
            ]
        # A stream's batch count is unbounded, so scan backwards instead of listing every batch.
        layers = []
        for batch in filter(self.has_batch, reversed(range(before))):
            layers.insert(0, batch)
            if files.exists(self.namespace.spark, self._path(batch, "_SNAPSHOT")):
                break
        return layers

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return dedup_keep_first(changes_df, self.key, [F.desc("batch")])

    def _overlay(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, self.key, "left_anti").unionByName(
            updates_df
        )


class GroupedTable(KeyedTable):
    """A ``KeyedTable`` that allows multiple rows per key and replaces them as a group."""

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_batches = changes_df.groupBy(*self.key).agg(
            F.max("batch").alias("batch")
        )
        return balanced_join(
            changes_df, latest_batches, [*self.key, "batch"], "left_semi"
        )

    def _overlay(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        updated_keys = updates_df.select(*self.key).distinct()
        return balanced_join(
            existing_df, updated_keys, self.key, "left_anti"
        ).unionByName(updates_df)


def open_batched_table(namespace: "Namespace", name: str) -> AppendTable | None:
    """Open the batched table ``name``, or return None if it has no layout metadata."""
    layout_json = files.read_text_file(
        namespace.spark, namespace.path(f"{name}/{LAYOUT_FILE}")
    )
    if not layout_json:
        return None
    layout = json.loads(layout_json)
    schema = StructType.fromJson(json.loads(layout["columns"]))
    if not layout["key"]:
        return AppendTable(namespace, name, schema)
    table_cls = GroupedTable if layout["kind"] == GroupedTable.__name__ else KeyedTable
    return table_cls(namespace, name, schema, layout["key"], layout["snapshot_every"])


def _base(oldest_batch: int) -> str:
    """Return the label of the compacted base that replaces all batches before ``oldest_batch``."""
    return f"{oldest_batch - 1}-base"


def _number(label: str) -> int:
    return int(label.removesuffix("-base"))
