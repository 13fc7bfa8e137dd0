"""Import job: overwrite the relational model with the contents of a flat file."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import Future
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart import schema
from propmart.concurrency import job_pool
from propmart.functions.cleaning import ISO_DATE
from propmart.operators.constraints import CheckedTable
from propmart.operators.joins import count_children
from propmart.operators.reshape import row_counts, table_shape, union_all
from propmart.plans.flat import select_clean_columns
from propmart.plans.ingest.normalize import normalize
from propmart.sources.csv_files import CORRUPT_RECORD, scan_csv, split_malformed_records
from propmart.sources.namespace import Namespace
from propmart.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_rows"
MALFORMED_RECORDS_TABLE = "malformed_records"
STAGING_TABLE = "typed_rows"


@dataclass(frozen=True)
class SourceFormat:
    """A source's date format, and whether its quoted CSV fields contain line breaks.

    Large files with ``multi_line`` records are first copied into chunks, which takes extra passes.
    """

    date_format: str = ISO_DATE
    multi_line: bool = False


@dataclass(frozen=True)
class ImportReport:
    """Input size, plus ``inserted`` and ``skipped`` row counts per ``table_name``.

    ``input_rows`` includes the ``malformed_records`` that were quarantined before the load.
    """

    input_rows: int
    input_columns: int
    malformed_records: int
    tables: DataFrame


def import_flat(
    source: DataFrame | str,
    target: Namespace,
    on_written: Callable[[str], None] | None = None,
    layout: SourceFormat = SourceFormat(),
) -> ImportReport:
    """Load flat rows, or the CSV files at a path, into the eleven tables of ``target``.

    Invalid rows never fail the job: they are quarantined in ``rejected_rows``. CSV records that are
    corrupt or have too many fields go only to ``malformed_records``. Each table is overwritten
    after its parents, and ``on_written`` is then called with its name. An interrupted import leaves
    ``target`` marked as incomplete; the job is idempotent, so it is safe to rerun.
    """
    with scratch_scope(target.spark):
        if isinstance(source, str):
            source = scan_csv(target.spark, source, layout.multi_line)
        flat, malformed = split_malformed_records(source)
        tables = normalize(with_optional_columns(flat), date_format=layout.date_format)
        with target.rebuilding(), job_pool(target.spark, 2) as submit, closing(tables):
            shape_future = submit(
                table_shape(source.drop(*schema.METADATA_TYPES, CORRUPT_RECORD)).first
            )
            malformed_future = submit(
                lambda: target.write(MALFORMED_RECORDS_TABLE, malformed).count()
            )
            counts = _write_tables(tables, target, on_written)
            shape = shape_future.result()
            malformed_count = malformed_future.result()
    log.info(
        "imported %d rows of %d columns, %d of them malformed", *shape, malformed_count
    )
    return ImportReport(shape.row_count, shape.column_count, malformed_count, counts)


def _write_tables(
    tables: Iterable[CheckedTable],
    target: Namespace,
    on_written: Callable[[str], None] | None,
) -> DataFrame:
    """Write each table as soon as its parents are written; return inserted and skipped counts."""

    def write_table(table: CheckedTable, parent_futures: list[Future]) -> DataFrame:
        for future in parent_futures:
            future.result()
        written = target.write(table.spec.name, table.accepted)
        if on_written:
            on_written(table.spec.name)
        return written

    checked_tables, futures = [], {}
    with job_pool(target.spark, len(schema.TABLES)) as submit:
        for table in tables:
            checked_tables.append(table)
            parents = schema.TABLES[table.spec.name].parents.values()
            futures[table.spec.name] = submit(
                write_table, table, [futures[name] for name in parents]
            )
        rejected = write_quarantine(checked_tables, target)
        inserted = row_counts(
            {name: future.result() for name, future in futures.items()}
        )
    inserted = inserted.withColumnRenamed("row_count", "inserted")
    return count_children(inserted, rejected, "table_name", "skipped")


def write_quarantine(tables: Iterable[CheckedTable], target: Namespace) -> DataFrame:
    """Write every rejected row with its table name, raw key, reason and raw values as JSON."""

    def to_quarantine_rows(table: CheckedTable) -> DataFrame:
        first_key, second_key, *_ = [f"string(raw.{key})" for key in table.spec.key] + [
            "''"
        ]
        return table.rejected.selectExpr(
            f"'{table.spec.name}' AS table_name",
            f"{first_key} AS raw_key",
            f"{second_key} AS raw_key2",
            "reason",
            "to_json(raw) AS raw_values",
        )

    # Rejected rows are sparse; rebalance to avoid a small file per partition of every table.
    return target.write(
        QUARANTINE_TABLE, union_all(map(to_quarantine_rows, tables)).hint("rebalance")
    )


def write_staging(flat: DataFrame, target: Namespace) -> DataFrame:
    """Write all flat rows to the typed staging table, listing failed casts in ``invalid_columns``."""
    typed = select_clean_columns(
        flat, *schema.SOURCE_COLUMNS, invalid="invalid_columns"
    )
    return target.write(STAGING_TABLE, typed)


def with_optional_columns(flat: DataFrame) -> DataFrame:
    """Add missing optional columns as nulls; raise ``ValueError`` if required ones are missing."""
    present = set(flat.columns)
    required = {"row_order", *schema.REQUIRED_COLUMNS}
    for lot_column, dependent_columns in schema.LOT_DEPENDENT_COLUMNS.items():
        required.update(dependent_columns if lot_column in present else ())
    if missing := sorted(required - present):
        raise ValueError(f"the source lacks required columns: {', '.join(missing)}")
    missing_optional = [name for name in schema.SOURCE_COLUMNS if name not in present]
    return flat.withColumns(dict.fromkeys(missing_optional, F.expr("string(NULL)")))
