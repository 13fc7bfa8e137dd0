"""Read delivered CSV files with varying headers, resolving columns by name.

A file is rejected entirely if its header lacks a required column, or if it is empty or hidden.
In accepted files, a malformed line is quarantined and never affects the next line.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.functions.csv_fields import parse_csv_fields
from propmart.functions.quoting import literals
from propmart.operators.dedup import dedup_keep_first
from propmart.operators.joins import balanced_join, lookup_left
from propmart.operators.ordered import rank_in_group
from propmart.plans.ingest.load import ImportReport, import_flat
from propmart.schema import LOT_DEPENDENT_COLUMNS, REQUIRED_COLUMNS, SOURCE_COLUMNS
from propmart.sources.csv_files import read_lines
from propmart.sources.namespace import Namespace, rebuild_tables
from propmart.sources.scratch import stage

DELIVERED_ROWS = "delivered_rows"
REJECTED_FILES = "refused_files"
MALFORMED_LINES = "malformed_lines"
LOAD_REPORT = "load_report"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_LINE_STATUSES = ("empty", "malformed", "short", "full")


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's column count, missing columns and line counts by status.

    ``lines`` has ``file_name``, ``line_no`` and ``line_text``. The lowest-numbered line of each
    file is its header.
    """
    first_lines = dedup_keep_first(lines, ["file_name"], ["line_no"])
    without_bom = F.regexp_replace("line_text", f"^{_BYTE_ORDER_MARK}", "")
    headers = _parse_headers(first_lines.withColumn("line_text", without_bom))
    counts = [
        F.expr(f"count_if(shape = '{status}') AS {status}_lines")
        for status in _LINE_STATUSES
    ]
    group_keys = ["file_name", "column_count", "missing_columns", "accepted"]
    return _split_lines(lines, headers).groupBy(*group_keys).agg(*counts)


def ingest_to_landing(folder: str, landing: Namespace) -> DataFrame:
    """Ingest the CSV files in ``folder`` into ``landing`` and return the valid rows.

    ``delivered_rows`` holds the source columns as strings, with short lines null-padded, plus
    ``file_name``, ``line_no`` and ``row_order``. Rejected files and lines are recorded in
    ``refused_files`` and ``malformed_lines``. Empty lines are skipped.
    """
    lines = read_lines(landing.spark, folder)
    headers = _parse_headers(lines.filter("line_no = 1"))
    parsed = _split_lines(lines, headers.filter("accepted"))
    ordered_fields = (
        "transform(positions, position -> nullif(get(fields, position), '')) AS texts"
    )
    valid = parsed.filter("shape IN ('short', 'full')").selectExpr("*", ordered_fields)
    column_exprs = [
        f"get(texts, {index}) AS {name}" for index, name in enumerate(SOURCE_COLUMNS)
    ]
    rejected = headers.filter("NOT accepted")
    malformed = parsed.filter("shape = 'malformed'")
    tables = {
        DELIVERED_ROWS: valid.selectExpr(
            "file_name", "line_no", "row_order", *column_exprs
        ),
        REJECTED_FILES: rejected.select("file_name", "missing_columns", "was_read"),
        MALFORMED_LINES: malformed.select("file_name", "line_no", "line_text"),
    }
    return rebuild_tables(tables, landing)[DELIVERED_ROWS]


def import_folder(folder: str, landing: Namespace, target: Namespace) -> ImportReport:
    """Load all accepted files in ``folder`` as one flat file, ordered by file name.

    Inserted and skipped row counts per table are also written to ``load_report`` in ``landing``.
    """
    report = import_flat(
        ingest_to_landing(folder, landing).drop("file_name", "line_no"), target
    )
    return replace(report, tables=landing.write(LOAD_REPORT, report.tables))


def with_archive_line_numbers(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Map ``line_no`` in rows read from restored files back to the numbering in ``archive``.

    The two differ only when a file's archived line numbers are not consecutive from 1.
    """
    is_consecutive = F.expr("min(line_no) = 1 AND max(line_no) = count(*) AS regular")
    if archive.groupBy("file_name").agg(is_consecutive).filter("NOT regular").isEmpty():
        return df
    line_numbers = archive.selectExpr("file_name", "line_no AS archived_as")
    line_numbers = rank_in_group(
        line_numbers, ["file_name"], ["archived_as"], "line_no"
    )
    joined = lookup_left(df, line_numbers, ["file_name", "line_no"], ["archived_as"])
    return joined.withColumn("line_no", F.col("archived_as")).select(*df.columns)


def _parse_headers(first_lines: DataFrame) -> DataFrame:
    """Return each file's missing columns and the field ``positions`` of the source columns."""
    required = [f"array({literals(REQUIRED_COLUMNS)})"] + [
        f"if(array_contains(names, '{lot_column}'), array({literals(dependent_columns)}), array())"
        for lot_column, dependent_columns in LOT_DEPENDENT_COLUMNS.items()
    ]
    missing = f"sort_array(array_except(concat({', '.join(required)}), names))"
    source_columns = f"array({literals(SOURCE_COLUMNS)})"
    return stage(
        first_lines.selectExpr("*", "nullif(line_text, '') AS text")
        .selectExpr("*", f"coalesce({parse_csv_fields('text')}, array()) AS names")
        .selectExpr(
            "file_name",
            "line_no AS header_line",
            "line_text IS NOT NULL AS was_read",
            "size(names) AS column_count",
            f"array_join({missing}, ',') AS missing_columns",
            f"transform({source_columns}, name -> int(array_position(names, name) - 1)) positions",
        )
        .selectExpr("*", "missing_columns = '' AS accepted")
    )


def _split_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its file's header, parse its ``fields`` and add its status as ``shape``."""
    status = """CASE WHEN line_no = header_line THEN 'header'
                    WHEN line_text = '' THEN 'empty'
                    WHEN size(fields) = column_count THEN 'full'
                    WHEN fields IS NULL OR size(fields) > column_count THEN 'malformed'
                    ELSE 'short' END AS shape"""
    # Exploding a one-element array blocks predicate pushdown, so filters on shape don't re-parse.
    fields = f"explode(array({parse_csv_fields('line_text')})) AS fields"
    joined = balanced_join(lines, headers, ["file_name"])
    return joined.selectExpr("*", fields).selectExpr("*", status)
