"""Read CSV and text files in parallel while preserving line order.

Order matters because the load keeps the first row for each key. Files are read in splits, and a
row's position is its offset within its split plus the row count of all earlier splits.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propmart.functions.csv_fields import parse_csv_fields
from propmart.operators.joins import balanced_join
from propmart.operators.reshape import union_all
from propmart.sources import csv_pieces, files
from propmart.sources.scratch import stage

CORRUPT_RECORD = "_corrupt_record"

# Spark reports file names URL-encoded, but leaves plus signs as they are.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
_COUNTER_EXPR = "monotonically_increasing_id() AS _counter"


def scan_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files that share a header, with every column as a string.

    Empty fields become null and no other values are converted. ``row_order`` numbers the rows by
    file name and position. A row with too few or too many fields is kept, with its raw text in
    ``_corrupt_record``. ``multi_line`` allows line breaks inside quotes. In that mode, large files
    are first copied into chunks of complete records, each ending in a line break, so they can be
    read in parallel. A compressed file is read by a single task.
    """
    options = {"header": True, "escape": '"', "multiLine": multi_line}
    schema = spark.read.csv(path, **options).schema.add(CORRUPT_RECORD, "string")
    options |= {"enforceSchema": False, "columnNameOfCorruptRecord": CORRUPT_RECORD}
    unchunked_df = spark.read.csv(path, schema, **options)
    chunked_dfs = []
    large_files = csv_pieces.find_large_files(spark, path) if multi_line else {}
    for line_sep, paths in large_files.items():
        is_large_file = F.col("_metadata.file_path").isin(paths)
        unchunked_df = unchunked_df.filter(~is_large_file)
        lines = (
            spark.read.schema("_line STRING")
            .text(path, lineSep=line_sep)
            .filter(is_large_file)
        )
        partition_columns = lines.columns[1:]
        header_columns = [
            name
            for name in schema.names
            if name not in (*partition_columns, CORRUPT_RECORD)
        ]
        chunk_dir, chunks = csv_pieces.write_chunks(
            _with_file_position(lines, _FILE_NAME_EXPR),
            header_columns,
            line_sep,
            partition_columns,
        )
        records = spark.read.csv(chunk_dir, schema, **options).selectExpr(
            "*", _COUNTER_EXPR
        )
        chunked_dfs.append(balanced_join(records, chunks, ["_piece"]).drop("_piece"))
    return _with_line_numbers(
        union_all([_with_file_position(unchunked_df, _FILE_NAME_EXPR), *chunked_dfs])
    ).drop("_file_name", "_line_no")


def split_malformed_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``scan_csv`` output into valid rows and records whose fields may be misaligned.

    Malformed records have ``row_order``, ``record`` and a ``reason`` of too_wide or broken_quoting.
    A record that only lacks trailing fields is valid, with nulls for the missing values.
    """
    if CORRUPT_RECORD not in df.columns:
        df = df.withColumn(CORRUPT_RECORD, F.expr("string(NULL)"))
    record_expr = f"btrim({CORRUPT_RECORD}, '\\r\\n')"
    column_count = len(df.drop("row_order", CORRUPT_RECORD).columns)
    # An unbalanced quote in a short record indicates the tail of a record split at a line break.
    reason_expr = f"""CASE WHEN {CORRUPT_RECORD} IS NULL THEN NULL
        WHEN {parse_csv_fields(record_expr)} IS NULL THEN 'broken_quoting'
        WHEN size({parse_csv_fields(record_expr)}) > {column_count} THEN 'too_wide'
        WHEN regexp_count({record_expr}, '"') % 2 = 1 THEN 'broken_quoting' END"""
    malformed_df = df.filter(
        f"{CORRUPT_RECORD} IS NOT NULL AND {reason_expr} IS NOT NULL"
    )
    return (
        df.filter(f"{reason_expr} IS NULL").drop(CORRUPT_RECORD),
        malformed_df.selectExpr(
            "row_order", f"{record_expr} AS record", f"{reason_expr} AS reason"
        ),
    )


def write_csv(df: DataFrame, path: str, order: str) -> None:
    """Write ``df`` as CSV part files globally sorted by the ``order`` column, which is dropped."""
    sorted_df = df.repartitionByRange(order).sortWithinPartitions(order).drop(order)
    sorted_df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read text files as rows of ``file_name``, ``line_no``, ``line_text`` and ``row_order``.

    ``line_no`` counts within a file and ``row_order`` across files, sorted by name. ``input_dir``
    holds either plain files or one subdirectory of part files per file, as written by
    ``write_lines``. A byte order mark at the start of a file is dropped.

    Every file appears in the result. Empty files, and files that Spark skips because their names
    start with a dot or an underscore, get a single placeholder row with a null ``line_text``.
    """
    skipped_files = []
    if files.glob(spark, f"{input_dir}/file_name=*"):
        raw_df = spark.read.schema("line_text STRING, file_name STRING").text(input_dir)
        lines = _with_line_numbers(
            _with_file_position(raw_df, "coalesce(file_name, '')")
        )
    else:
        lines = _with_line_numbers(
            _with_file_position(
                spark.read.schema("line_text STRING").text(input_dir), _FILE_NAME_EXPR
            )
        )
        file_sizes = files.get_file_sizes(spark, input_dir)
        file_sizes.pop("_SUCCESS", None)
        skipped_files = [
            name
            for name, size in file_sizes.items()
            if not size or name.startswith(("_", "."))
        ]
    lines = lines.selectExpr(
        "_file_name file_name", "_line_no line_no", "line_text", "row_order"
    )
    if not skipped_files:
        return lines
    placeholder_df = (
        spark.range(1, 2)
        .select(F.explode(F.lit(skipped_files)), "id")
        .toDF("file_name", "line_no")
    )
    return lines.unionByName(placeholder_df, allowMissingColumns=True)


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Restore files from a table of their lines. Large files are written as consecutive parts."""
    sort_columns = ["file_name", "line_no"]
    sorted_df = lines.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_df.select("file_name", "line_text").write.partitionBy("file_name").text(
        output_dir
    )


def _with_file_position(df: DataFrame, file_name_expr: str) -> DataFrame:
    """Add ``_file_name``, the split key and a row ``_counter`` to rows read directly from files."""
    return df.selectExpr(
        "*",
        f"{file_name_expr} AS _file_name",
        "_metadata.file_path AS _part",
        "_metadata.file_block_start AS _start",
        _COUNTER_EXPR,
    )


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Derive ``_line_no`` and ``row_order`` from the columns added by ``_with_file_position``."""
    # Materialise first, because two scans of the same files may produce different splits.
    staged_df = stage(df)
    splits = staged_df.groupBy("_file_name", "_part", "_start").agg(
        F.expr("count(*) AS size"), F.expr("max(_counter) AS last")
    )
    # These windows run over one row per split, not over the lines.
    split_order = [F.length("_part"), "_part", "_start"]
    file_window = Window.partitionBy("_file_name").orderBy(*split_order)
    global_window = Window.orderBy("_file_name", *split_order)
    offsets = splits.select(
        "_part",
        "_start",
        (F.sum("size").over(file_window) - F.col("last")).alias("_in_file"),
        (F.sum("size").over(global_window) - F.col("last")).alias("_overall"),
    )
    return (
        balanced_join(staged_df, stage(offsets), ["_part", "_start"])
        .withColumn("_line_no", F.expr("_counter + _in_file"))
        .withColumn("row_order", F.expr("_counter + _overall"))
        .drop("_part", "_start", "_counter", "_in_file", "_overall")
    )
