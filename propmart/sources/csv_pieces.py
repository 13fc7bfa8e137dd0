"""Split large multiline CSV files into chunks at record boundaries.

Spark reads such a file in one task, because a line alone does not show whether it starts inside a
quoted field. This module reads the file as text splits and summarises each for both initial quote
states. The summaries of earlier splits then determine the actual state, and therefore where each
split's first record starts.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propmart.operators.joins import balanced_join
from propmart.session import get_max_split_bytes
from propmart.sources import files
from propmart.sources.scratch import create_scratch_folder, release_staged, stage

_SPLIT_KEY = ("_part", "_start")
# Chunking copies the file, which is not worthwhile if it is barely larger than one split.
_LARGE_FILE_SPLITS = 2
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_HEADER_BYTES = 64 * 1024

# As in Spark's reader, a quote opens a value only at the start of a field, and a bare line feed in
# a file with other line endings terminates a record unless it is inside a value.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}"[^,\n]*+|[^",\n][^,]*+)?+'
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD_PATTERN}[,\n])*+{_QUOTED_PATTERN}\z"


def find_large_files(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Return uncompressed files at ``path`` too large for one task, grouped by line separator."""
    files_df = spark.read.format("binaryFile").load(path)
    is_large = F.col("length") > _LARGE_FILE_SPLITS * get_max_split_bytes(spark)
    large_files_df = files_df.filter(
        is_large & ~F.col("path").rlike(_COMPRESSED_FILE_PATTERN)
    )
    paths_by_line_sep = defaultdict(list)
    for file in large_files_df.select("path", "_metadata.file_path").collect():
        if sep_match := re.search(
            rb"\r\n?|\n\r?", files.read_first_bytes(spark, file.path, _HEADER_BYTES)
        ):
            paths_by_line_sep[sep_match.group().decode()].append(file.file_path)
    return dict(paths_by_line_sep)


def write_chunks(
    lines: DataFrame,
    header_columns: Sequence[str],
    line_sep: str,
    partition_columns: Sequence[str],
) -> tuple[str, DataFrame]:
    """Copy files to a scratch directory, one chunk per split, with ``header_columns`` as header.

    ``lines`` must contain ``_line``, ``_file_name``, ``_part``, ``_start``, ``_counter`` and the
    ``partition_columns`` derived from directory names. Return the scratch directory and a
    DataFrame mapping each chunk ID (``_piece``) to the split where it starts.
    """
    ends_in_quotes = {
        "_from_outside": F.col("_line").rlike(_UNCLOSED_QUOTE_PATTERN),
        "_from_inside": F.concat(F.lit('"'), "_line").rlike(_UNCLOSED_QUOTE_PATTERN),
    }
    # Materialise first, because two scans of the same files may produce different splits.
    lines = stage(lines.withColumns(ends_in_quotes))
    splits = stage(_find_record_starts(lines))
    chunks = splits.filter("_first IS NOT NULL").drop("_first")

    # The blank line lets Spark detect the same line separator regardless of how a chunk starts.
    header = (
        ",".join('"' + name.replace('"', '""') + '"' for name in header_columns)
        + "\n\n"
    )
    line_with_header = F.concat(F.lit(header.replace("\n", line_sep)), "_line")
    output_line = F.when(
        F.expr("_start > 0 AND _counter = _first"), line_with_header
    ).otherwise(F.col("_line"))
    chunk_dir = f"{create_scratch_folder(lines.sparkSession, 'pieces')}/files"
    partition_by = [*partition_columns, "_piece"]
    (
        balanced_join(lines, splits.drop("_file_name"), _SPLIT_KEY)
        .withColumns(
            {
                "_piece": F.expr("_piece - if(_counter < _first, 1, 0)"),
                "_line": output_line,
            }
        )
        .select(*partition_by, "_counter", "_line")
        .repartitionById(chunks.count(), "_piece")
        .sortWithinPartitions(*partition_by, "_counter")
        .drop("_counter")
        .write.partitionBy(*partition_by)
        .text(chunk_dir, lineSep=line_sep)
    )
    release_staged(lines)
    return chunk_dir, chunks


def _find_record_starts(lines: DataFrame) -> DataFrame:
    """Find each split's first line that starts a record (``_first``) and its chunk (``_piece``).

    A split entirely inside one record has a null ``_first`` and belongs to that record's chunk.
    """
    # A line that ends in the same quote state from either initial state resets the state,
    # regardless of earlier lines. Any other line either preserves or toggles it.
    splits = lines.groupBy("_file_name", *_SPLIT_KEY).agg(
        F.expr("min(_counter) AS _top"),
        F.expr("min(_counter) FILTER (WHERE NOT _from_inside) AS _closing"),
        F.expr(
            "max(_counter) FILTER (WHERE _from_inside = _from_outside) AS _settling"
        ),
    )
    splits = stage(splits)
    toggle_counts = (
        balanced_join(
            lines.filter("_from_outside").select(*_SPLIT_KEY, "_counter"),
            splits,
            _SPLIT_KEY,
        )
        .filter("_counter >= coalesce(_settling, _top)")
        .groupBy(*_SPLIT_KEY)
        .agg(F.expr("count(*) AS _turns"))
    )
    # These windows run over one row per split, not over the lines.
    file_window = Window.partitionBy("_part").orderBy("_start")
    since_reset_window = Window.partitionBy("_part", "_settled").orderBy("_start")
    return (
        splits.join(toggle_counts, list(_SPLIT_KEY), "left")
        .fillna({"_turns": 0})
        .withColumn("_settled", F.count("_settling").over(file_window))
        .withColumn("_ends_inside", F.sum("_turns").over(since_reset_window) % 2 == 1)
        .withColumn(
            "_starts_inside", F.lag("_ends_inside", default=False).over(file_window)
        )
        .withColumn("_first", F.expr("if(_starts_inside, _closing + 1, _top)"))
        .withColumn(
            "_piece",
            F.count("_first").over(Window.orderBy(*_SPLIT_KEY)).cast("int") - 1,
        )
        .select("_file_name", *_SPLIT_KEY, "_first", "_piece")
    )
