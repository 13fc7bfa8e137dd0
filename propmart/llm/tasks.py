"""Run Python inside Spark tasks with bounded memory, and stage intermediate results."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import propmart
from propmart.llm.arrays import is_run_start
from propmart.session import temporary_settings
from propmart.sources.files import resolve_hadoop_path, write_bytes
from propmart.sources.scratch import get_shared_folder, stage

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays are many times larger than the text, so process it in chunks of this size.
CHUNK_BYTES = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    package_dir = Path(propmart.__file__).parent
    # If the library runs from an archive, it was already distributed through --py-files.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, buffer.getvalue())
    file_system, archive_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(archive_path)
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches with ``func``, which yields name-to-column mappings."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), output_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            is_run_start(np.cumsum(sizes, dtype=np.int64) // chunk_bytes)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def partition_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as it finishes."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return temporary_settings(spark, cleanup_conf)


def stage_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Stage ``df`` in the shared folder to survive executor loss, and delete its shuffle files.

    A job built from such steps only needs disk space for its largest step, not all steps combined.
    """
    with shuffle_cleanup(df.sparkSession):
        return stage(df)
