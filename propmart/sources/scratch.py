"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from propmart.sources.files import glob, resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)
_staging_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process rather than on separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, initializing it if needed.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if current_dir and (
        not configured_dir
        or resolve_hadoop_path(spark, configured_dir)[1].toString() in current_dir
    ):
        return current_dir
    if not configured_dir and not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="propmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted when its ``scratch_scope`` or the application ends."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. Use for jobs that write their own output."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _remove_scratch_folder(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to compute it once and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table.

    Unlike ``materialize``, this allows column pruning on read. It also gives Spark accurate size
    statistics for choosing between a broadcast join and a shuffle join.
    """
    folder = create_scratch_folder(df.sparkSession, "stage")
    df.write.parquet(f"{folder}/rows")
    staged_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _staging_folders[staged_df] = folder
    return staged_df


def stage_split(df: DataFrame, condition: str) -> tuple[DataFrame, DataFrame]:
    """Stage ``df`` in one pass as two tables: rows that match ``condition``, and all other rows."""
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark, 'stage')}/rows"
    df.selectExpr("*", f"({condition}) IS TRUE AS side").write.partitionBy(
        "side"
    ).parquet(folder)
    partition_paths = (
        glob(spark, f"{folder}/side={side}") for side in ("true", "false")
    )
    return tuple(
        spark.read.schema(df.schema).parquet(*paths) for paths in partition_paths
    )


def release_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``stage``. They must not be read again."""
    for df in staged_dfs:
        _remove_scratch_folder(df.sparkSession, _staging_folders.pop(df))


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by ``create_scratch_folder``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
