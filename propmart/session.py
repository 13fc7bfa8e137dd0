"""Spark session setup and recommended settings.

The settings do not affect results, so every job also runs on an externally created session.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let adaptive query execution split skewed join partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Compress checkpoint files and delete them once no DataFrame references them.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because streaming state has one entry per sale and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job adds session artifacts, and a per-session class loader slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single job generates more classes than the default cache holds, and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BROADCAST_THRESHOLD_KEYS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)
# The key column of a Parquet table can be twenty times as large as Spark estimates.
_SMALL_BROADCAST_BYTES = 32 * 1024


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. ``settings`` and spark-submit options override the recommended settings."""
    overrides = list((settings or {}).items())
    # The spark-submit options can only be read once the JVM is connected.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for name, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).appName("propmart").getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit broadcast joins to very small tables, using shuffle joins for the rest.

    Spark estimates a table from its compressed size and collects it again for every broadcast, so
    a job with many joins would repeatedly send its input through the driver. Thresholds that are
    already stricter are left unchanged.
    """
    settings = {
        name: str(_SMALL_BROADCAST_BYTES)
        for name in _BROADCAST_THRESHOLD_KEYS
        if (threshold := spark.conf.get(name))
        and _parse_byte_size(threshold) > _SMALL_BROADCAST_BYTES
    }
    # Allow a shuffled hash join when one side has small partitions, to avoid sorting the other.
    partition_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    settings["spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"] = partition_size
    return temporary_settings(spark, settings)


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes one task reads from a splittable file."""
    return _parse_byte_size(spark.conf.get("spark.sql.files.maxPartitionBytes"))


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
