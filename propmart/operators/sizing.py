"""Choose task counts for stages whose row count grows after the shuffle.

Spark sizes tasks by compressed shuffle bytes, which is a poor estimate of the work in such stages.
"""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.propmart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the configured target number of rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def task_count(spark: SparkSession, num_rows: float) -> int:
    """Return a task count for ``num_rows`` that uses all cores and bounds the rows per task."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / rows_per_task(spark)),
    )
