"""Base class and helpers for streaming jobs: file source, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from propmart.schema import FLAT_SCHEMA, SOURCE_COLUMNS
from propmart.sources.namespace import Namespace

# The time at which Spark planned the current batch. It is checkpointed, so a batch replayed after
# a restart gets the same value. Unlike the batch ID, it can be kept in streaming aggregation state.
BATCH_TIMESTAMP_EXPR = "unix_millis(current_timestamp())"


class StreamJob(ABC):
    """Base class for jobs that stream flat rows from Parquet files into tables in ``target``.

    On restart, Spark replays the last batch with the same ID and rows. To avoid double counting,
    jobs write each batch under its ID and read their tables as they were before that batch.
    """

    # The source columns that the job reads.
    columns: Sequence[str] = SOURCE_COLUMNS

    def __init__(self, target: Namespace):
        self.target = target

    def transform(self, flat_df: DataFrame) -> DataFrame:
        """Transform the stream of flat rows into the rows passed to ``store``."""
        return flat_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        max_batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps polling ``input_dir``.
        Otherwise, it processes the available files and terminates.
        """
        reader = self.target.spark.readStream.schema(FLAT_SCHEMA)
        reader = reader.option("recursiveFileLookup", True)
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                self.target.path(f"_checkpoints/{type(self).__name__}"),
            )
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )


def collect_batch_timestamps(batch_df: DataFrame) -> tuple[int | None, list[int]]:
    """Return the batch timestamp in ``now`` (None if empty) and the other timestamps in ``stamps``.

    This scans every row, because Spark commits streaming state only when the batch is evaluated.
    """
    exploded_df = batch_df.selectExpr("now", "explode_outer(stamps) AS stamp")
    batch_timestamp, timestamps = exploded_df.selectExpr(
        "max(now)", "collect_set(stamp)"
    ).first()
    return batch_timestamp, sorted(set(timestamps) - {batch_timestamp})


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for the duration of the block. Unlike a checkpoint, this leaves no files."""
    # Let AQE coalesce a small batch's partitions. Each stream has its own copy of the config.
    df.sparkSession.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
    )
    try:
        yield df.persist()
    finally:
        df.unpersist()
