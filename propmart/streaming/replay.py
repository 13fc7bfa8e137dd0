"""Replay stored flat rows through a streaming job, for backfills or testing."""

from pyspark.sql import DataFrame

from propmart.schema import METADATA_TYPES
from propmart.sources import files
from propmart.sources.scratch import create_scratch_folder
from propmart.streaming.job import StreamJob


def replay(flat_df: DataFrame, job: StreamJob, num_chunks: int = 3) -> DataFrame:
    """Feed ``flat_df`` to ``job`` in chunks through a new input folder and return the result.

    Rows are hash-partitioned, so a sale's rows arrive in different chunks and out of order. The job
    stops after each chunk and resumes from its checkpoint for the next.
    """
    spark = flat_df.sparkSession
    staging_dir = f"{create_scratch_folder(spark, 'outbox')}/rows"
    input_dir = create_scratch_folder(spark, "inbox")
    chunk_expr = f"pmod(xxhash64(row_order), {num_chunks}) AS portion"
    chunked_df = flat_df.selectExpr(*METADATA_TYPES, *job.columns, chunk_expr)
    chunked_df.write.partitionBy("portion").parquet(staging_dir)
    for index, chunk_dir in enumerate(files.glob(spark, f"{staging_dir}/portion=*")):
        files.move(spark, chunk_dir, f"{input_dir}/delivery-{index}")
        job.start(input_dir).awaitTermination()
    return job.result()
