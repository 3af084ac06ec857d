"""Replay historical data through a streaming job to backfill its tables before it goes live.

The data is split into at least three chunks of bounded size and delivered in order to a watched directory.
The job restarts from its checkpoint for each chunk, and an interrupted replay resumes where it left
off. Batch size is bounded by chunking rather than by a source rate limit, because Spark would read a
chunk's files in arbitrary order, and jobs that finalize days need their input in chronological order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from hitboard import filesystem
from hitboard.functions.clock import MICROSECOND, time_bucket_index
from hitboard.sinks.replacing import replacing
from hitboard.sources.log_files import stream_lines
from hitboard.sources.uploads import write_uploads
from hitboard.streaming.job import StreamJob

DELIVERIES = 3
ROWS_PER_DELIVERY = 200_000_000
FILE_BYTES_PER_BATCH = 32 * 2**30


def arrival_order() -> Column:
    """Return ``received_at`` as a numeric sort key, in microseconds."""
    return time_bucket_index(col("received_at"), MICROSECOND)


def replay_rows(
    job: StreamJob,
    df: DataFrame,
    sort_key: Column,
    rows_per_chunk: int = ROWS_PER_DELIVERY,
) -> None:
    """Replay rows through a job in ascending order of ``sort_key``, which must be numeric and non-null."""
    spark = job.spark
    staging_dir = f"{job.folder}/outbox"
    input_dir = f"{job.folder}/inbox"
    if not filesystem.exists(spark, staging_dir):
        num_chunks = max(DELIVERIES, math.ceil(df.count() / rows_per_chunk))
        with replacing(spark, staging_dir) as temp_dir:
            df.withColumn(
                "delivery", _delivery_index(df, sort_key, num_chunks)
            ).write.partitionBy("delivery").parquet(temp_dir)
    filesystem.make_folder(spark, input_dir)
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", "true")
        .parquet(input_dir)
    )
    if filesystem.has_content(spark, input_dir):
        job.catch_up(stream_df)
    for chunk_dir in sorted(
        filesystem.list_names(spark, staging_dir),
        key=lambda name: int(name.partition("=")[2]),
    ):
        filesystem.move(spark, f"{staging_dir}/{chunk_dir}", f"{input_dir}/{chunk_dir}")
        job.catch_up(stream_df)


def replay_uploads(
    job: StreamJob, uploads_df: DataFrame, num_chunks: int = DELIVERIES
) -> None:
    """Replay the lines of uploaded files through a job in file arrival order."""
    input_dir = f"{job.folder}/inbox"
    chunk_index = _delivery_index(uploads_df, arrival_order(), num_chunks)
    for index in range(num_chunks):
        write_uploads(uploads_df.filter(chunk_index == index), input_dir)
        job.catch_up(stream_lines(job.spark, input_dir, FILE_BYTES_PER_BATCH))


def _delivery_index(df: DataFrame, sort_key: Column, num_chunks: int) -> Column:
    """Return each row's zero-based chunk index, based on approximate quantiles of ``sort_key``."""
    quantiles = [index / num_chunks for index in range(num_chunks)]
    bounds = df.agg(percentile_approx(sort_key, quantiles, 30 * num_chunks)).first()[
        0
    ] or [None]

    def binary_search(start: int, end: int) -> Column:
        if end - start == 1:
            return lit(start)
        middle = (start + end) // 2
        return when(sort_key > bounds[middle], binary_search(middle, end)).otherwise(
            binary_search(start, middle)
        )

    return binary_search(0, len(bounds))
