"""Read plain-text and gzip log files line by line."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    rand,
    substr,
    url_decode,
    when,
)

from hitboard import tuning

log = logging.getLogger(__name__)

Location = str | Sequence[str]

# Prefix for files stored under a URL-encoded name because Spark can't read the original name.
ESCAPED_NAME_PREFIX = "escaped~"

_TASKS_PER_CORE = 4
_WILDCARD = re.compile(r"[\\*?\[\]{}]")


def scan_files(spark: SparkSession, location: Location) -> DataFrame:
    """Return a recursive text scan of one or more files, directories, glob patterns or URIs."""
    locations = [location] if isinstance(location, str) else list(location)
    return spark.read.text(locations, recursiveFileLookup=True)


def iter_scan_files(scan_df: DataFrame) -> Iterator[tuple[str, str]]:
    """Yield the original name and glob-escaped path of each input file, including empty files."""
    for uri in scan_df.inputFiles():
        path = unquote(uri)
        name = path.rpartition("/")[2]
        if name.startswith(ESCAPED_NAME_PREFIX):
            name = unquote_plus(name.removeprefix(ESCAPED_NAME_PREFIX))
        yield name, _WILDCARD.sub(r"\\\g<0>", path)


def read_lines(spark: SparkSession, location: Location) -> DataFrame:
    """Read the files at ``location`` into one row per line, with columns ``file_name`` and ``value``.

    Lines end at LF, CRLF or CR. A leading byte-order mark is dropped, malformed UTF-8 becomes
    U+FFFD, and files ending in ``.gz`` are decompressed. The number of input partitions is logged.
    """
    return read_scan_lines(scan_files(spark, location))


def read_scan_lines(scan_df: DataFrame) -> DataFrame:
    """Read lines like ``read_lines``, reusing the file listing of an existing scan."""
    log.info("Loading log files in %d partitions", scan_df.rdd.getNumPartitions())
    return _rebalance_gzip_lines(
        scan_df,
        int(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()),
    )


def stream_lines(
    spark: SparkSession, input_dir: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving anywhere under ``input_dir``, with the same schema as ``read_lines``."""
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    # Without this, a glob character in a file name makes Spark read the batch's other files twice.
    reader = reader.option("recursiveFileLookup", "true")
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return _rebalance_gzip_lines(reader.text(input_dir), bytes_per_batch or 0)


def _rebalance_gzip_lines(scan_df: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition lines from oversized gzip files to avoid straggler tasks.

    Gzip isn't splittable, so one task must decompress each file, but parsing can run in parallel. With
    many similarly sized files, nothing is shuffled. The filters prune whole files, so each is read once.
    """
    spark = scan_df.sparkSession
    bytes_per_task = total_bytes // (
        spark.sparkContext.defaultParallelism * _TASKS_PER_CORE
    )
    is_gzip = col("_metadata.file_name").endswith(".gz")
    is_large_gzip = is_gzip & (
        col("_metadata.file_size")
        > max(bytes_per_task, tuning.PACKED_FILE_BYTES.get(spark))
    )
    columns = (_file_name().alias("file_name"), make_valid_utf8("value").alias("value"))
    # Round-robin repartitioning would sort the whole file first. A file is always read in the same order,
    # so the seeded random key is deterministic across task retries.
    shuffled_df = (
        scan_df.filter(is_large_gzip)
        .select(*columns)
        .repartition(tuning.shuffle_partitions(spark), rand(0))
    )
    return scan_df.filter(~is_large_gzip).select(*columns).unionByName(shuffled_df)


def _file_name() -> Column:
    # Spark percent-encodes file names but leaves plus signs unencoded.
    name_col = "_metadata.file_name"
    stored_name = expr(
        f"if(contains({name_col}, '%'), url_decode(replace({name_col}, '+', '%2B')), {name_col})"
    )
    unescaped_name = url_decode(substr(stored_name, lit(len(ESCAPED_NAME_PREFIX) + 1)))
    return when(stored_name.startswith(ESCAPED_NAME_PREFIX), unescaped_name).otherwise(
        stored_name
    )
