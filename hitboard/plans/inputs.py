"""Input helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitboard.sources.tables import read_table
from hitboard.sources.uploads import write_uploads
from hitboard.workspace import new_folder, repartition_small_scan

SITE_HOST = "www.velmoria.example"


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``access_lines``, repartitioning small scans so that parsing uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "access_lines"))


def read_stored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``log_entries`` table."""
    return read_table(spark, data_dir, "log_entries")


def stage_uploaded_files(spark: SparkSession, data_dir: str) -> str:
    """Write the files in ``log_files`` to a new staging directory and return its path."""
    staging_dir = new_folder(spark, "uploads")
    write_uploads(read_table(spark, data_dir, "log_files"), staging_dir)
    return staging_dir
