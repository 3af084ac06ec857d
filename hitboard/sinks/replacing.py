"""Safely overwrite the output of a previous run.

Spark's overwrite mode deletes the target path before writing, so a mistyped path or a failed rerun
destroys data. This module writes to a sibling staging directory and renames it into place once
the write completes. The previous output is kept as a backup and left for retention cleanup.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hitboard import filesystem

log = logging.getLogger(__name__)

_MARKER = "_HITBOARD_OUTPUT"


def validate_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` is non-empty and has no marker file from a previous run."""
    if filesystem.has_content(spark, path) and not filesystem.exists(
        spark, f"{path}/{_MARKER}"
    ):
        raise FileExistsError(f"{path} holds files that are not an earlier output")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and move it to ``path`` if the block succeeds."""
    validate_replaceable(spark, path)
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    run_id = uuid.uuid4().hex
    staging_path = f"{parent}/_{name}.draft-{run_id}"
    yield staging_path
    filesystem.create_text_atomically(spark, f"{staging_path}/{_MARKER}", "")
    if filesystem.exists(spark, path):
        backup_path = f"{parent}/_{name}.replaced-{run_id}"
        filesystem.move(spark, path, backup_path)
        log.info("The earlier output is kept in %s", backup_path)
    filesystem.move(spark, staging_path, path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads from it."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
