"""Scratch space on the cluster's shared storage.

Intermediate results are materialized there rather than cached on executors, so losing an executor costs
one task retry instead of recomputing the lineage. Size metrics are collected during the write and
later determine whether a result can be broadcast.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hitboard import filesystem
from hitboard.functions.text import quoted

_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 8
_NEIGHBORING_ROWS = 4096
_EXPENSIVE_PLAN_PATTERNS = ("JOIN", "AGGREGATE", "WINDOW", "REPARTITION_OPERATION")
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# On a mounted file system, Hadoop writes a checksum sidecar for each file, and without its native library it
# spawns a process for every file it creates. Scratch tables rely on Parquet's page checksums instead.
_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "parquet.page.write-checksum.enabled": "true",
}
_READ_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


class TableSize(NamedTuple):
    """A table's row count and estimated uncompressed in-memory size in bytes."""

    rows: int
    bytes: int


class ObservedMetrics:
    """Aggregate metrics collected during the first action on ``self.rows``, avoiding an extra scan."""

    def __init__(self, df: DataFrame, *metric_exprs: Column):
        self._observation = Observation()
        self._source, self._measures = df, metric_exprs
        self.rows = df.observe(self._observation, *metric_exprs)

    def if_arrived(self) -> dict | None:
        """Return the metrics if available, without blocking: a busy application may drop their listener event."""
        java_obs = self._observation._jo
        # The event is empty if Spark found that the query has no rows and pruned the observed plan node.
        return (
            self._observation.get
            if java_obs.future().isCompleted() and java_obs.getRow().size()
            else None
        )

    def get(self) -> dict:
        """Return the observed metrics, falling back to a separate scan if they aren't available."""
        return self.if_arrived() or self._source.agg(*self._measures).first().asDict()


_size_cache: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_application_scratch: dict[str, str] = {}
_block_scratch: ContextVar[str | None] = ContextVar("block_scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitboard-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for output that outlives the application."""
    return f"{get_shared_folder(spark)}/hitboard/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a scan of it.

    This truncates the lineage and allows downstream column pruning. The table is deleted when the
    application ends, or earlier when an enclosing ``scratch_block`` exits.
    """
    return _store(df, _get_scratch_folder(df.sparkSession))


def get_cached_size(df: DataFrame) -> TableSize | None:
    """Return the size recorded by ``materialize``, if any."""
    return _size_cache.get(df)


def get_table_size(df: DataFrame) -> TableSize:
    """Return the size recorded by ``materialize``, falling back to a scan."""
    return get_cached_size(df) or TableSize(
        *df.agg(*_size_aggregates(df.schema)).first()
    )


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch tables on exit, so they don't accumulate in long-running jobs.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    parent_dir = _get_scratch_folder(spark)
    with filesystem.temporary_folder(spark, parent_dir) as scratch_dir:
        token = _block_scratch.set(scratch_dir)
        try:
            yield lambda df: _store(df, parent_dir)
        finally:
            _block_scratch.reset(token)


@contextmanager
def releasing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each query, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if reusing it would repeat a join or shuffle; otherwise return it unchanged."""
    plan = df._jdf.queryExecution().optimizedPlan()
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    is_expensive = any(
        plan.containsPattern(patterns.withName(name))
        for name in _EXPENSIVE_PLAN_PATTERNS
    )
    return materialize(df) if is_expensive else df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that would leave most cores idle; return larger inputs unchanged.

    Adjacent rows stay together, which avoids a sort and keeps map-side aggregation effective.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > cores:
        return df
    return df.repartitionById(
        cores,
        F.expr(f"int(monotonically_increasing_id() div {_NEIGHBORING_ROWS} % {cores})"),
    )


def _store(df: DataFrame, scratch_dir: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    observed = ObservedMetrics(df, *_size_aggregates(df.schema))
    with releasing_shuffle_files(spark):
        observed.rows.write.options(**_WRITE_OPTIONS).parquet(path)
    materialized_df = (
        spark.read.schema(df.schema).options(**_READ_OPTIONS).parquet(path)
    )
    if metrics := observed.if_arrived():
        _size_cache[materialized_df] = TableSize(**metrics)
    return materialized_df


def _get_scratch_folder(spark: SparkSession) -> str:
    parent_dir = f"{get_shared_folder(spark)}/hitboard/scratch"
    if parent_dir not in _application_scratch:
        _application_scratch[parent_dir] = filesystem.create_temp_folder(
            spark, parent_dir
        )
    return _block_scratch.get() or _application_scratch[parent_dir]


def _size_aggregates(schema: StructType) -> tuple[Column, Column]:
    size_sql = " + ".join(
        _value_bytes(quoted(field.name), field.dataType) for field in schema
    )
    return F.expr("count(*) AS rows"), F.expr(
        f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {size_sql}), 0) AS bytes"
    )


def _value_bytes(expr: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({expr})"
        case StructType():
            size_sql = " + ".join(
                _value_bytes(f"{expr}.{quoted(field.name)}", field.dataType)
                for field in data_type
            )
        case ArrayType():
            size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {_value_bytes('item', data_type.elementType)})"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _value_bytes(f"map_entries({expr})", ArrayType(entry_type))
        case _:
            return str(_FIELD_BYTES)
    return f"{_FIELD_BYTES} + coalesce({size_sql}, 0)"
