"""Document keys that tolerate null or duplicate ids, and helpers for joining results back to documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from hitboard import tuning
from hitboard.operators.joins import broadcast_if_small
from hitboard.workspace import materialize_if_expensive, get_table_size


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and a text hash, which disambiguates null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``key`` and ``text`` as a DataFrame that is cheap to rescan and has a deterministic row order."""
    return materialize_if_expensive(
        docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    )


def join_on_document_key(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join a materialized table with one row per ``key`` to the documents, replacing columns of the same name."""
    join_key = _temp_column_name()
    result_cols = [name for name in results_df.columns if name != "key"]
    keyed_df = docs.withColumn(join_key, document_key()).drop(*result_cols)
    return keyed_df.join(
        broadcast_if_small(results_df).withColumnRenamed("key", join_key), join_key
    ).drop(join_key)


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged document row for each ``key`` in ``keys``.

    Duplicates are combined map-side before the shuffle, and the join reuses the same partitioning.
    """
    join_key = _temp_column_name()
    deduplicated_df = docs.withColumn(join_key, document_key()).dropDuplicates(
        [join_key]
    )
    return deduplicated_df.join(keys.select(col("key").alias(join_key)), join_key).drop(
        join_key
    )


def partition_into_chunks(texts: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Repartition by a new ``chunk`` column, about ``chunk_bytes`` per chunk. Return the rows and the chunk count.

    A task holds one chunk in memory at a time. Multiple passes within a query reuse the same
    shuffle. The hash is salted with the input partition id, so even duplicate rows are spread out.
    """
    texts = materialize_if_expensive(texts)
    n_chunks = get_table_size(texts).bytes // chunk_bytes + 1
    chunk = pmod(xxhash64(*texts.columns, spark_partition_id()), lit(n_chunks)).cast(
        "int"
    )
    return (
        texts.withColumn("chunk", chunk).repartition(
            tuning.shuffle_partitions(texts.sparkSession), "chunk"
        ),
        n_chunks,
    )


def _temp_column_name() -> str:
    return f"key_{uuid.uuid4().hex}"
