"""Exact deduplication with deterministic block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id
(the ``name`` column). Adjacent ids are then paired and the pairs assigned ids in the same way, level by
level, until one id remains. Ids come from comparing the actual values, so two documents end with the
same level and id if and only if their texts are equal: hash collisions cannot cause false matches.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from hitboard import tuning
from hitboard.functions.text import ascii_lower
from hitboard.llm.documents import (
    select_keyed_texts,
    deduplicate_by_key,
    join_on_document_key,
)
from hitboard.operators.joins import lookup_join
from hitboard.workspace import materialize, scratch_block

_SAMPLE_FRACTION = 0.02
# Together with the block size, this bounds the size of the broadcast table of hot values.
_MAX_HOT_VALUES = 10_000


def mark_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = 2048
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, replacing existing columns of those names.

    Texts are duplicates if they are identical, after ASCII lowercasing when ``fold_case`` is set. Null
    and empty texts form one group. The document with the largest id is kept, with null ids sorting
    lowest. Duplicate rows each count toward ``group_size`` and are marked identically. The block size
    does not affect the result.
    """
    return join_on_document_key(
        docs, _compute_duplicate_groups(docs, fold_case, block_bytes)
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = 2048
) -> DataFrame:
    """Return one unchanged row for each document that ``mark_exact_duplicates`` marks as ``kept``."""
    return deduplicate_by_key(
        docs, _compute_duplicate_groups(docs, fold_case, block_bytes).filter("kept")
    )


def assign_text_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``key`` with its row count (``copies``) and the ``level`` and ``name`` that identify its ``text``."""
    if block_bytes < 1:
        raise ValueError(f"block_bytes must be positive, not {block_bytes}")
    blocks = _split_into_blocks(texts, block_bytes)
    sample = _split_into_blocks(texts.sample(_SAMPLE_FRACTION, seed=0), block_bytes)
    ids_by_level = []
    for level in itertools.count():
        pairs = materialize(
            _pair_adjacent_ids(_with_value_ids(blocks, _find_hot_values(sample)))
        )
        roots = pairs.filter("width = 1")
        ids_by_level.append(
            roots.select(
                "key",
                "copies",
                lit(level).alias("level"),
                col("value.left").alias("name"),
            )
        )
        blocks = pairs.filter("width > 1").withColumn(
            "width", expr("(width + 1) div 2")
        )
        if blocks.isEmpty():
            return functools.reduce(DataFrame.unionByName, ids_by_level)
        sample = blocks.sample(_SAMPLE_FRACTION, seed=0)


def _compute_duplicate_groups(
    docs: DataFrame, fold_case: bool, block_bytes: int
) -> DataFrame:
    texts = select_keyed_texts(docs)
    if fold_case:
        texts = texts.withColumn("text", ascii_lower(col("text")))
    with scratch_block(docs.sparkSession) as keep:
        text_ids = assign_text_ids(texts, block_bytes)
        groups = materialize(
            text_ids.groupBy("level", "name").agg(
                F.max("key").alias("keeper"), F.sum("copies").alias("group_size")
            )
        )
        members = lookup_join(text_ids, groups, ["level", "name"])
        return keep(
            members.selectExpr(
                "key", "keeper.doc_id AS keep_id", "group_size", "key = keeper AS kept"
            )
        )


def _split_into_blocks(texts: DataFrame, size: int) -> DataFrame:
    """Split each text into ``width`` blocks of up to ``size`` bytes. An empty text produces one empty block."""
    return (
        texts.selectExpr("key", "binary(text) AS bytes")
        .selectExpr(
            "*", f"greatest((length(bytes) + {size - 1}L) div {size}, 1) AS width"
        )
        .selectExpr("*", "explode(sequence(0, width - 1)) AS position")
        .selectExpr(
            "key",
            "1L AS copies",
            "width",
            "position",
            f"substr(bytes, position * {size} + 1, {size}) value",
        )
    )


def _rank_based_id(rank_offset: int) -> Column:
    """Combine a value's 32-bit hash bucket (``shelf``) with its rank in it. The hash only distributes the sort."""
    rank = (
        dense_rank().over(Window.partitionBy("shelf").orderBy("value")).cast("bigint")
    )
    return shiftleft(col("shelf").cast("bigint"), 32) + rank - 1 + rank_offset


def _find_hot_values(sample: DataFrame) -> DataFrame:
    """Find values that could exceed one task's share of the rows, and assign them ids from a reserved range."""
    max_values = min(tuning.shuffle_partitions(sample.sparkSession), _MAX_HOT_VALUES)
    hot_values = (
        sample.groupBy("value")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "value")
        .limit(max_values)
    )
    return hot_values.withColumn("shelf", F.hash("value")).select(
        "value", _rank_based_id(2**31).alias("given_name")
    )


def _with_value_ids(blocks: DataFrame, hot_values: DataFrame) -> DataFrame:
    """Assign value ids. Hot values get theirs by broadcast join; their rows are salted and sorted without the value."""
    is_hot = col("given_name").isNotNull()
    salted_bucket = F.hash("key", "position", spark_partition_id())
    return (
        blocks.join(broadcast(hot_values), "value", "left")
        .withColumn("shelf", when(is_hot, salted_bucket).otherwise(F.hash("value")))
        .withColumn("value", when(~is_hot, col("value")))
        .select(
            "key",
            "copies",
            "width",
            "position",
            coalesce("given_name", _rank_based_id(0)).alias("name"),
        )
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair each id at an even position with the next. If ``width`` is odd, the last pair's right id is null."""
    return (
        ids_df.selectExpr(
            "key",
            "copies",
            "width",
            "name",
            "position div 2 AS position",
            "position % 2 = 0 AS is_left",
        )
        .groupBy("key", "width", "position")
        .agg(
            expr("sum(copies) FILTER (WHERE is_left) AS copies"),
            struct(
                expr("max(name) FILTER (WHERE is_left)").alias("left"),
                expr("max(name) FILTER (WHERE NOT is_left)").alias("right"),
            ).alias("value"),
        )
    )
