"""Skew-tolerant ``lag`` and ``row_number`` for groups that may be too large for one task.

Rows are range-partitioned into evenly sized blocks, so a skewed group spans many blocks. Each task
processes one block, and one summary row per block carries state across block boundaries.
``order_by`` must be unique within a group. Range boundaries come from sampling, so the blocks are
materialized before anything depends on their indexes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from hitboard import tuning
from hitboard.operators.joins import lookup_join
from hitboard.workspace import materialize


def with_previous(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the group, or null for the first row."""
    blocks = materialize(with_block_index(df, [*group_keys, *order_by]))
    lag_columns = [
        *order_by,
        *(column for column in df.columns if column not in (*group_keys, *order_by)),
    ]
    # Every range boundary is an actual row, so there is no empty block between two non-empty ones.
    boundary_rows = (
        blocks.groupBy("_block")
        .agg(F.max(struct(*group_keys, *lag_columns)).alias("last"))
        .select(
            "last.*", (col("_block") + 1).alias("_block"), lit(True).alias("_borrowed")
        )
    )
    return (
        blocks.unionByName(boundary_rows, allowMissingColumns=True)
        .repartitionById(tuning.shuffle_partitions(df.sparkSession), "_block")
        .withColumn(
            "previous",
            lag(struct(*lag_columns)).over(
                Window.partitionBy("_block", *group_keys).orderBy(*order_by)
            ),
        )
        .filter(col("_borrowed").isNull())
        .drop("_block", "_borrowed")
    )


def with_position(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group."""
    sorted_blocks = with_block_index(df, [*group_keys, *order_by]).sortWithinPartitions(
        *group_keys, *order_by
    )
    # These IDs are consecutive within a block, so each group needs only one offset per block.
    blocks = materialize(
        sorted_blocks.withColumn("position", monotonically_increasing_id())
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*group_keys).orderBy("_block")
    )
    offsets = (
        blocks.groupBy("_block", *group_keys)
        .agg(count("*").alias("size"), F.max("position").alias("last_id"))
        .select("_block", *group_keys, (running_count - col("last_id")).alias("_shift"))
    )
    return (
        lookup_join(blocks, materialize(offsets), ["_block", *group_keys])
        .withColumn("position", col("position") + col("_shift"))
        .drop("_block", "_shift")
    )


def with_block_index(df: DataFrame, sort_key: Sequence[str]) -> DataFrame:
    """Add ``_block``, a contiguous 0-based range partition index. Materialize the result before reusing it."""
    return df.repartitionByRange(*sort_key).withColumn("_block", spark_partition_id())
