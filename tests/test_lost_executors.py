"""Positional and random partitioning must be deterministic when recomputed after executor loss."""

import gzip

from pyspark.sql.functions import col

from hitboard import tuning
from hitboard.operators.joins import lookup_join
from hitboard.operators.sequences import with_previous
from hitboard.sources.log_files import read_lines
from hitboard.workspace import materialize, repartition_small_scan

NUM_ROWS = 40_000


def collect_with_executor_loss(df):
    """Collect the first partition, drop all shuffle output to simulate executor loss, then collect the rest."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    assert rdd.getNumPartitions() > 1
    first_partition = sc.runJob(rdd, list, [0])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return sorted(
        map(
            tuple,
            first_partition + sc.runJob(rdd, list, range(1, rdd.getNumPartitions())),
        )
    )


def test_repartitioned_scan_returns_each_row_exactly_once(spark):
    repartitioned_df = repartition_small_scan(
        materialize(spark.range(NUM_ROWS, numPartitions=1))
    )

    assert collect_with_executor_loss(repartitioned_df) == [
        (i,) for i in range(NUM_ROWS)
    ]


def test_repartitioned_file_returns_each_line_exactly_once(spark, tmp_path, set_limit):
    set_limit(tuning.PACKED_FILE_BYTES, 10)
    (tmp_path / "month.log.gz").write_bytes(
        gzip.compress("\n".join(map(str, range(NUM_ROWS))).encode())
    )

    numbers_df = read_lines(spark, str(tmp_path)).select(col("value").cast("int"))

    assert collect_with_executor_loss(numbers_df) == [(i,) for i in range(NUM_ROWS)]


def test_salted_join_returns_each_row_exactly_once(spark, set_limit, many_partitions):
    set_limit(tuning.BROADCAST_BYTES, 0)
    set_limit(tuning.TASK_ROWS, 1000)
    skewed_df = (
        spark.range(NUM_ROWS).repartition("id").selectExpr("id", "id % 2 AS key")
    )

    joined_df = lookup_join(skewed_df, spark.range(2).selectExpr("id AS key"), ["key"])

    assert collect_with_executor_loss(joined_df) == [
        (i, i % 2) for i in range(NUM_ROWS)
    ]


def test_with_previous_is_correct_across_block_boundaries(spark, many_partitions):
    pairs_df = with_previous(spark.range(NUM_ROWS), [], ["id"]).selectExpr(
        "id", "coalesce(previous.id, -1)"
    )

    assert collect_with_executor_loss(pairs_df) == [(i, i - 1) for i in range(NUM_ROWS)]
