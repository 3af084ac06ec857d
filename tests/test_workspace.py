"""Tests for scratch tables materialized in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import spark_partition_id

from hitboard.workspace import (
    TableSize,
    materialize,
    scratch_block,
    get_shared_folder,
    get_table_size,
    repartition_small_scan,
)
from tests.support import assert_rows_equal, create_df


def get_input_files(df):
    return [Path(urlsplit(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_checkpoint_dir_and_reports_uncompressed_size(spark):
    text = "x" * 100_000
    rows = [(text, [text, None], (text, 1), {text: [1]}), (None, None, None, None)]
    schema = "`a b.c` string, list array<string>, pair struct<t: string, n: int>, pairs map<string, array<int>>"

    df = materialize(create_df(spark, rows, schema))

    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in get_input_files(df)
    )
    assert_rows_equal(df.drop("pairs"), [row[:3] for row in rows])
    assert (
        get_table_size(df)
        == get_table_size(df.select("*"))
        == TableSize(2, pytest.approx(400_000, rel=0.01))
    )


def test_corruption_is_detected_without_checksum_files(spark):
    df = materialize(
        spark.range(10_000, numPartitions=1).selectExpr("xxhash64(id) AS hash")
    )
    (path,) = get_input_files(df)
    assert list(path.parent.iterdir()) == [path]

    # Simulate corruption by flipping one bit in the middle of the column data.
    content = bytearray(path.read_bytes())
    content[len(content) // 2] ^= 1
    path.write_bytes(content)

    with pytest.raises(Exception, match="CRC checksum verification failed"):
        df.collect()


def test_empty_table_has_zero_size(spark):
    assert get_table_size(
        materialize(spark.range(5).groupBy("id").count().filter("count > 1"))
    ) == TableSize(0, 0)


def test_scratch_block_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_block(spark):
        inner_files = get_input_files(materialize(spark.range(3)))
        assert inner_files and all(path.exists() for path in inner_files)

    assert not any(path.exists() for path in inner_files)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_input_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)

    assert repartition_small_scan(df) is df


def test_small_input_is_repartitioned_evenly(spark):
    parallelism = spark.sparkContext.defaultParallelism
    repartitioned_df = repartition_small_scan(
        spark.range(parallelism * 2**14, numPartitions=1)
    )

    assert_rows_equal(
        repartitioned_df.groupBy(spark_partition_id()).count(),
        [(partition_id, 2**14) for partition_id in range(parallelism)],
    )
