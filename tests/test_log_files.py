"""Tests for reading plain and compressed log files, and for jobs that ingest uploads. All files are synthetic."""

import gzip
import logging
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from hitboard import tuning
from hitboard.plans.health import duplicate_log_files
from hitboard.plans.ingest import (
    SECOND_LOAD_FROM,
    load_new_files_with_restart,
    read_log_files,
)
from hitboard.plans.reports import daily_top_report_from_files
from hitboard.plans.streams import stream_land_log_files
from hitboard.sources.log_files import read_lines
from hitboard.sources.uploads import to_arrow_uri, download, write_uploads
from tests import brute_force
from tests.support import assert_rows_equal, create_df, collect_rows, read_table_rows

EXPECTED_LINES_BY_CONTENT = {
    b"": [],
    b"\n": [""],
    b"a\nb\r\nc\rd": ["a", "b", "c", "d"],
    b"a\n\n a \na\n": ["a", "", " a ", "a"],
    b"\xef\xbb\xbfa\n\xef\xbb\xbfb": ["a", "\ufeffb"],
    b"a\xffb\xe2\x82\n": ["a\ufffdb\ufffd"],
    "a\u2028b\x0bc\x85d".encode(): ["a\u2028b\x0bc\x85d"],
}


@pytest.mark.parametrize("is_packed", [False, True])
def test_compressed_and_plain_files_yield_same_lines(spark, tmp_path, is_packed):
    expected = []
    for i, (content, lines) in enumerate(EXPECTED_LINES_BY_CONTENT.items()):
        name = f"{i}.log.gz" if is_packed else f"{i}.log"
        multi_member_gzip = gzip.compress(content[:5]) + gzip.compress(content[5:])
        (tmp_path / name).write_bytes(multi_member_gzip if is_packed else content)
        expected += [(name, line) for line in lines]

    assert_rows_equal(read_lines(spark, str(tmp_path)), expected)


def test_read_lines_accepts_file_list_directory_glob_or_uri(spark, tmp_path, caplog):
    for name in ("a1", "a2", "b1"):
        (tmp_path / f"{name}.log").write_text(name)

    def read_sorted_lines(location):
        return sorted(row.value for row in read_lines(spark, location).collect())

    with caplog.at_level(logging.INFO, "hitboard"):
        assert read_sorted_lines(f"{tmp_path}/a1.log") == ["a1"]
    assert "in 1 partitions" in caplog.text
    assert read_sorted_lines([f"{tmp_path}/a1.log", f"{tmp_path}/b1.log"]) == [
        "a1",
        "b1",
    ]
    assert read_sorted_lines(f"{tmp_path}/a*.log") == ["a1", "a2"]
    assert read_sorted_lines(tmp_path.as_uri()) == ["a1", "a2", "b1"]


def test_large_compressed_file_is_repartitioned_even_with_identical_lines(
    spark, tmp_path, set_limit
):
    set_limit(tuning.PACKED_FILE_BYTES, 10)
    (tmp_path / "month.log.gz").write_bytes(gzip.compress(b"same\n" * 4000))
    (tmp_path / "small.log").write_text("other\n")

    rows = (
        read_lines(spark, str(tmp_path)).select("value", spark_partition_id()).collect()
    )

    assert Counter(line for line, _ in rows) == {"same": 4000, "other": 1}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 1000


def test_many_equal_sized_compressed_files_are_not_shuffled(spark, tmp_path, set_limit):
    set_limit(tuning.PACKED_FILE_BYTES, 10)
    num_files = 5 * spark.sparkContext.defaultParallelism
    for i in range(num_files):
        (tmp_path / f"{i}.log.gz").write_bytes(gzip.compress(b"same\n" * 50))

    file_partitions = (
        read_lines(spark, str(tmp_path))
        .select("file_name", spark_partition_id())
        .collect()
    )

    assert list(Counter(file_partitions).values()) == [50] * num_files


def test_write_uploads_prevents_path_traversal_and_preserves_file_names(
    spark, tmp_path
):
    names = ["../up.log", "_hidden.log", "a:b +c.log", "escaped~x.log", "100%.log"]
    names += [
        f"plain.{suffix}"
        for suffix in (
            "bz2",
            "deflate",
            "gzip",
            "zst",
            "GZ",
            "lz4",
            "snappy",
            "_COPYING_",
        )
    ]
    uploads_df = create_df(
        spark,
        [(name, name.encode()) for name in names],
        "file_name string, content binary",
    )

    write_uploads(uploads_df, f"{tmp_path}/in box")

    assert [path.name for path in tmp_path.iterdir()] == ["in box"]
    assert_rows_equal(read_lines(spark, f"{tmp_path}/in box"), zip(names, names))


def test_hadoop_uri_scheme_is_converted_or_rejected():
    assert (to_arrow_uri("s3a://bucket/in"), to_arrow_uri("file:/in")) == (
        "s3://bucket/in",
        "file:/in",
    )
    with pytest.raises(ValueError, match="no file system for 'wasb'"):
        to_arrow_uri("wasb://store/in")


def test_download_preserves_file_names(spark, tmp_path):
    source = tmp_path / "july log.gz"
    source.write_bytes(gzip.compress(b"fetched\n"))

    download(spark, [source.as_uri()], f"{tmp_path}/fetched")

    assert collect_rows(read_lines(spark, f"{tmp_path}/fetched")) == [
        ("july log.gz", "fetched")
    ]
    with pytest.raises(ValueError, match="same file name"):
        download(spark, [source.as_uri()] * 2, f"{tmp_path}/twice")


def test_reads_all_uploaded_lines(spark, tables):
    assert_rows_equal(
        read_log_files(spark, tables),
        brute_force.file_lines(read_table_rows(tables, "log_files")),
    )


def test_report_from_files_returns_top_ten_in_order(spark, tables):
    lines = [
        line for _, line in brute_force.file_lines(read_table_rows(tables, "log_files"))
    ]

    assert collect_rows(
        daily_top_report_from_files(spark, tables)
    ) == brute_force.report(lines, 10)


def test_uploads_are_loaded_exactly_once(spark, tables):
    expected = []
    for upload in read_table_rows(tables, "log_files"):
        parsed = [
            brute_force.parse(line) for _, line in brute_force.file_lines([upload])
        ]
        days = sorted(entry.day for entry in parsed if entry.day)
        run = 1 if upload["received_at"] < SECOND_LOAD_FROM else 2
        day_range = (days[0], days[-1]) if days else (None, None)
        expected.append(
            (upload["file_name"], run, len(days), len(parsed) - len(days), *day_range)
        )

    assert_rows_equal(load_new_files_with_restart(spark, tables), expected)


def test_streamed_lines_are_ingested_exactly_once(spark, tables):
    lines = brute_force.file_lines(read_table_rows(tables, "log_files"))
    parsed = ((name, brute_force.parse(line)) for name, line in lines)
    expected = Counter(
        (name, entry.reason or "valid", entry.day) for name, entry in parsed
    )

    assert_rows_equal(
        stream_land_log_files(spark, tables),
        [(*key, count) for key, count in expected.items()],
    )


def test_duplicate_uploads_are_detected_regardless_of_compression(spark, odd_tables):
    assert collect_rows(duplicate_log_files(spark, odd_tables)) == [
        ("plain.log", "plain again.log.gz", 20)
    ]
