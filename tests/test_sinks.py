"""Tests for report files, the landing sink and versioned tables with atomic commits."""

import csv
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from hitboard.analytics.report import REPORT_SCHEMA
from hitboard.operators.ranking import add_counts
from hitboard.sinks.landing import land_lines, read_landed
from hitboard.sinks.replacing import replace_table
from hitboard.sinks.report_files import FORMATS, read_report, write_report
from hitboard.sinks.versioned import VersionedTable
from tests.made_up import make_log_line
from tests.support import assert_rows_equal, create_df

# Synthetic URLs covering the quoting, escaping and encoding edge cases of the file formats.
EDGE_CASE_STRINGS = (
    "a,b",
    'a"b',
    '"',
    '""',
    "a\\",
    '\\"',
    " a ",
    "\ta",
    "é\U0001f600",
    "a\nb",
    "a\rb",
    "a\r\nb",
    "",
    "#",
    "null",
    " ",
    "\x00",
    "a\x00b",
    "\ufeffa",
    "\\N",
    "a\x0b",
    '" "',
    '",',
)
REPORT_ROWS = [
    *(
        ("00240219", rank, text, 2**40, text, 1)
        for rank, text in enumerate(EDGE_CASE_STRINGS, start=1)
    ),
    ("20240219", 1, None, None, "host", 3),
]
COUNTS_SCHEMA = "day string, url string, count bigint"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["day"])


@pytest.mark.parametrize("file_format", FORMATS)
def test_report_round_trips_and_rerun_overwrites(spark, tmp_path, file_format):
    path = f"{tmp_path}/report"
    write_report(
        create_df(spark, [("20200101", 1, "/outdated", 1, "host", 1)], REPORT_SCHEMA),
        path,
        file_format,
    )

    write_report(create_df(spark, REPORT_ROWS, REPORT_SCHEMA), path, file_format)

    assert_rows_equal(read_report(spark, path, REPORT_SCHEMA, file_format), REPORT_ROWS)


def test_parquet_report_is_partitioned_by_day(spark, tmp_path):
    write_report(create_df(spark, REPORT_ROWS, REPORT_SCHEMA), f"{tmp_path}/report")

    assert sorted(path.name for path in tmp_path.glob("report/*/")) == [
        "day=00240219",
        "day=20240219",
    ]


def test_csv_report_preserves_values_and_order_for_stdlib_reader(spark, tmp_path):
    report_df = create_df(spark, REPORT_ROWS[::-1], REPORT_SCHEMA).orderBy(
        "day", "daily_rank"
    )
    write_report(report_df, f"{tmp_path}/report", "csv")

    actual_rows = []
    for path in sorted(tmp_path.glob("report/*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == report_df.columns
        actual_rows += rows
    assert actual_rows == [
        ["" if value is None else str(value) for value in row] for row in REPORT_ROWS
    ]


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    path = f"{tmp_path}/table"
    replace_table(spark.range(3), path)

    with pytest.raises(PySparkException, match="broken"):
        replace_table(
            spark.range(3).filter(assert_true(col("id") < 2, "broken").isNull()), path
        )

    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("name", ["notes.txt", ".profile"])
def test_replace_table_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")

    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            replace_table(spark.range(1), str(path))

    assert (tmp_path / name).read_text() == "keep"


def test_landing_rerun_overwrites_entries_and_quarantine(spark, tmp_path):
    path = f"{tmp_path}/landed"
    schema = "line_id bigint, value string"
    land_lines(
        create_df(
            spark, [(1, make_log_line(time="01/Jan/2020:00:00:00")), (2, "old")], schema
        ),
        path,
    )

    land_lines(
        create_df(
            spark,
            [(3, make_log_line(time="19/Feb/24:00:00:00")), (4, "new"), (4, "new")],
            schema,
        ),
        path,
    )

    landed_df = read_landed(spark, path, "line_id bigint").select(
        "line_id", "kind", "day", "value", "reason"
    )
    assert_rows_equal(
        landed_df,
        [
            (3, "entries", "00240219", None, None),
            *[(4, "quarantine", None, "new", "no_match")] * 2,
        ],
    )


def test_staged_change_is_invisible_and_commit_is_idempotent(spark, table):
    df = create_df(spark, [("01", "/a", 1)], COUNTS_SCHEMA)
    other_instance = VersionedTable(spark, table.path, COUNTS_SCHEMA, ["day"])
    table.append(df, "first")
    staged = table.stage(df, "second")
    assert other_instance.read().count() == 1

    table.commit(staged)
    table.commit(staged)
    other_instance.append(df, "second")

    assert (other_instance.change_ids(), other_instance.read().count()) == (
        ["first", "second"],
        2,
    )


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.append(
        create_df(
            spark, [("01", "/a", 1), ("02", "/a", 2), ("02", "/b", 3)], COUNTS_SCHEMA
        ),
        "start",
    )
    unaffected_files = table.read(day=["01"]).inputFiles()

    table.merge(
        create_df(spark, [("02", "/a", 10), ("a/b=c", "/c", 5)], COUNTS_SCHEMA),
        "more",
        add_counts,
    )

    assert_rows_equal(
        table.read(),
        [("01", "/a", 1), ("02", "/a", 12), ("02", "/b", 3), ("a/b=c", "/c", 5)],
    )
    assert table.read(day=["01"]).inputFiles() == unaffected_files
    assert table.partition_values("day", "more") == {"02", "a/b=c"}


def test_merge_fails_on_concurrent_commit_without_losing_updates(
    spark, table, monkeypatch
):
    single_hit_df = create_df(spark, [("01", "/a", 1)], COUNTS_SCHEMA)
    original_stage = table.stage

    def stage_after_concurrent_merge(df, change_id):
        VersionedTable(spark, table.path, COUNTS_SCHEMA, ["day"]).merge(
            single_hit_df, "fast", add_counts
        )
        return original_stage(df, change_id)

    monkeypatch.setattr(table, "stage", stage_after_concurrent_merge)
    with pytest.raises(RuntimeError, match="another run"):
        table.merge(single_hit_df, "slow", add_counts)
    table.merge(single_hit_df, "slow", add_counts)

    assert_rows_equal(table.read(), [("01", "/a", 2)])


def test_compaction_and_retention_preserve_all_rows(spark, table):
    rows = [("01", "/a", 1), (None, "/b", 2)]
    table.append(create_df(spark, [*rows, ("02", "/c", 3)], COUNTS_SCHEMA), "first")
    reader = VersionedTable(spark, table.path, COUNTS_SCHEMA, ["day"])
    assert reader.change_ids() == ["first"]
    table.append(create_df(spark, rows, COUNTS_SCHEMA), "second")
    table.stage(create_df(spark, rows, COUNTS_SCHEMA), "abandoned")

    table.compact()
    for path in map(Path, table.unused_paths()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()

    assert_rows_equal(reader.read(), [*rows, *rows, ("02", "/c", 3)])
    assert len(list(Path(table.path).rglob("*.parquet"))) == 3
    assert table.has("second")


def test_manifest_size_is_bounded_across_overwrites(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["day"], remembered=2)

    for batch_id in range(4):
        table.overwrite(
            create_df(spark, [("01", "/a", batch_id)], COUNTS_SCHEMA),
            f"batch-{batch_id}",
            day=["01"],
        )

    assert table.change_ids() == ["batch-2", "batch-3"]
    assert (
        len(
            {
                path.stat().st_size
                for path in sorted(tmp_path.glob("_manifests/*.json"))[1:]
            }
        )
        == 1
    )
