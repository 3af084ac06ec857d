"""Tests for auditing, visitor erasure and unattended runs. All entries and log lines are synthetic."""

import logging
from collections import Counter

import pyarrow.parquet as pq

from hitboard.analytics.report import REPORT_SCHEMA, top_report
from hitboard.functions.clock import HOUR
from hitboard.incremental.erasure import ErasableStore
from hitboard.operators.parsing import REJECT_REASONS
from hitboard.plans.reports import unattended_report_runs
from hitboard.sinks import audit
from hitboard.sinks.report_files import read_report
from tests import brute_force
from tests.made_up import NOON, entry
from tests.support import (
    assert_rows_equal,
    create_entries_df,
    create_df,
    stopping_at_commit,
    read_table_rows,
)

TOMORROW = NOON + 24 * HOUR
VISITOR_TO_ERASE = "erase.me.example"
ENTRIES = [
    entry(VISITOR_TO_ERASE),
    entry(VISITOR_TO_ERASE),
    entry("ann"),
    entry(VISITOR_TO_ERASE, logged_at=None),
    entry("bob", logged_at=TOMORROW),
]


def find_files_with_visitor(visitor, *directories):
    files = (
        path for directory in directories for path in directory.rglob("part-*.parquet")
    )
    files_with_visitor_column = (
        path for path in files if "visitor" in pq.read_schema(path).names
    )
    return [
        path
        for path in files_with_visitor_column
        if visitor in pq.ParquetFile(path).read(["visitor"])[0].to_pylist()
    ]


def test_audit_routes_each_entry_to_exactly_one_table(spark, tmp_path):
    today_rows = [entry(), entry(), entry("ann"), entry("bob"), entry(status_code=600)]
    tomorrow_rows = [
        entry(logged_at=TOMORROW),
        *[entry("", logged_at=TOMORROW, request=None)] * 2,
    ]
    entries_df = create_entries_df(
        spark, [*today_rows, *tomorrow_rows, entry(day=""), entry(day=None)]
    )

    audit.publish_audited(entries_df, f"{tmp_path}/audited", max_faulty_share=0.25)

    audited_df = audit.read_audited(spark, f"{tmp_path}/audited", entries_df.schema)
    published_df = spark.read.parquet(
        f"{tmp_path}/audited/kind=published/day_folder=20240212"
    )
    assert_rows_equal(
        published_df.select(entries_df.columns),
        entries_df.filter("entry_id IN (0, 2, 3)").collect(),
    )
    assert_rows_equal(audited_df.filter("kind = 'held'").select("entry_id"), [(5,)])
    assert_rows_equal(
        audit.account(audited_df),
        [
            ("20240212", 1, 0, 1, 3, True, 3),
            ("20240213", 1, 1, 0, 1, False, 0),
            ("", 0, 0, 1, 0, False, 0),
            (None, 0, 1, 0, 0, False, 0),
        ],
    )


def test_interrupted_erasure_resumes_and_purges_visitor_without_rewriting_other_partitions(
    spark, tmp_path
):
    store = ErasableStore(spark, str(tmp_path), n=1)
    entries_df = create_entries_df(spark, ENTRIES)
    erasure_requests_df = create_df(
        spark,
        [(VISITOR_TO_ERASE,), (VISITOR_TO_ERASE,), ("never.seen",), (None,)],
        "visitor string",
    )
    store.add(entries_df, "first")
    unaffected_files = sorted(tmp_path.rglob("day_folder=20240213/*"))

    for commit in (1, 2, 3):
        with stopping_at_commit(commit):
            store.erase(erasure_requests_df)
    assert store.erase(erasure_requests_df) == []
    paths_after_erasure = sorted(tmp_path.rglob("*"))
    store.erase(erasure_requests_df)

    assert find_files_with_visitor(VISITOR_TO_ERASE, tmp_path) == []
    assert (
        sorted(tmp_path.rglob("*")) == paths_after_erasure
        and sorted(tmp_path.rglob("day_folder=20240213/*")) == unaffected_files
    )
    expected_df = top_report(
        entries_df.filter(entries_df.visitor != VISITOR_TO_ERASE), 1
    )
    assert_rows_equal(
        store.report.read().select(expected_df.columns), expected_df.collect()
    )
    assert_rows_equal(
        store.account(),
        [
            ("20240212", 2, 1, 1, 1, 1),
            ("20240213", 0, 1, 0, 1, 0),
            (None, 1, 0, 1, 0, 0),
        ],
    )


def test_erasure_reports_but_does_not_delete_files_from_previous_run(spark, tmp_path):
    ErasableStore(spark, str(tmp_path), n=1).add(
        create_entries_df(spark, ENTRIES), "first"
    )

    stale_paths = ErasableStore(spark, str(tmp_path), n=1).erase(
        create_df(spark, [(VISITOR_TO_ERASE,)], "visitor string")
    )

    assert (
        {
            str(path.parent)
            for path in find_files_with_visitor(VISITOR_TO_ERASE, tmp_path)
        }
        == set(stale_paths)
        != set()
    )


def test_each_unattended_run_resolves_settings_warns_once_and_is_recorded(
    spark, odd_tables, tmp_path, caplog
):
    log_lines = [
        line
        for _, line in brute_force.file_lines(read_table_rows(odd_tables, "log_files"))
    ]
    reason_counts = Counter(brute_force.parse(line).reason for line in log_lines)
    expected_counts = (
        len(log_lines),
        reason_counts[None],
        *(reason_counts[reason] for reason in REJECT_REASONS),
    )

    run_history_df = unattended_report_runs(spark, odd_tables, folder=str(tmp_path))

    expected_runs = [(1, "packaged", 5), (2, "file", 3), (3, "file", 10)]
    assert_rows_equal(
        run_history_df,
        [
            (*run, *expected_counts, len(brute_force.report(log_lines, run[2])))
            for run in expected_runs
        ],
    )
    assert_rows_equal(
        read_report(spark, f"{tmp_path}/run-2/report", REPORT_SCHEMA),
        brute_force.report(log_lines, 3),
    )
    assert sum(
        row.copies for row in spark.read.parquet(f"{tmp_path}/run-3/rejects").collect()
    ) == sum(expected_counts[2:])
    warnings = [
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.WARNING
    ]
    assert [
        f"run-{run_number}/rejects" in message
        for run_number, message in enumerate(warnings, start=1)
    ] == [True] * 3
