"""Tests for the incremental jobs, with a failure injected at each commit. All log lines are synthetic."""

import pytest

from hitboard.incremental.daily_counts import DailyCounts
from hitboard.incremental.file_loader import FileLoader
from hitboard.incremental.stored_report import StoredReport
from tests import brute_force
from tests.made_up import make_log_line
from tests.support import assert_rows_equal, create_df, stopping_at_commit

HITS_SCHEMA = "day string, url string"
INITIAL_LINES = [
    make_log_line(url="/a", time="01/Mar/2024:10:00:00"),
    make_log_line(url="/b", time="02/Mar/2024:10:00:00"),
]
INCREMENTAL_LINES = [
    *[make_log_line("other", "/c", "02/Mar/2024:23:00:00")] * 2,
    make_log_line(time="03/Mar/2024:00:00:00"),
    "bad",
]


def create_lines_df(spark, lines):
    return create_df(spark, enumerate(lines), "line_id bigint, value string")


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for name, text in {
        "a.log": f"{make_log_line()}\nbad",
        "b.log": "",
        "c.log": f"{make_log_line()}\nbad",
    }.items():
        (inbox_dir / name).write_text(text)
    return inbox_dir


@pytest.mark.parametrize(
    "commit", [1, 2, 3], ids=["ledger", "first batch", "second batch"]
)
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, inbox, commit
):
    with stopping_at_commit(commit):
        FileLoader(spark, f"{tmp_path}/store", files_per_batch=2).load(
            str(inbox), run=1
        )

    loader = FileLoader(spark, f"{tmp_path}/store", files_per_batch=2)
    loader.load(str(inbox), run=1)

    summary_df = loader.account().drop("first_day", "last_day")
    assert_rows_equal(
        summary_df, [("a.log", 1, 1, 1), ("b.log", 1, 0, 0), ("c.log", 1, 1, 1)]
    )
    assert_rows_equal(
        loader.lines.quarantine(),
        [("a.log", "bad", "no_match"), ("c.log", "bad", "no_match")],
    )


def test_resume_fails_if_file_from_interrupted_batch_is_missing(spark, tmp_path, inbox):
    loader = FileLoader(spark, f"{tmp_path}/store")
    next(loader.staged_batches(str(inbox), run=1))

    with pytest.raises(FileNotFoundError, match="b.log"):
        loader.load(f"{inbox}/a.log", run=1)


def test_new_files_are_registered_in_one_commit_and_loaded_in_batches(
    spark, tmp_path, inbox
):
    (inbox / "web2").mkdir()
    (inbox / "web2" / "d.log").write_text(make_log_line())
    loader = FileLoader(spark, f"{tmp_path}/store", files_per_batch=2)

    assert (len(loader.load(str(inbox), run=1)), len(loader.ledger.change_ids())) == (
        2,
        1,
    )
    assert loader.lines.entries().count() == 3

    (inbox / "web2" / "a.log").write_text(make_log_line())
    with pytest.raises(FileExistsError, match="known by name"):
        loader.load(str(inbox), run=2)


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    counts = DailyCounts(spark, str(tmp_path))
    counts.merge(
        create_df(
            spark,
            [("20240301", "/a"), ("20240302", "/a"), ("20240302", "/b"), (None, "/a")],
            HITS_SCHEMA,
        ),
        "one",
    )
    batch_df = create_df(
        spark,
        [("20240302", "/a"), ("20240302", "/a"), ("20240302", "/new")],
        HITS_SCHEMA,
    )

    with stopping_at_commit(1):
        counts.merge(batch_df, "two")
    assert [row["count"] for row in counts.read().collect()] == [1, 1, 1]
    counts.merge(batch_df, "two")
    counts.merge(batch_df, "two")

    assert_rows_equal(
        counts.read(),
        [
            ("20240301", "/a", 1, 1),
            ("20240302", "/a", 3, 1),
            ("20240302", "/b", 1, 1),
            ("20240302", "/new", 1, None),
        ],
    )


@pytest.mark.parametrize("commit", [1, 2])
def test_refresh_overwrites_only_affected_day_partitions(spark, tmp_path, commit):
    stored_report = StoredReport(spark, str(tmp_path), n=1)
    stored_report.add_delivery(create_lines_df(spark, INITIAL_LINES), "earlier")
    unaffected_files = stored_report.report.read(day=["20240301"]).inputFiles()

    with stopping_at_commit(commit):
        stored_report.add_delivery(create_lines_df(spark, INCREMENTAL_LINES), "later")
    stored_report.add_delivery(create_lines_df(spark, INCREMENTAL_LINES), "later")
    files_after_refresh = sorted(stored_report.read().inputFiles())
    stored_report.add_delivery(create_lines_df(spark, INCREMENTAL_LINES), "later")

    assert_rows_equal(
        stored_report.read().drop("delivery_id"),
        brute_force.report(INITIAL_LINES + INCREMENTAL_LINES, 1),
    )
    assert stored_report.report.read(day=["20240301"]).inputFiles() == unaffected_files
    assert sorted(stored_report.read().inputFiles()) == files_after_refresh


def test_next_batch_recovers_stored_but_unranked_batch(spark, tmp_path):
    stored_report = StoredReport(spark, str(tmp_path), n=1)
    with stopping_at_commit(2):
        stored_report.add_delivery(create_lines_df(spark, INITIAL_LINES), "earlier")

    stored_report.add_delivery(create_lines_df(spark, ["bad"]), "nothing valid")

    assert_rows_equal(
        stored_report.read().drop("delivery_id"), brute_force.report(INITIAL_LINES, 1)
    )
