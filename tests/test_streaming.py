"""Tests for streaming jobs with late data and simulated crashes at each step. All log lines are synthetic."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hitboard.sources.log_files import stream_lines
from hitboard.streaming.error_rates import ErrorRates
from hitboard.streaming.landing import FileLanding
from hitboard.streaming.replay import replay_rows
from hitboard.streaming.reports import DailyTopUrlPublisher, LiveReport
from hitboard.streaming.visitors import (
    LiveSessions,
    DeduplicatedLineCounts,
    VisitorTotals,
)
from tests import brute_force
from tests.made_up import NOON, make_log_line, format_log_timestamp
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    create_df,
    stopping_at_commit,
)

LINES_SCHEMA = "line_id bigint, received_at timestamp_ntz, value string"
REQUESTS_SCHEMA = "visitor string, logged_at timestamp_ntz"
DAY, NEXT_DAY = "20240212", "20240213"


def noon_plus(**offset):
    return NOON + dt.timedelta(**offset)


def run_with_simulated_crashes(job, stream_df, commits):
    """Stop before each of a batch's ``commits`` in turn, then just before the checkpoint, then finish."""
    for completed_commits in range(commits):
        with stopping_at_commit(min(completed_commits + 1, 2)):
            job.catch_up(stream_df)
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise SimulatedCrash("before the checkpoint")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="before the checkpoint"
    ):
        patch.setattr(job, "apply", apply_and_crash)
        job.catch_up(stream_df)
    job.catch_up(stream_df)


class FileStreamSource:
    """Feeds rows to a streaming job by writing Parquet files to its input directory."""

    def __init__(self, job, schema):
        self.job = job
        self.schema = schema

    def send(self, rows, stops=0):
        spark = self.job.spark
        input_dir = f"{self.job.folder}/inbox"
        create_df(spark, rows, self.schema).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(self.schema).parquet(input_dir)
        if stops:
            run_with_simulated_crashes(self.job, stream_df, stops)
        else:
            self.job.catch_up(stream_df)


def test_live_report_updates_after_each_batch(spark, tmp_path):
    job = LiveReport(spark, str(tmp_path), n=1)
    source = FileStreamSource(job, LINES_SCHEMA)
    first_batch = [
        make_log_line("ann", "/a"),
        make_log_line("ann", "/a", format_log_timestamp(noon_plus(days=1))),
    ]
    second_batch = [make_log_line("bob", "/b"), make_log_line("bob", "/b"), "bad"]
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "hitboard", "scratch")
    scratch_files = set(scratch_dir.rglob("*.parquet"))

    source.send([(1, NOON, line) for line in first_batch])
    assert_rows_equal(job.result(), brute_force.report(first_batch, 1))
    source.send([(2, noon_plus(days=30), line) for line in second_batch], stops=3)

    assert_rows_equal(job.result(), brute_force.report(first_batch + second_batch, 1))
    assert_rows_equal(job.rejects.read(), [(2, "bad", "no_match", 1)])
    assert set(scratch_dir.rglob("*.parquet")) == scratch_files


def test_deduplicates_resent_lines_but_not_distinct_lines_with_same_text(
    spark, tmp_path
):
    job = DeduplicatedLineCounts(spark, str(tmp_path))
    source = FileStreamSource(job, LINES_SCHEMA)
    original_row = (1, NOON, make_log_line("ann"))

    source.send([original_row, original_row])
    source.send(
        [
            original_row,
            (2, noon_plus(days=400), make_log_line("ann")),
            (3, NOON, "bad"),
        ],
        stops=2,
    )
    source.send([original_row])

    assert_rows_equal(job.result(), [(DAY, "ann", 2)])


@pytest.mark.parametrize(
    ("kind", "own_counts"), [(LiveReport, 2), (DeduplicatedLineCounts, 1)]
)
def test_small_batch_appends_count_deltas_and_compaction_merges_them(
    spark, tmp_path, kind, own_counts
):
    job = kind(spark, str(tmp_path))
    source = FileStreamSource(job, LINES_SCHEMA)
    # The last visitor and URL rank 11th; one more hit ties them with the top 10.
    log_lines = [make_log_line(f"host{i}", f"/{i}") for i in [*range(10), *range(200)]]
    source.send([(line_id, NOON, line) for line_id, line in enumerate(log_lines)])
    initial_row_count = job.counts.read().count()

    source.send([(999, NOON, log_lines[-1])])

    assert job.counts.added_by(["batch-1"]).count() == own_counts
    job.counts.compact()
    assert job.counts.read().count() == initial_row_count
    if kind is LiveReport:
        assert_rows_equal(
            job.result(), brute_force.report([*log_lines, log_lines[-1]], 10)
        )


def test_day_is_published_exactly_once_at_cutoff(spark, tmp_path):
    job = DailyTopUrlPublisher(spark, str(tmp_path), n=1)
    source = FileStreamSource(job, LINES_SCHEMA)
    cutoff = noon_plus(days=1)

    source.send(
        [
            (1, NOON, make_log_line(url="/a")),
            (2, noon_plus(days=1, microseconds=-1), make_log_line(url="/a")),
        ]
    )
    assert job.result().isEmpty()
    source.send(
        [
            (3, cutoff, make_log_line(url="/a")),
            (4, cutoff, make_log_line(url="/next", time=format_log_timestamp(cutoff))),
        ],
        stops=3,
    )
    assert_rows_equal(job.result(), [(DAY, "/a", 2, 1, 1)])
    published_files = job.published.read().inputFiles()

    out_of_order_row = (6, NOON, make_log_line(url="/a"))
    source.send(
        [
            *[(5, noon_plus(days=1, hours=1), make_log_line(url="/b"))] * 9,
            out_of_order_row,
        ]
    )
    job.close_all()
    job.close_all()

    assert_rows_equal(
        job.result(), [(DAY, "/a", 2, 1, 2), (NEXT_DAY, "/next", 1, 1, 0)]
    )
    assert_rows_equal(
        job.late.read().select("line_id", "copies"), [(3, 1), (5, 9), (6, 1)]
    )
    assert job.published.read(day=[DAY]).inputFiles() == published_files


def test_error_rates_include_arbitrarily_late_rows(spark, tmp_path):
    job = ErrorRates(spark, str(tmp_path), length="60 minutes", slide="30 minutes")
    source = FileStreamSource(job, "logged_at timestamp_ntz, status_code int")

    source.send([(NOON, 404), (noon_plus(days=90), 200), (None, 500)])
    source.send([(noon_plus(minutes=30), 503), (noon_plus(minutes=29), None)], stops=1)

    assert_rows_equal(
        job.result().filter("month(window_start) = 2").drop("window_end"),
        [
            (noon_plus(minutes=-30), 2, 1, 0, 1 / 2),
            (NOON, 3, 1, 1, 2 / 3),
            (noon_plus(minutes=30), 1, 0, 1, 1.0),
        ],
    )


def test_late_entry_merges_sessions_across_midnight(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    source = FileStreamSource(job, REQUESTS_SCHEMA)
    evening, midnight, morning = (noon_plus(hours=hours) for hours in (11.5, 12, 12.5))

    source.send([("ann", evening), ("ann", morning), ("ann", NOON), ("bob", evening)])
    assert job.result().count() == 4
    source.send([("ann", midnight), (None, NOON), ("bob", None)], stops=1)

    assert_rows_equal(
        job.result(),
        [
            ("ann", NOON, NOON, 1),
            ("ann", evening, morning, 3),
            ("bob", evening, evening, 1),
        ],
    )


def test_late_entry_extends_multi_day_session_without_scanning_other_partitions(
    spark, tmp_path
):
    job = LiveSessions(spark, str(tmp_path))
    source = FileStreamSource(job, REQUESTS_SCHEMA)
    proxy_rows = [("proxy", noon_plus(minutes=30 * step)) for step in range(5 * 48 + 1)]
    overnight_rows = [
        ("owl", noon_plus(hours=11, minutes=30 * step)) for step in range(24 + 1)
    ]
    source.send([*proxy_rows, *overnight_rows, ("ann", noon_plus(days=3))])
    # Corrupt this date's partition so the test fails if it is read.
    for path in tmp_path.glob("sessions/*/folder=20240215/*.parquet"):
        path.write_text("damaged")

    source.send([("proxy", noon_plus(minutes=-30)), ("owl", noon_plus(hours=10.5))])

    assert job.sessions.partition_values("folder") == {"20240215", "long"}
    assert_rows_equal(
        job.sessions.read(folder=["long"]).drop("folder"),
        [
            ("proxy", noon_plus(minutes=-30), noon_plus(days=5), len(proxy_rows) + 1),
            ("owl", noon_plus(hours=10.5), noon_plus(hours=23), 26),
        ],
    )


def test_older_line_does_not_overwrite_last_url(spark, tmp_path):
    job = VisitorTotals(spark, str(tmp_path))
    source = FileStreamSource(job, LINES_SCHEMA)

    source.send(
        [
            (5, NOON, make_log_line("ann", "/latest", "12/Feb/2024:25:00:00")),
            (1, NOON, make_log_line("ann", "/first")),
        ]
    )
    second_batch = [
        make_log_line("ann", "/tied", "13/Feb/2024:01:00:00"),
        make_log_line("ann", "/older"),
        make_log_line("bob", "/only"),
    ]
    source.send(
        [(line_id, NOON, line) for line_id, line in zip((4, 9, 10), second_batch)],
        stops=1,
    )

    assert_rows_equal(
        job.result(),
        [("ann", 4, DAY, NEXT_DAY, 2, "/latest"), ("bob", 1, DAY, DAY, 1, "/only")],
    )


def test_settled_tier_is_not_rewritten_until_merge_threshold(spark, tmp_path):
    job = VisitorTotals(spark, str(tmp_path), merge_at=0.25)
    source = FileStreamSource(job, LINES_SCHEMA)
    source.send([(i, NOON, make_log_line(f"host{i}")) for i in range(10)])
    settled_files = job.profiles.read().inputFiles()

    source.send(
        [(10, NOON, make_log_line("host0", "/again")), (11, NOON, make_log_line("new"))]
    )
    source.send([(12, NOON, make_log_line("host0", "/and/again"))])

    assert job.profiles.read(tier=["settled"]).inputFiles() == settled_files
    assert_rows_equal(
        job.result().filter("hits > 1"), [("host0", 3, DAY, DAY, 1, "/and/again")]
    )

    source.send([(13, NOON, make_log_line("host1"))])

    assert_rows_equal(
        job.profiles.read().groupBy("tier").agg(count("*"), F.sum("hits")),
        [("settled", 11, 14)],
    )


def test_batch_files_are_compacted_only_once(spark, tmp_path):
    job = FileLanding(spark, str(tmp_path))
    job.batches_per_compaction = 2
    source = FileStreamSource(job, "file_name string, value string")

    source.send([("0.log", make_log_line())])
    source.send([("1.log", make_log_line())], stops=2)
    compacted_files = job.lines.entries().inputFiles()
    source.send([("2.log", make_log_line())])
    source.send([("3.log", make_log_line())])

    files = job.lines.entries().inputFiles()
    assert (len(compacted_files), len(files)) == (1, 2) and compacted_files[0] in files
    assert_rows_equal(job.result(), [(f"{i}.log", "valid", DAY, 1) for i in range(4)])


def test_file_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.log").write_text(f"{make_log_line()}\nbad\n")
    job = FileLanding(spark, str(tmp_path))

    run_with_simulated_crashes(job, stream_lines(spark, str(input_dir)), commits=1)

    assert_rows_equal(
        job.result(), [("a.log", "valid", DAY, 1), ("a.log", "no_match", None, 1)]
    )


def test_replay_resumes_after_crash(spark, tmp_path):
    df = create_df(
        spark,
        [("ann", noon_plus(minutes=i), i) for i in range(30)],
        f"{REQUESTS_SCHEMA}, number int",
    )
    job = LiveSessions(spark, str(tmp_path))

    with stopping_at_commit(2):
        replay_rows(job, df, col("number"))
    replay_rows(job, df, col("number"))

    assert job.sessions.change_ids() == ["batch-0", "batch-1", "batch-2"]
    assert_rows_equal(job.result(), [("ann", NOON, noon_plus(minutes=29), 30)])


def test_replay_splits_large_input_into_bounded_batches(spark, tmp_path):
    job = FileLanding(spark, str(tmp_path))

    replay_rows(
        job,
        spark.range(50).selectExpr("string(id) AS file_name", "'' AS value"),
        expr("int(file_name)"),
        10,
    )

    table = job.lines.table
    assert [
        table.added_by([change_id]).count() for change_id in table.change_ids()
    ] == [10] * 5
