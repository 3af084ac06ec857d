"""Test the batch report job, its settings and the CLI. All log lines are synthetic."""

import datetime as dt
import gzip
from pathlib import Path

import pytest

from hitboard.analytics.report import REPORT_SCHEMA
from hitboard.cli import EXIT_BAD_SETTINGS, main
from hitboard.plans.catalog import discover_plans, parse_parameters
from hitboard.report_job import preview_entries, report_from_lines, run_report
from hitboard.settings import ReportSettings, SettingsError
from hitboard.sinks.report_files import read_report
from hitboard.streaming.landing import FileLanding
from tests import brute_force
from tests.made_up import make_log_line
from tests.support import assert_rows_equal, with_row_counter, create_df, collect_rows

LONG_URL = "/" + "long" * 100
LINES = [
    *(
        make_log_line(f"host{rank}", f"/{rank}")
        for rank in range(1, 13)
        for _ in range(13 - rank)
    ),
    make_log_line("late", LONG_URL, time="13/Feb/2024:00:00:00", status=404),
    "not a log line",
]


@pytest.fixture
def logs(tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "first.log").write_text("\n".join(LINES[:30]))
    (log_dir / "second.log.gz").write_bytes(
        gzip.compress("\n".join(LINES[30:]).encode())
    )
    return log_dir


def printed_rows(capsys):
    return [row.split("\t") for row in capsys.readouterr().out.splitlines()[1:]]


@pytest.mark.parametrize("n", [0, 1])
def test_records_all_rejected_lines_regardless_of_status_filter_and_n(
    spark, tmp_path, n
):
    rows = [
        (1, make_log_line()),
        (2, "bad"),
        (2, "bad"),
        (3, "bad"),
        (4, None),
        (5, make_log_line(size="x")),
        (6, make_log_line(status=404)),
    ]
    lines_df, row_counter = with_row_counter(
        create_df(spark, rows, "line_id int, value string")
    )

    report_df = report_from_lines(lines_df, n, str(tmp_path), keep_statuses=[200])

    assert collect_rows(report_df) == brute_force.report([make_log_line()], n)
    assert row_counter.value == len(rows)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)),
        [
            (2, "bad", "no_match", 2),
            (3, "bad", "no_match", 1),
            (4, None, "no_match", 1),
            (*rows[5], "bad_bytes", 1),
        ],
    )


def test_preview_shows_five_entries(spark, capsys):
    preview_entries(
        create_df(spark, [(line,) for line in reversed(LINES)], "value string")
    )

    captured = capsys.readouterr()
    assert (captured.out, captured.err.count("\tGET\t")) == ("", 5)
    assert LONG_URL in captured.err


@pytest.fixture(autouse=True)
def working_folder(tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    return tmp_path


@pytest.mark.parametrize(("own_settings", "n"), [(None, 5), ("", 10), ("n = 3", 3)])
def test_report_command_discovers_settings_and_prints_all_rows_in_order(
    spark, logs, capsys, caplog, own_settings, n
):
    if own_settings is not None:
        Path("conf").mkdir()
        Path("conf/report.toml").write_text(own_settings)

    assert main(["report", str(logs)]) == 0

    assert "Recorded 1 rejected lines" in caplog.text
    assert printed_rows(capsys) == [
        list(map(str, row)) for row in brute_force.report(LINES, n)
    ]


@pytest.mark.parametrize(
    "names",
    [("a.log", "web2/a.log"), ("day=20240212/a.log", "day=20240213/deep/b.log")],
)
def test_reads_input_directory_recursively(spark, tmp_path, names):
    for name, lines in zip(names, (LINES[:9], LINES[9:]), strict=True):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))

    assert collect_rows(
        run_report(spark, ReportSettings(str(tmp_path)))
    ) == brute_force.report(LINES, 10)


def test_cli_options_override_settings_file(spark, logs, tmp_path):
    settings_path = tmp_path / "job.toml"
    settings_path.write_text(
        f'location = "{logs}/*"\nn = 7\ndrop_statuses = [404]\noutput = "{tmp_path}/report"'
    )

    assert (
        main(
            [
                "report",
                "--settings",
                str(settings_path),
                "-n",
                "2",
                "--output-format",
                "csv",
            ]
        )
        == 0
    )

    assert_rows_equal(
        read_report(spark, f"{tmp_path}/report", REPORT_SCHEMA, "csv"),
        brute_force.report(LINES[:-2], 2),
    )


def test_example_settings_are_valid():
    assert (
        ReportSettings.from_file(
            str(Path(__file__).parent.parent / "conf" / "report.toml")
        ).n
        == 5
    )


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({}, "'location' is missing"),
        ({"location": " "}, "'location' must be"),
        ({"location": []}, "'location' must be"),
        ({"location": "logs", "n": "five"}, "'n' must be a whole number"),
        ({"location": "logs", "drop_statuses": 404}, "'drop_statuses' must be a list"),
        ({"location": "logs", "output_format": "xml"}, "parquet or csv"),
        ({"location": "logs", "top": 5}, "unknown settings"),
    ],
)
def test_invalid_settings_raise_descriptive_error(values, complaint):
    with pytest.raises(SettingsError, match=complaint):
        ReportSettings.from_mapping(values)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("report", "'location' is missing"),
        ("report --settings {logs}/none.toml", "cannot read settings"),
        ("report --settings {logs}/first.log", "cannot read settings"),
        ("report {logs}/none*", "names nothing to read"),
        ("report nowhere://host/logs", "no file system is installed"),
        ("report {logs} --output {logs}", "not an earlier output"),
        ("load {logs}/none --store {logs}/../store", "names nothing to read"),
        ("run no_such_job {logs}", "there is no job"),
        ("run top_url_per_day {logs} n=3", "the parameters of top_url_per_day are []"),
        ("run daily_top_report {logs} n=few", "cannot read 'few'"),
        ("run visitor_sessions {logs} max_pause=30", "cannot read '30'"),
        ("run top_url_per_day {logs}", "names nothing to read"),
    ],
)
def test_invalid_command_exits_with_descriptive_error(
    spark, logs, capsys, arguments, complaint
):
    assert main(arguments.format(logs=logs).split()) == EXIT_BAD_SETTINGS

    assert complaint in capsys.readouterr().err
    assert len(list(logs.iterdir())) == 2


def test_load_command_lists_only_new_files(spark, logs, tmp_path, capsys):
    command = ["load", str(logs), "--store", f"{tmp_path}/store", "--compact"]
    main(command)
    counts = [row[:4] for row in printed_rows(capsys)]
    assert counts == [["first.log", "1", "30", "0"], ["second.log.gz", "1", "49", "1"]]

    (logs / "third.log").write_text(make_log_line())
    main(command)
    assert printed_rows(capsys) == [
        ["third.log", "2", "1", "0", "20240212", "20240212"]
    ]


def test_watch_command_processes_backlog_in_batches_and_exits(spark, logs, tmp_path):
    assert (
        main(
            [
                "watch",
                str(logs),
                "--store",
                f"{tmp_path}/store",
                "--bytes-per-batch",
                "1",
            ]
        )
        == 0
    )

    store = FileLanding(spark, f"{tmp_path}/store").lines
    assert (
        len(store.table.change_ids()),
        store.entries().count(),
        store.quarantine().count(),
    ) == (2, 79, 1)


def test_list_command_prints_every_job_with_its_summary(capsys):
    assert main(["list"]) == 0

    output_lines = capsys.readouterr().out.splitlines()
    assert [heading.split()[0] for heading in output_lines[::2]] == list(
        discover_plans()
    )
    assert "sample_visitors [share] [seed] [folder]" in output_lines
    assert all(summary.endswith(".") for summary in output_lines[1::2])


@pytest.mark.parametrize(
    ("job", "assignment", "value"),
    [
        ("daily_top_report", "n=7", 7),
        ("daily_top_report_status_filter", "drop=404,410", (404, 410)),
        ("daily_top_report_status_filter", "drop=", ()),
        ("pair_daily_rankings", "columns=url,request", ("url", "request")),
        ("visitor_sessions", "max_pause=1.5h", dt.timedelta(minutes=90)),
        ("robot_visitor_scores", "held_out_from=2024-05-01", dt.date(2024, 5, 1)),
        (
            "refresh_late_report_days",
            "later_from=2024-05-01T06:00",
            dt.datetime(2024, 5, 1, 6),
        ),
        ("click_depth_from_home", "home=/?a=b", "/?a=b"),
    ],
)
def test_parameter_type_is_inferred_from_default(job, assignment, value):
    assert parse_parameters(discover_plans()[job], [assignment]) == {
        assignment.partition("=")[0]: value
    }
