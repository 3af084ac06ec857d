"""Plans for reading, parsing and storing logs in full or incremental loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitboard.functions.clock import timestamp_ntz_literal
from hitboard.incremental.daily_counts import DailyCounts
from hitboard.incremental.erasure import ErasableStore
from hitboard.incremental.file_loader import FileLoader
from hitboard.incremental.stored_report import StoredReport
from hitboard.operators.parsing import ENTRY_FIELDS, find_rejects, parse_entries
from hitboard.plans import sql
from hitboard.plans.inputs import (
    read_raw_lines,
    read_stored_entries,
    stage_uploaded_files,
)
from hitboard.sinks import audit
from hitboard.sinks.landing import summarize_by_day, land_lines, read_landed
from hitboard.sources.log_files import read_lines
from hitboard.sources.tables import read_table
from hitboard.sources.uploads import write_uploads
from hitboard.workspace import new_folder, repartition_small_scan

SECOND_LOAD_FROM = dt.datetime(2024, 1, 1)
LATER_LINES_FROM = dt.datetime(2024, 3, 10)


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines from the uploaded plain-text and gzip files, with their source file names."""
    return read_lines(spark, stage_uploaded_files(spark, data_dir))


def parse_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid raw lines into typed entries with a day key."""
    return parse_entries(read_raw_lines(spark, data_dir).select("line_id", "value"))


PARSED_ENTRIES_SQL = (
    f"WITH {sql.PARSED_LINES} SELECT line_id, {', '.join(ENTRY_FIELDS)} FROM entries"
)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines rejected by the parser, with the rejection reason."""
    return find_rejects(read_raw_lines(spark, data_dir).select("line_id", "value"))


REJECTED_LINES_SQL = f"WITH {sql.PARSED_LINES} SELECT line_id, value, reason FROM checked WHERE reason IS NOT NULL"


def land_entries_by_day(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write entries partitioned by day, quarantine rejected lines, and summarize all stored lines."""
    path = folder or new_folder(spark, "landed")
    land_lines(read_raw_lines(spark, data_dir).select("line_id", "value"), path)
    return summarize_by_day(read_landed(spark, path, "line_id bigint"))


LINE_ACCOUNT_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT 'valid' AS outcome, day, count(*) AS line_count, sum(bytes_sent)::decimal(38, 0) AS bytes_total,
           count(DISTINCT visitor) AS visitors, count(DISTINCT url) AS urls
    FROM entries GROUP BY day
    UNION ALL
    SELECT reason, NULL, count(*), NULL, NULL, NULL FROM checked WHERE reason IS NOT NULL GROUP BY reason"""


def load_new_files_with_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    second_run_from: dt.datetime = SECOND_LOAD_FROM,
    folder: str | None = None,
) -> DataFrame:
    """Load uploads in three incremental runs, interrupting and resuming the second, and return a per-file summary."""
    folder = folder or new_folder(spark, "loaded")
    inbox = f"{folder}/inbox"
    uploads = read_table(spark, data_dir, "log_files")
    in_first_run = col("received_at") < timestamp_ntz_literal(second_run_from)

    write_uploads(uploads.filter(in_first_run), inbox)
    FileLoader(spark, folder).load(inbox, run=1)

    write_uploads(uploads.filter(~in_first_run), inbox)
    # Simulate a worst-case failure: the run stops after writing its lines but before committing them.
    next(FileLoader(spark, folder).staged_batches(inbox, run=2), None)
    FileLoader(spark, folder).load(inbox, run=2)

    loader = FileLoader(spark, folder)
    loader.load(inbox, run=3)
    return loader.account()


def merge_daily_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_id: str = "access_lines",
    folder: str | None = None,
) -> DataFrame:
    """Store the entries' daily URL counts, then merge in the raw lines twice to exercise idempotency."""
    counts = DailyCounts(spark, folder or new_folder(spark, "daily-counts"))
    counts.merge(read_stored_entries(spark, data_dir), "log_entries")
    new_entries = parse_entries(read_raw_lines(spark, data_dir))
    counts.merge(new_entries, delivery_id)
    counts.merge(new_entries, delivery_id)
    return counts.read()


MERGED_COUNTS_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT day, url, count(*) AS count, nullif(count(stored), 0) AS previous_count
    FROM (SELECT day, url, true AS stored FROM log_entries UNION ALL SELECT day, url, NULL FROM entries)
    WHERE day IS NOT NULL AND url IS NOT NULL GROUP BY day, url"""


def refresh_late_report_days(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 5,
    later_from: dt.datetime = LATER_LINES_FROM,
    folder: str | None = None,
) -> DataFrame:
    """Store the top-N report for the initial batch, then recompute only the days affected by later-arriving lines."""
    lines = read_table(spark, data_dir, "access_lines")
    is_later = col("received_at") >= timestamp_ntz_literal(later_from)
    report = StoredReport(spark, folder or new_folder(spark, "stored-report"), n)
    report.add_delivery(
        repartition_small_scan(lines.filter(~is_later).select("line_id", "value")),
        "earlier",
    )
    report.add_delivery(
        repartition_small_scan(lines.filter(is_later).select("line_id", "value")),
        "later",
    )
    return (
        report.read()
        .withColumn("refreshed", col("delivery_id") == "later")
        .drop("delivery_id")
    )


REFRESHED_REPORT_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT *, day IN (SELECT day FROM entries WHERE received_at >= '{LATER_LINES_FROM}') AS refreshed
    FROM ({sql.paired_report_sql('entries', 5)})"""


def audit_and_publish_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    max_faulty_share: float = 0.05,
    folder: str | None = None,
) -> DataFrame:
    """Quarantine duplicate and invalid entries, publish days within ``max_faulty_share``, and summarize the audit."""
    path = folder or new_folder(spark, "audited")
    entries = read_stored_entries(spark, data_dir)
    audit.publish_audited(entries, path, max_faulty_share)
    return audit.account(audit.read_audited(spark, path, entries.schema))


AUDIT_ACCOUNT_SQL = f"""
    SELECT day, count(*) FILTER (outcome = 'repeated') AS repeated_rows,
           count(*) FILTER (outcome = 'incomplete') AS incomplete_rows,
           count(*) FILTER (outcome = 'implausible') AS implausible_rows,
           count(*) FILTER (outcome = 'sound') AS sound_rows,
           20 * (incomplete_rows + implausible_rows) <= count(*) - repeated_rows AS passed,
           if(passed, sound_rows, 0) AS published_rows
    FROM (SELECT day, CASE
              WHEN entry_id > min(entry_id) OVER (PARTITION BY {", ".join(ENTRY_FIELDS)}, logged_at) THEN 'repeated'
              WHEN coalesce(visitor, '') = '' OR coalesce(url, '') = '' OR day IS NULL OR logged_at IS NULL
                   OR status_code IS NULL OR bytes_sent IS NULL THEN 'incomplete'
              WHEN day <> strftime(logged_at, '%Y%m%d') OR status_code NOT BETWEEN 100 AND 599 OR bytes_sent < 0
                   THEN 'implausible'
              ELSE 'sound' END AS outcome
          FROM log_entries)
    GROUP BY day"""


def erase_listed_visitors(
    spark: SparkSession, data_dir: str, *, n: int = 10, folder: str | None = None
) -> DataFrame:
    """Store entries and their report, delete visitors labelled as robots from both, and return a daily summary."""
    store = ErasableStore(spark, folder or new_folder(spark, "erasable"), n)
    store.add(read_stored_entries(spark, data_dir), "log_entries")
    store.erase(read_table(spark, data_dir, "visitor_labels").filter("is_robot"))
    return store.account()


ERASURE_ACCOUNT_SQL = f"""
    WITH marked AS (
        SELECT *, coalesce(visitor IN (SELECT visitor FROM visitor_labels WHERE is_robot), false) AS is_listed
        FROM log_entries),
    remaining AS (SELECT * FROM marked WHERE NOT is_listed),
    earlier AS ({sql.paired_report_sql('log_entries', 10)}),
    corrected AS ({sql.paired_report_sql('remaining', 10)}),
    promoted AS (SELECT day, visitor FROM corrected EXCEPT SELECT day, visitor FROM earlier)
    SELECT day, count(*) FILTER (is_listed) AS erased_rows, count(*) FILTER (NOT is_listed) AS kept_rows,
           count(DISTINCT visitor) FILTER (is_listed) AS erased_visitors,
           (SELECT count(*) FROM corrected c WHERE c.day IS NOT DISTINCT FROM m.day) AS report_rows,
           (SELECT count(p.visitor) FROM promoted p WHERE p.day IS NOT DISTINCT FROM m.day) AS promoted_visitors
    FROM marked m GROUP BY day"""
