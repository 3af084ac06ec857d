"""Plans for the daily report and its underlying rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitboard import filesystem
from hitboard.analytics import report, top_lists
from hitboard.functions.clock import day_key
from hitboard.functions.traffic import NOT_FOUND
from hitboard.incremental.report_runs import ReportRuns
from hitboard.operators.pairing import align_by_rank
from hitboard.operators.parsing import parse_entries
from hitboard.operators.ranking import rank_within, top_n_within
from hitboard.plans import sql
from hitboard.plans.inputs import (
    read_raw_lines,
    read_stored_entries,
    stage_uploaded_files,
)
from hitboard.report_job import (
    preview_entries,
    record_rejects,
    build_report_and_rejects,
    report_from_lines,
    run_report,
)
from hitboard.settings import LOCAL_SETTINGS_PATH, ReportSettings
from hitboard.sinks.console import print_notice
from hitboard.sinks.report_files import read_report, write_report
from hitboard.sources.tables import read_table
from hitboard.workspace import new_folder


def daily_top_report(
    spark: SparkSession, data_dir: str, *, n: int = 5, rejects: str | None = None
) -> DataFrame:
    """Build the daily report of the top ``n`` URLs and visitors from raw lines, joined on day and rank.

    Prints a preview of five entries and appends rejected lines to the table at ``rejects``.
    """
    preview_entries(read_table(spark, data_dir, "access_lines"))
    return report_from_lines(
        read_raw_lines(spark, data_dir).select("line_id", "value"), n, rejects
    )


DAILY_TOP_FIVE_SQL = f"WITH {sql.PARSED_LINES} {sql.paired_report_sql('entries', 5)}"


def daily_top_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report on a directory of plain-text and gzip files, using the default top-N setting."""
    return run_report(
        spark,
        ReportSettings.from_mapping(
            {"location": stage_uploaded_files(spark, data_dir)}
        ),
    )


def unattended_report_runs(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Run the report unattended three times and return the run history.

    The runs use no settings file, a file that sets ``n``, and a file that omits it.
    """
    folder = folder or new_folder(spark, "report-runs")
    runs = ReportRuns(spark, folder, stage_uploaded_files(spark, data_dir))
    for settings_text in (None, "n = 3\n", "# No depth is given here.\n"):
        working_dir = new_folder(spark, "working")
        if settings_text:
            filesystem.create_text_atomically(
                spark, f"{working_dir}/{LOCAL_SETTINGS_PATH}", settings_text
            )
        runs.run(working_dir)
    return runs.record()


def daily_top_report_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    view: str = "paired_rankings",
    columns: tuple[str, str] = ("url", "visitor"),
    n: int = 10,
) -> DataFrame:
    """Build the top-N report for stored entries by querying a view of the full rankings with Spark SQL."""
    report.register_paired_view(read_stored_entries(spark, data_dir), view, columns)
    return report.report_from_view(spark, view, n, columns)


ENTRY_TOP_TEN_SQL = sql.paired_report_sql("log_entries", 10)


def daily_top_report_status_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 5,
    keep: tuple[int, ...] = (),
    drop: tuple[int, ...] = (NOT_FOUND,),
) -> DataFrame:
    """Build the top-N report filtered by status code, excluding 404s by default."""
    lines = read_raw_lines(spark, data_dir).select("line_id", "value")
    return report_from_lines(lines, n, keep_statuses=keep, drop_statuses=drop)


DAILY_TOP_FIVE_FOUND_SQL = f"""
    WITH {sql.PARSED_LINES}, found AS (SELECT * FROM entries WHERE status_code <> 404)
    {sql.paired_report_sql('found', 5)}"""


def publish_report_parquet(
    spark: SparkSession, data_dir: str, *, n: int = 5, folder: str | None = None
) -> DataFrame:
    """Write the top-N report as Parquet partitioned by day and read it back."""
    return _publish(spark, data_dir, folder, n, "parquet")


def publish_report_csv(
    spark: SparkSession, data_dir: str, *, n: int = 10, folder: str | None = None
) -> DataFrame:
    """Export the top-N report as sorted CSV and read it back."""
    return _publish(spark, data_dir, folder, n, "csv")


DAILY_TOP_TEN_SQL = f"WITH {sql.PARSED_LINES} {sql.paired_report_sql('entries', 10)}"


def rank_urls_by_day(
    spark: SparkSession, data_dir: str, *, column: str = "url"
) -> DataFrame:
    """Return the full daily URL ranking from stored entries."""
    return rank_within(read_stored_entries(spark, data_dir), column)


URL_RANKING_SQL = sql.daily_ranking_sql("log_entries", "url")


def rank_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full daily visitor ranking from raw lines."""
    return rank_within(parse_entries(read_raw_lines(spark, data_dir)), "visitor")


VISITOR_RANKING_SQL = (
    f"WITH {sql.PARSED_LINES} {sql.daily_ranking_sql('entries', 'visitor')}"
)


def top_url_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested URL per day, including ties, sorted by day."""
    return (
        top_n_within(read_stored_entries(spark, data_dir), "url", 1)
        .drop("daily_rank")
        .orderBy("day", "url")
    )


TOP_URL_SQL = f"SELECT day, url, count FROM ({URL_RANKING_SQL}) WHERE daily_rank = 1"


def pair_daily_rankings(
    spark: SparkSession, data_dir: str, *, columns: tuple[str, str] = ("url", "visitor")
) -> DataFrame:
    """Join the full URL and visitor rankings on day and rank."""
    return report.paired_rankings(read_stored_entries(spark, data_dir), columns)


PAIRED_RANKINGS_SQL = sql.paired_report_sql("log_entries", None)


def align_daily_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the full daily rankings without fan-out on ties, so each URL and visitor appears once per day."""
    entries = read_stored_entries(spark, data_dir)
    return align_by_rank(
        rank_within(entries, "url"), rank_within(entries, "visitor"), "url", "visitor"
    )


ALIGNED_RANKINGS_SQL = f"""
    SELECT day, daily_rank, tie_place, url, l.count AS url_count, visitor, r.count AS visitor_count
    FROM (SELECT *, row_number() OVER (PARTITION BY day, daily_rank ORDER BY url NULLS FIRST) AS tie_place
          FROM ({URL_RANKING_SQL})) l
    FULL JOIN (SELECT *, row_number() OVER (PARTITION BY day, daily_rank ORDER BY visitor NULLS FIRST) AS tie_place
               FROM ({sql.daily_ranking_sql('log_entries', 'visitor')})) r USING (day, daily_rank, tie_place)"""


def top_lists_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every top-N list configured in ``report_settings`` and print any invalid configs."""
    report_configs = read_table(spark, data_dir, "report_settings")
    print_notice(
        "Orders with an unusable column", top_lists.find_invalid_orders(report_configs)
    )
    return top_lists.build_top_lists(
        read_stored_entries(spark, data_dir), report_configs
    )


ORDERED_TOP_LISTS_SQL = """
    SELECT report_id, day, item, count(*) AS count,
           rank() OVER (PARTITION BY report_id, day ORDER BY count(*) DESC)::int AS daily_rank
    FROM (SELECT day, status_code,
                 unnest(['url', 'visitor', 'request', 'status_code', 'auth_user', 'client_identity']) AS ranked_column,
                 unnest([url, visitor, request, status_code::varchar, auth_user, client_identity]) AS item
          FROM log_entries)
    JOIN report_settings USING (ranked_column)
    WHERE (coalesce(list_count(keep_statuses), 0) = 0 OR list_contains(keep_statuses, status_code))
      AND NOT coalesce(list_contains(drop_statuses, status_code), false)
    GROUP BY report_id, top_n, day, item
    QUALIFY daily_rank <= coalesce(top_n, 10)"""


def top_report_on_events(
    spark: SparkSession, data_dir: str, *, n: int = 5
) -> DataFrame:
    """Build the daily top-N report of event types and users from a generic events table."""
    events = read_table(spark, data_dir, "events").withColumn("day", day_key(col("ts")))
    return report.top_report(events, n, ("event_type", "user_id"))


EVENT_TOP_FIVE_SQL = f"""
    WITH dated AS (SELECT *, strftime(ts, '%Y%m%d') AS day FROM events)
    {sql.paired_report_sql('dated', 5, 'event_type', 'user_id')}"""


def _publish(
    spark: SparkSession, data_dir: str, folder: str | None, n: int, file_format: str
) -> DataFrame:
    folder = folder or new_folder(spark, "report")
    report_df, rejects = build_report_and_rejects(
        read_raw_lines(spark, data_dir).select("line_id", "value"), n
    )
    record_rejects(rejects, f"{folder}/rejects", replace=True)
    write_report(report_df, f"{folder}/report", file_format)
    return read_report(spark, f"{folder}/report", report_df.schema, file_format)
