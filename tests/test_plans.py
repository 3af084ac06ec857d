"""Test the built-in jobs against their reference SQL."""

from pathlib import Path

import pytest
from pyspark.sql.functions import btrim, lit, lower

from hitboard import tuning
from hitboard.functions.hosts import extract_network
from hitboard.plans import (
    audience,
    breakdowns,
    health,
    ingest,
    reports,
    site,
    streams,
    trends,
    visits,
)
from hitboard.plans.catalog import (
    MODULES,
    discover_plans,
    get_plan_parameters,
    get_plan_summary,
)
from hitboard.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan

SQL_BY_QUERY = {
    reports.daily_top_report: reports.DAILY_TOP_FIVE_SQL,
    reports.daily_top_report_sql: reports.ENTRY_TOP_TEN_SQL,
    reports.daily_top_report_status_filter: reports.DAILY_TOP_FIVE_FOUND_SQL,
    reports.publish_report_parquet: reports.DAILY_TOP_FIVE_SQL,
    reports.publish_report_csv: reports.DAILY_TOP_TEN_SQL,
    reports.rank_urls_by_day: reports.URL_RANKING_SQL,
    reports.rank_visitors_by_day: reports.VISITOR_RANKING_SQL,
    reports.top_url_per_day: reports.TOP_URL_SQL,
    reports.pair_daily_rankings: reports.PAIRED_RANKINGS_SQL,
    reports.align_daily_rankings: reports.ALIGNED_RANKINGS_SQL,
    reports.top_lists_from_settings: reports.ORDERED_TOP_LISTS_SQL,
    reports.top_report_on_events: reports.EVENT_TOP_FIVE_SQL,
    ingest.parse_log_entries: ingest.PARSED_ENTRIES_SQL,
    ingest.rejected_lines: ingest.REJECTED_LINES_SQL,
    ingest.land_entries_by_day: ingest.LINE_ACCOUNT_SQL,
    ingest.merge_daily_counts: ingest.MERGED_COUNTS_SQL,
    ingest.refresh_late_report_days: ingest.REFRESHED_REPORT_SQL,
    ingest.audit_and_publish_entries: ingest.AUDIT_ACCOUNT_SQL,
    ingest.erase_listed_visitors: ingest.ERASURE_ACCOUNT_SQL,
    streams.stream_daily_top_report: reports.DAILY_TOP_FIVE_SQL,
    streams.stream_counts_without_resends: streams.COUNTS_WITHOUT_RESENDS_SQL,
    streams.stream_day_close: streams.CLOSED_DAYS_SQL,
    streams.stream_sliding_error_rates: streams.SLIDING_ERROR_RATES_SQL,
    streams.stream_visitor_sessions: streams.SESSION_SPANS_SQL,
    streams.stream_visitor_totals: streams.VISITOR_TOTALS_SQL,
    trends.top_urls_by_period: trends.TOP_URLS_BY_PERIOD_SQL,
    trends.rolling_week_top_urls: trends.ROLLING_WEEK_TOP_URLS_SQL,
    trends.daily_rank_changes: trends.RANK_CHANGES_SQL,
    trends.top_visitor_streaks: trends.VISITOR_STREAKS_SQL,
    trends.trending_urls: trends.TRENDING_URLS_SQL,
    breakdowns.top_visitors_by_bytes: breakdowns.TOP_VISITORS_BY_BYTES_SQL,
    breakdowns.top_urls_by_unique_visitors: breakdowns.TOP_URLS_BY_AUDIENCE_SQL,
    breakdowns.top_visitors_of_top_urls: breakdowns.VISITORS_OF_TOP_URLS_SQL,
    breakdowns.traffic_concentration: breakdowns.CONCENTRATION_SQL,
    breakdowns.top_urls_by_utc_day: breakdowns.TOP_URLS_BY_UTC_DAY_SQL,
    breakdowns.top_urls_by_server: breakdowns.TOP_URLS_BY_SERVER_SQL,
    health.daily_traffic_summary: health.TRAFFIC_SUMMARY_SQL,
    health.line_quality_by_server: health.LINE_QUALITY_SQL,
    health.not_found_spikes: health.NOT_FOUND_SPIKES_SQL,
    health.server_error_incidents: health.ERROR_INCIDENTS_SQL,
    health.logging_gaps: health.LOGGING_GAPS_SQL,
    health.feed_gaps_by_server: health.FEED_GAPS_SQL,
    health.arrival_delays_by_server: health.ARRIVAL_DELAYS_SQL,
    site.top_paths_normalized: site.TOP_PATHS_SQL,
    site.directory_rollup: site.DIRECTORY_ROLLUP_SQL,
    site.rank_sections_by_day: site.SECTION_RANKING_SQL,
    site.unrequested_pages: site.UNREQUESTED_PAGES_SQL,
    site.rank_urls_after_redirects: site.RANKING_AFTER_REDIRECTS_SQL,
    site.broken_link_sources: site.BROKEN_LINKS_SQL,
    audience.top_referrers_per_day: audience.TOP_REFERRERS_SQL,
    audience.download_attribution: audience.CREDITED_DOWNLOADS_SQL,
    audience.top_user_agents: audience.TOP_AGENTS_SQL,
    audience.top_visitor_domains: audience.TOP_DOMAINS_SQL,
    audience.top_networks_per_day: audience.TOP_NETWORKS_SQL,
    audience.new_and_returning_visitors: audience.NEW_AND_RETURNING_SQL,
    audience.weekly_visitor_retention: audience.WEEKLY_RETENTION_SQL,
    audience.visitor_identity_groups: audience.IDENTITY_GROUPS_SQL,
    audience.export_masked_entries: audience.MASKED_ENTRIES_SQL,
    visits.visitor_sessions: visits.SESSIONS_SQL,
    visits.landing_and_exit_pages: visits.LANDINGS_AND_EXITS_SQL,
    visits.peak_concurrent_visits: visits.PEAK_CONCURRENCY_SQL,
    visits.visit_funnel: visits.FUNNEL_SQL,
    visits.visitor_request_bursts: visits.REQUEST_BURSTS_SQL,
    visits.top_page_transitions: visits.TOP_TRANSITIONS_SQL,
    visits.co_visited_pages: visits.CO_VISITED_PAGES_SQL,
}


@pytest.mark.parametrize("plan", SQL_BY_QUERY, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql_and_is_idempotent(spark, tables, tmp_path, plan):
    storage_kwargs = (
        {"folder": f"{tmp_path}/stored"}
        if "folder" in get_plan_parameters(plan)
        else {}
    )

    for _ in range(2 if storage_kwargs else 1):
        assert_matches_sql(
            plan(spark, tables, **storage_kwargs), tables, SQL_BY_QUERY[plan]
        )


@pytest.mark.parametrize("name", discover_plans())
def test_plan_runs_on_empty_tables(spark, empty_tables, name):
    fixed_row_counts = {"hourly_traffic_forecast": 7 * 24, "unattended_report_runs": 3}

    assert len(
        discover_plans()[name](spark, empty_tables).collect()
    ) == fixed_row_counts.get(name, 0)


def test_every_sql_statement_is_covered():
    statements = {
        value
        for module in MODULES
        for name, value in vars(module).items()
        if name.endswith("_SQL")
    }

    assert statements == set(SQL_BY_QUERY.values())


def test_readme_lists_every_job_with_its_summary():
    readme = (Path(__file__).parent.parent / "README.md").read_text()

    assert [
        name
        for name, plan in discover_plans().items()
        if f"`{name}`: {get_plan_summary(plan)}" not in readme
    ] == []


def test_top_list_settings_with_invalid_columns_are_reported(spark, odd_tables, capsys):
    reports.top_lists_from_settings(spark, odd_tables)

    error_table = capsys.readouterr().err.partition(
        "Orders with an unusable column:\n"
    )[2]
    assert sorted(row.split("\t")[0] for row in error_table.splitlines()[1:]) == [
        "11",
        "12",
    ]


def test_registered_view_is_complete_and_pushes_down_rank_filter(
    spark, small_tables, set_limit
):
    set_limit(tuning.STRIPE_ROWS, 100)
    reports.daily_top_report_sql(spark, small_tables, view="rankings", n=1)

    top_20_df = spark.sql("SELECT * FROM rankings WHERE daily_rank <= 20")

    assert top_20_df.filter("daily_rank > 1").count() > 0
    assert_rows_equal(
        top_20_df,
        reports.pair_daily_rankings(spark, small_tables)
        .filter("daily_rank <= 20")
        .collect(),
    )
    filters = [
        node
        for node in get_physical_plan(top_20_df).splitlines()
        if " Filter " in node and "_is_left" in node
    ]
    assert filters and all("<= 20" in node for node in filters)


def test_republishing_does_not_duplicate_rejects_and_warns_each_run(
    spark, odd_tables, tmp_path, caplog
):
    rejected_count = ingest.rejected_lines(spark, odd_tables).count()

    for _ in range(2):
        reports.publish_report_parquet(spark, odd_tables, folder=str(tmp_path))

    assert (
        sum(row.copies for row in spark.read.parquet(f"{tmp_path}/rejects").collect())
        == rejected_count
    )
    warnings = [
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    ]
    assert [
        f"{rejected_count} rejected lines in {tmp_path}/rejects" in message
        for message in warnings
    ] == [True, True]


def test_network_masking_never_exposes_visitor(spark, large_tables):
    entries_df = read_table(spark, large_tables, "log_entries")

    assert entries_df.filter(
        extract_network(entries_df.visitor) == btrim(lower("visitor"), lit("."))
    ).isEmpty()
