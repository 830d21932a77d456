"""Every job with an exact answer, compared with its reference SQL on two samples.

``sf0.001`` is the smallest scale; ``odd`` carries NULLs, repeated rows and
repeated keys in every table.
"""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from slatework.plans import jobs, jobs_sql, reports, reports_sql
from slatework.streaming import feed, feed_sql

READ_ONLY = [
    ("implied_probability", reports.implied_probability, reports_sql.IMPLIED_PROBABILITY_PER_QUOTE),
    ("odds_round_trip", reports.odds_round_trip, reports_sql.PRICE_ROUND_TRIP),
    ("probability_clamp", reports.probability_clamp, reports_sql.CLAMPED_PROBABILITY),
    ("fair_price", reports.fair_price, reports_sql.FAIR_PRICE_COMPAT),
    ("fair_price_standard", reports.fair_price_standard, reports_sql.FAIR_PRICE_STANDARD),
    ("expected_value", reports.expected_value, reports_sql.EXPECTED_VALUE_FIXED_PAYOFF),
    ("kelly_fraction", reports.kelly_fraction, reports_sql.KELLY_FIXED_PAYOFF),
    ("grade_picks", reports.grade_picks, reports_sql.REGRADED_PICKS),
    ("quotes_latest", reports.quotes_latest, reports_sql.LATEST_QUOTE_PER_KEY),
    ("best_price_board", reports.best_price_board, reports_sql.BEST_PRICE_PER_MARKET),
    ("line_movement", reports.line_movement, reports_sql.LINE_MOVEMENT_PER_BOOK),
    ("late_quote_report", reports.late_quote_report, reports_sql.LATE_QUOTES_PER_BOOK),
    ("quote_redeliveries", reports.quote_redeliveries, reports_sql.REDELIVERED_QUOTES),
    ("quote_schedule_orphans", reports.quote_schedule_orphans, reports_sql.QUOTED_GAMES_NOT_SCHEDULED),
    ("quotes_after_kickoff", reports.quotes_after_kickoff, reports_sql.QUOTES_AT_OR_AFTER_KICKOFF),
    ("quotes_validate", reports.quotes_validate, reports_sql.QUOTE_VIOLATIONS),
    ("price_board", reports.price_board, reports_sql.PRICE_BOARD_STANDARD),
    ("price_board_compat", reports.price_board_compat, reports_sql.PRICE_BOARD_COMPAT),
    ("board_grade_summary", reports.board_grade_summary, reports_sql.BOARD_ROWS_PER_BOOK_AND_GRADE),
    ("schedule_project", reports.schedule_project, reports_sql.SCHEDULE_GAME_COLUMNS),
    ("slate_filter", reports.slate_filter, reports_sql.SCHEDULE_ROWS_OF_REQUESTED_SLATES),
    ("schedule_fallback", reports.schedule_fallback, reports_sql.SLATE_GAMES_OR_DEMO),
    ("schedule_duplicates", reports.schedule_duplicates, reports_sql.REPEATED_GAME_IDS),
    ("games_validate", reports.games_validate, reports_sql.GAME_VIOLATIONS),
    ("slate_coverage", reports.slate_coverage, reports_sql.SLATE_COVERAGE_COUNTS),
    ("baseline_predict", reports.baseline_predict_job, reports_sql.BASELINE_PICKS),
    ("run_stamp", reports.run_stamp, reports_sql.STAMPED_SCHEDULE_ROWS),
    ("picks_project", reports.picks_project, reports_sql.PICKS_IN_TABLE_ORDER),
    ("picks_validate", reports.picks_validate, reports_sql.PICK_VIOLATIONS),
    ("pick_math_audit", reports.pick_math_audit, reports_sql.PICKS_WITH_INCONSISTENT_MATH),
    ("duplicate_picks", reports.duplicate_picks, reports_sql.REPEATED_PICKS),
    ("run_summary", reports.run_summary, reports_sql.PICKS_PER_RUN),
    ("orphan_picks", reports.orphan_picks, reports_sql.PICKS_WITHOUT_MANIFEST),
    ("latest_run_picks", reports.latest_run_picks, reports_sql.PICKS_OF_LATEST_RUN_PER_SLATE),
    ("manifests_conform", reports.manifests_conform, reports_sql.MANIFESTS_WITH_DEFAULTS),
    ("manifest_settings_parse", reports.manifest_settings_parse, reports_sql.MANIFEST_SETTINGS_FIELDS),
    ("pick_closing_line_value", reports.pick_closing_line_value, reports_sql.PICKS_AGAINST_CLOSING_QUOTE),
]

WRITING = [
    ("preslate", jobs.preslate, jobs_sql.PICKS_OF_SAMPLE_RUN),
    ("picks_append", jobs.picks_append, jobs_sql.ALL_PICK_LOG_ROWS),
    ("picks_export_csv", jobs.picks_export_csv, jobs_sql.EXPORTED_PICK_ROWS),
    ("picks_gate", jobs.picks_gate, jobs_sql.REFUSED_PICKS),
    ("runs_upsert", jobs.runs_upsert, jobs_sql.RUNS_FROM_LAST_MANIFEST_WRITE),
    ("quotes_ingest", jobs.quotes_ingest, jobs_sql.LANDED_QUOTES),
    ("quotes_history_latest", jobs.quotes_history_latest, jobs_sql.LATEST_LANDED_QUOTE_PER_KEY),
    ("quotes_latest_stream", feed.quotes_latest_stream, feed_sql.LATEST_QUOTE_PER_KEY_STREAMED),
    ("price_board_stream", feed.price_board_stream, feed_sql.PRICE_BOARD_STREAMED),
    ("quotes_hourly_counts_stream", feed.quotes_hourly_counts_stream, feed_sql.DISTINCT_QUOTES_PER_BOOK_AND_HOUR),
]

SAMPLES = ["sf0.001", "odd"]


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name,job,sql", READ_ONLY, ids=[c[0] for c in READ_ONLY])
def test_read_only_job_matches_sql(spark, tables_root, sample, name, job, sql):
    tables = f"{tables_root}/{sample}"
    assert_matches_sql(job(spark, tables), sql, tables, name)


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name,job,sql", WRITING, ids=[c[0] for c in WRITING])
def test_writing_job_matches_sql(spark, tables_root, tmp_path, sample, name, job, sql):
    tables = f"{tables_root}/{sample}"
    assert_matches_sql(job(spark, tables, str(tmp_path / "store")), sql, tables, name)
