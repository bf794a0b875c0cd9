"""DuckDB reference SQL for the published reports and their data quality checks."""

from copydesk.queries.scoring_sql import IN_RANGE, steps

DASHBOARDS_FROM_CLAUSE = "FROM rates NATURAL JOIN summary"
JANUARY = ("month", "2025-01-01", "2025-01-31")

BACKFILL_REPORT_SQL = f"{steps('week')} {DASHBOARDS_FROM_CLAUSE}"
MONTHLY_REPORT_SQL = f"{steps(*JANUARY)} {DASHBOARDS_FROM_CLAUSE}"
WEEKLY_REPORT_SQL = (
    f"{steps('week', '2024-12-30', '2025-01-05')} {DASHBOARDS_FROM_CLAUSE}"
)
CRITERIA_RATES_SQL = f"{steps()} FROM rates"
SCORE_SUMMARY_SQL = f"{steps()} FROM summary"

_WORKING_TABLE_STATS_SQL = """
SELECT 'category_detected' AS stem, count(*) AS row_count, count(DISTINCT id) AS n_articles, NULL::DATE AS first_day,
    NULL::DATE AS last_day FROM categories
UNION ALL SELECT 'duplicate_groups', count(*), NULL, min(day_date), max(day_date) FROM duplicates
UNION ALL SELECT 'last_visible_day', {0} FROM last_days
UNION ALL SELECT 'last_status_asof', {0} FROM statuses
UNION ALL SELECT 'article_snapshot', {0} FROM snapshots
UNION ALL SELECT 'article_criteria', {0} FROM criteria
UNION ALL SELECT 'article_scores', count(*), count(DISTINCT article_id), NULL, NULL FROM scores
""".format(
    "count(*), count(DISTINCT article_id), min(last_visible_day_in_period), max(last_visible_day_in_period)"
)

NAMED_WORKING_TABLES_SQL = f"""
SELECT run_no, stem || '_monthly' AS table_name, * EXCLUDE (run_no, stem) FROM (
    SELECT 1 AS run_no, * FROM ({steps("month", "2024-12-01", "2024-12-31")} {_WORKING_TABLE_STATS_SQL})
    UNION ALL SELECT 2, * FROM ({steps(*JANUARY)} {_WORKING_TABLE_STATS_SQL})
)
"""

DAILY_COMPLETENESS_SQL = f"""{steps("day")}
SELECT period_start_day AS day_date, * EXCLUDE (period_id, period_start_day, period_end_day) {DASHBOARDS_FROM_CLAUSE}
"""

ROW_COUNT_GATE_SQL = f"""{steps()},
counts(table_name, row_count) AS (
    SELECT 'category_detected', count(*) FROM categories
    UNION ALL SELECT 'duplicate_groups', count(*) FROM duplicates
    UNION ALL SELECT 'article_criteria', count(*) FROM criteria
)
SELECT table_name, min_rows::BIGINT AS min_rows, row_count, row_count >= min_rows AS passed
FROM counts, (VALUES (100000), (1000)) minimums(min_rows)
"""

SOURCE_READINESS_SQL = f"""
SELECT day_date, count(loaded_at) AS row_count, row_count > 0 AS is_loaded
FROM (SELECT day_desc AS day_date FROM dim_day) LEFT JOIN article_visibility USING (day_date)
WHERE {IN_RANGE} GROUP BY day_date
"""
