"""DuckDB reference SQL for the expected store contents after each rerun scenario."""

from copydesk.queries.reports_sql import DASHBOARDS_FROM_CLAUSE, JANUARY
from copydesk.queries.scoring_sql import repeat_sql, steps


def _build_run_sql(run_day: str, grain: str, start: str, end: str) -> str:
    audit_ts = f"TIMESTAMP '{run_day} 12:00:00'"
    with_clause = steps(grain, start, end, loaded=f"loaded_at <= {audit_ts}")
    return f"({with_clause} SELECT {audit_ts} AS etl_computed_at_datetime, * {DASHBOARDS_FROM_CLAUSE})"


_IS_LATEST = "rank() OVER (PARTITION BY period_id, inv_category ORDER BY etl_computed_at_datetime DESC) = 1"

LATE_DATA_RERUN_SQL = f"""
SELECT *, {_IS_LATEST} AS is_latest FROM ({_build_run_sql("2025-02-01", *JANUARY)} UNION ALL {_build_run_sql("2025-04-01", *JANUARY)})
"""

RESTATED_FIGURES_SQL = f"""
WITH figures AS (
    FROM (SELECT * REPLACE (nr_articles_total::DOUBLE AS nr_articles_total) FROM ({LATE_DATA_RERUN_SQL}))
    UNPIVOT (amount FOR figure IN (nr_articles_total, {repeat_sql("perc_{0}")}, mean_score, median_score))
)
SELECT inv_category, period_id, later.etl_computed_at_datetime, figure, later.amount AS new_value,
    earlier.amount AS old_value
FROM (FROM figures WHERE etl_computed_at_datetime > '2025-03-01') later
LEFT JOIN (FROM figures WHERE etl_computed_at_datetime < '2025-03-01') earlier USING (inv_category, period_id, figure)
WHERE new_value IS DISTINCT FROM old_value AND EXISTS (FROM figures WHERE etl_computed_at_datetime < '2025-03-01')
"""

_OVERLAPPING_RUNS_CTE = f"""histories AS (
    {_build_run_sql("2025-01-06", "week", "2024-11-01", "2025-01-05")}
    UNION ALL {_build_run_sql("2025-03-03", "week", "2025-01-20", "2025-02-28")}
    UNION ALL {_build_run_sql("2025-02-03", "week", "2024-12-23", "2025-02-02")}
)"""

LATEST_DASHBOARDS_SQL = f"""
WITH {_OVERLAPPING_RUNS_CTE}
SELECT * EXCLUDE etl_computed_at_datetime, (row_number() OVER (ORDER BY -period_id, inv_category))::INT AS row_position
FROM (FROM histories QUALIFY {_IS_LATEST})
"""

WITHDRAW_PUBLISHED_RUN_SQL = f"""
WITH {_OVERLAPPING_RUNS_CTE},
marked AS (SELECT *, etl_computed_at_datetime = '2025-02-03 12:00:00' AS is_withdrawn FROM histories),
earlier AS (
    SELECT inv_category, period_id, is_withdrawn, 2 * count(*) OVER (PARTITION BY period_id, inv_category) AS n_rows
    FROM marked QUALIFY {_IS_LATEST}
),
later AS (
    SELECT *, 2 * count(*) OVER (PARTITION BY period_id, inv_category) AS n_rows
    FROM marked WHERE NOT is_withdrawn QUALIFY {_IS_LATEST}
)
SELECT inv_category, period_id,
    CASE WHEN later.n_rows ISNULL THEN 'removed' WHEN earlier.is_withdrawn THEN 'reverted' ELSE 'kept' END AS outcome,
    etl_computed_at_datetime, nr_articles_total, mean_score, median_score, earlier.n_rows AS copied_rows,
    coalesce(later.n_rows, 0) AS history_rows
FROM earlier LEFT JOIN later USING (inv_category, period_id)
"""

RESUME_STOPPED_BACKFILL_SQL = f"""{steps()}
SELECT *, 1::BIGINT AS rate_history_rows, 1::BIGINT AS score_history_rows {DASHBOARDS_FROM_CLAUSE}
"""

GATE_HOLDS_PUBLISH_SQL = f"""{steps(*JANUARY)},
sizes AS (SELECT (SELECT count(*) FROM criteria) AS row_count, (SELECT count(*) FROM rates) AS report_rows)
SELECT attempt, row_count, row_count + shortfall AS min_rows, shortfall = 0 AS passed,
    if(passed, report_rows, 0) AS rate_history_rows, if(passed, report_rows, 0) AS score_history_rows,
    if(passed, 2 * report_rows, 0) AS dashboard_rows
FROM sizes, (VALUES (1, 1), (2, 0)) attempts(attempt, shortfall)
"""

HISTORY_SAFETY_COPY_SQL = f"""{steps()}
SELECT 'history' AS table_name, * FROM summary UNION ALL SELECT 'copy', * FROM summary WHERE period_id <= 202412
"""
