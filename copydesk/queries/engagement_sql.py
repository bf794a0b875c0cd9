"""DuckDB SQL for the engagement queries that do not require a fitted model."""

from copydesk.queries.scoring_sql import (
    FAILED_CRITERIA_EXPR,
    SCORE_EXPR,
    repeat_sql,
    steps,
)

_FEATURES_CTE = f"""{steps()},
responses AS (
    SELECT article_id, month_id AS period_id, count(DISTINCT day_date) AS n_days,
        {repeat_sql("sum(n_{0})::BIGINT AS n_{0}", ["views", "clicks", "shares"])}
    FROM (SELECT DISTINCT * FROM article_engagement) JOIN dim_day ON day_desc = day_date
    WHERE n_views >= 0 AND n_clicks >= 0 AND n_shares >= 0 GROUP BY ALL
),
judged AS (
    SELECT article_id, period_id, max(if(is_premium = 1, 1, 0)) AS is_paid, {repeat_sql("max({0}) AS {0}")}
    FROM criteria GROUP BY ALL
),
features AS (
    SELECT *, {repeat_sql("ln(1 + n_{0} / n_days) AS log_{0}", ["views", "clicks", "shares"])}
    FROM judged JOIN responses USING (article_id, period_id)
)"""

ENGAGEMENT_FEATURES_SQL = f"{_FEATURES_CTE} FROM features"

ENGAGEMENT_BY_SCORE_SQL = f"""{_FEATURES_CTE}
SELECT is_paid, {SCORE_EXPR} AS score, count(*) AS n_rows, sum(n_views) / sum(n_days) AS views_per_day,
    median(n_views / n_days) AS median_views_per_day, sum(n_clicks) / nullif(sum(n_views), 0) AS click_rate,
    sum(n_shares) / nullif(sum(n_views), 0) AS share_rate
FROM features GROUP BY ALL
"""

VIEW_WEIGHTED_RATES_SQL = f"""{_FEATURES_CTE}
SELECT period_id, criterion, count(*) AS n_articles, count(*) FILTER (is_met = 1) / count(*) AS article_rate,
    sum(if(is_met = 1, n_views, 0)) / nullif(sum(n_views), 0) AS view_weighted_rate
FROM features UNPIVOT (is_met FOR criterion IN ({repeat_sql("{0}")})) GROUP BY ALL
"""

PAID_FIX_LIST_SQL = f"""{_FEATURES_CTE}
SELECT period_id, (rank() OVER (PARTITION BY period_id ORDER BY n_views DESC, article_id))::INT AS list_position,
    article_id, n_views, {SCORE_EXPR} AS score, {FAILED_CRITERIA_EXPR} AS failed_criteria
FROM features WHERE is_paid = 1 AND failed_criteria <> '' QUALIFY list_position <= 100
"""

REPAIR_EFFECTS_SQL = f"""{_FEATURES_CTE},
months AS (
    SELECT *, period_id // 100 * 12 + period_id % 100 AS month_no
    FROM features UNPIVOT (is_met FOR criterion IN ({repeat_sql("{0}")}))
)
SELECT criterion, count(*) FILTER (b.is_met = 1) AS n_repaired, count(*) FILTER (b.is_met = 0) AS n_unrepaired,
    avg(b.log_views - a.log_views) FILTER (b.is_met = 1) AS change_if_repaired,
    avg(b.log_views - a.log_views) FILTER (b.is_met = 0) AS change_otherwise,
    change_if_repaired - change_otherwise AS effect_on_log_views
FROM months a JOIN months b USING (article_id, criterion)
WHERE b.month_no = a.month_no + 1 AND a.is_met = 0 GROUP BY criterion
"""

CRITERIA_CORRELATIONS_SQL = f"""{_FEATURES_CTE},
cells AS (
    FROM (SELECT article_id, period_id, log_views, {repeat_sql("{0}::DOUBLE AS {0}")} FROM features)
    UNPIVOT (cell FOR name IN (log_views, {repeat_sql("{0}")}))
)
SELECT a.name AS variable_a, b.name AS variable_b, count(*) AS n_rows,
    if(min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell), round(corr(a.cell, b.cell), 6), NULL) AS correlation
FROM cells a JOIN cells b USING (article_id, period_id) WHERE a.name < b.name GROUP BY ALL
"""
