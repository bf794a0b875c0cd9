"""DuckDB SQL for the breakdown and trend queries."""

from copydesk.queries.scoring_sql import (
    FAILED_CRITERIA_EXPR,
    SCORE_EXPR,
    repeat_sql,
    steps,
)

_LONG_CRITERIA_CTE = f"long_criteria AS (FROM criteria UNPIVOT (is_met FOR criterion IN ({repeat_sql('{0}')})))"
_ADJACENT_PERIODS_CTE = """neighbours AS (
    SELECT later.period_id, max(earlier.period_id) AS earlier_id
    FROM (SELECT DISTINCT period_id FROM criteria) later
    JOIN (SELECT DISTINCT period_id FROM criteria) earlier ON earlier.period_id < later.period_id GROUP BY ALL
)"""

RATES_BY_SOURCE_SQL = f"""{steps()}
SELECT period_id, inv_category, coalesce(article_source, 'other') AS source_label, count(*) AS nr_articles_total,
    {repeat_sql("avg({0}) AS perc_{0}")}, count(*) / max(segment_rows) AS source_share
FROM segment_criteria NATURAL JOIN (SELECT period_id, inv_category, nr_articles_total AS segment_rows FROM rates)
GROUP BY ALL
"""

SCORE_DISTRIBUTION_SQL = f"""{steps()}
SELECT period_id, inv_category, level::INT AS score, count(*) FILTER (article_completeness_score = level) AS n_rows,
    avg((article_completeness_score = level)::INT) AS share,
    avg((article_completeness_score >= level)::INT) AS share_at_least
FROM segment_scores, range(9) levels(level) GROUP BY ALL
"""

FAILURE_PATTERNS_SQL = f"""{steps()},
patterns AS (
    SELECT period_id, {FAILED_CRITERIA_EXPR} AS failed_criteria, 8 - {SCORE_EXPR} AS n_failed, count(*) AS n_rows
    FROM criteria GROUP BY ALL
)
SELECT *, n_rows / (SELECT count(*) FROM criteria c WHERE c.period_id = p.period_id) AS share,
    (SELECT 1 + count(*) FROM patterns o WHERE o.period_id = p.period_id AND o.n_rows > p.n_rows)::INT AS pattern_rank
FROM patterns p
"""

FIX_ORDER_PLAN_SQL = f"""{steps()},
failures AS (
    SELECT period_id, regexp_extract_all({FAILED_CRITERIA_EXPR}, '[^,]+') AS failed, count(*) AS n FROM criteria GROUP BY ALL
),
repairs(period_id, repaired, n_gained, n_complete) AS (
    SELECT period_id, []::VARCHAR[], 0::BIGINT, sum(if(len(failed) = 0, n, 0))::BIGINT FROM failures GROUP BY period_id
    UNION ALL
    SELECT period_id, list_append(repaired, name), total - n_complete, total
    FROM (
        SELECT period_id, repaired, n_complete, name,
            sum(if(list_has_all(list_append(repaired, name), failed), n, 0))::BIGINT AS total
        FROM repairs JOIN failures USING (period_id), unnest([{repeat_sql("'{0}'")}]) candidates(name)
        WHERE NOT list_contains(repaired, name) GROUP BY ALL
    ) QUALIFY row_number() OVER (PARTITION BY period_id ORDER BY total DESC, name) = 1
)
SELECT period_id, len(repaired)::INT AS step_no, repaired[-1] AS criterion, n_gained, n_complete
FROM repairs WHERE len(repaired) > 0
"""

AUTHOR_SCORECARD_SQL = f"""{steps()}, {_LONG_CRITERIA_CTE},
cards AS (
    SELECT period_id, author_id, count(DISTINCT article_id) AS n_articles, count(*) AS n_rows,
        sum({SCORE_EXPR}) / (8 * count(*)) AS mean_score
    FROM criteria WHERE author_id NOTNULL GROUP BY ALL
),
failures AS (SELECT period_id, author_id, criterion, count(*) AS n FROM long_criteria WHERE is_met = 0 GROUP BY ALL),
weakest AS (
    SELECT period_id, author_id, first(criterion ORDER BY n DESC, criterion) AS weakest_criterion
    FROM failures GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY period_id ORDER BY mean_score DESC) AS author_rank
FROM cards LEFT JOIN weakest USING (period_id, author_id)
"""

THRESHOLD_SENSITIVITY_SQL = f"""{steps()},
rules(measure, min_length, max_length) AS (
    SELECT 'title', 1, unnest([80, 100, 119, 120, 140])
    UNION ALL SELECT 'content', * FROM unnest([1000, 2000, 3000, 3001]) lows, unnest([14999, 15000, 20000]) highs
)
SELECT period_id, measure, min_length, max_length, count(DISTINCT article_id) AS n_articles,
    count(DISTINCT article_id)
        FILTER (if(measure = 'title', title_length, text_length) BETWEEN min_length AND max_length) AS n_passing,
    n_passing / n_articles AS pass_rate
FROM statuses JOIN edits ON id = article_id AND updated_at = date_last_article_status, rules GROUP BY 1, 2, 3, 4
"""

WEEKLY_RATE_TREND_SQL = f"""{steps("week")},
series AS (FROM rates UNPIVOT (rate FOR criterion IN ({repeat_sql("perc_{0} AS {0}")})))
SELECT inv_category, period_id, criterion, rate, last(rate) OVER earlier AS previous_rate,
    if(count(*) OVER earlier = 3, median(rate) OVER earlier, NULL) AS baseline_rate,
    coalesce(round(abs(rate - baseline_rate), 9) > 0.1, false) AS is_alert
FROM series WINDOW earlier AS (
    PARTITION BY inv_category, criterion ORDER BY period_start_day ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
)
"""

RATE_CHANGE_BREAKDOWN_SQL = f"""{steps("week")}, {_LONG_CRITERIA_CTE}, {_ADJACENT_PERIODS_CTE},
moves AS (
    SELECT n.period_id, criterion, article_id, max(is_met) FILTER (c.period_id = earlier_id) AS was,
        max(is_met) FILTER (c.period_id = n.period_id) AS became
    FROM neighbours n JOIN long_criteria c ON c.period_id IN (n.period_id, earlier_id) GROUP BY ALL
)
SELECT period_id, criterion, count(*) FILTER (was = 1) AS passed_before,
    count(*) FILTER (was ISNULL AND became = 1) AS n_entered, count(*) FILTER (was = 1 AND became ISNULL) AS n_left,
    count(*) FILTER (was = 0 AND became = 1) AS n_fixed, count(*) FILTER (was = 1 AND became = 0) AS n_broken,
    count(*) FILTER (became = 1) AS passed_now
FROM moves GROUP BY ALL
"""

SCORE_TRANSITIONS_SQL = f"""{steps()}, {_ADJACENT_PERIODS_CTE},
moves AS (
    SELECT n.period_id, article_id, max(article_completeness_score) FILTER (s.period_id = earlier_id) AS from_score,
        max(article_completeness_score) FILTER (s.period_id = n.period_id) AS to_score
    FROM neighbours n JOIN scores s ON s.period_id IN (n.period_id, earlier_id) GROUP BY ALL
)
SELECT period_id, from_score, to_score, count(*) AS n_articles FROM moves GROUP BY ALL
"""
