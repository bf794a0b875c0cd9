"""DuckDB SQL for the data quality checks."""

from copydesk.queries.scoring_sql import (
    DATES_CTE,
    FIRST_DAY,
    LAST_DAY,
    SCORE_EXPR,
    VISIBLE_DAYS_CTE,
    repeat_sql,
    steps,
)

CATEGORY_DETECTION_PATHS_SQL = f"""{steps()},
paths AS (
    SELECT (SELECT date_trunc('week', min(day_date))::DATE FROM log WHERE article_id = id) AS week_start_day,
        EXISTS (FROM title_entities WHERE article_id = id AND entity_type = 'ARTICLE_CATEGORY') AS by_title,
        EXISTS (FROM tag_entities WHERE article_id = id AND entity_type = 'ARTICLE_CATEGORY') AS by_tags,
        EXISTS (
            FROM entities WHERE article_id = id AND upper(trim(entity_type, ' ')) = 'ARTICLE_CATEGORY'
                AND strlen(entity_type) = length(entity_type)
        ) AS is_close
    FROM categories
)
SELECT week_start_day, count(*) AS n_articles, count(*) FILTER (by_title AND NOT by_tags) AS n_title_only,
    count(*) FILTER (by_tags AND NOT by_title) AS n_tags_only, count(*) FILTER (by_title AND by_tags) AS n_both,
    count(*) FILTER (NOT (by_title OR by_tags)) AS n_neither,
    count(*) FILTER (is_close AND NOT (by_title OR by_tags)) AS n_near_miss
FROM paths GROUP BY ALL
"""

SCORING_FUNNEL_SQL = f"""{steps()},
outcomes AS (
    SELECT period_id, CASE
        WHEN article_id NOT IN (SELECT id FROM edits) THEN 'no_history'
        WHEN article_id NOT IN (SELECT id FROM edits WHERE visibility_aspects = 0 AND updated_at NOTNULL)
            THEN 'no_visible_version'
        WHEN NOT EXISTS (FROM statuses s WHERE s.article_id = d.article_id AND s.period_id = d.period_id)
            THEN 'version_too_late'
        WHEN NOT EXISTS (FROM criteria c WHERE c.article_id = d.article_id AND c.period_id = d.period_id)
            THEN 'no_type'
        ELSE 'scored' END AS outcome
    FROM last_days d WHERE article_id NOTNULL
)
SELECT period_id, outcome, count(*) AS n_articles, count(*) / sum(count(*)) OVER (PARTITION BY period_id) AS share
FROM outcomes GROUP BY period_id, outcome
"""

MULTI_COUNTED_ARTICLES_SQL = f"""{steps()}
SELECT period_id, article_id, count(*) AS n_rows, count(DISTINCT [is_premium]) AS n_labels,
    count(DISTINCT (author_id, dup_check, article_source, {repeat_sql("{0}")})) AS n_variants,
    min({SCORE_EXPR}) AS min_score, max({SCORE_EXPR}) AS max_score
FROM criteria GROUP BY ALL HAVING n_rows >= 2
"""

SHOWN_WHILE_HIDDEN_SQL = f"""
WITH {VISIBLE_DAYS_CTE},
days AS (
    SELECT article_id, day_date, max(updated_at) AS last_before
    FROM shown JOIN article_versions ON id = article_id AND updated_at::DATE < day_date GROUP BY ALL
)
SELECT article_id, count(*) AS n_days, min(day_date) AS first_day, max(day_date) AS last_day FROM days
WHERE NOT EXISTS (
    FROM article_versions
    WHERE id = article_id AND visibility_aspects = 0 AND (updated_at = last_before OR updated_at::DATE = day_date)
) GROUP BY ALL
"""


def _build_key_audit_sql(table: str, *keys: str) -> str:
    has_key = repeat_sql("{0} NOTNULL", keys, " AND ")
    return f"""(
WITH variants AS (
    SELECT COLUMNS(lambda name: name <> 'loaded_at'), count(*) AS n FROM {table} WHERE {has_key} GROUP BY ALL
),
per_key AS (SELECT sum(n) AS n, count(*) AS n_variants FROM variants GROUP BY {repeat_sql("{0}", keys)})
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
    (SELECT count(*) FROM {table} WHERE NOT ({has_key})) AS n_null_key_rows, count(*) AS n_keys,
    count(*) FILTER (n > 1) AS n_repeated_keys, count(*) FILTER (n_variants > 1) AS n_conflicting_keys,
    coalesce(max(n), 0)::BIGINT AS max_rows_per_key
FROM per_key
)"""


SOURCE_KEY_AUDIT_SQL = " UNION ALL ".join(
    [
        _build_key_audit_sql("articles", "id"),
        _build_key_audit_sql("article_versions", "id", "updated_at"),
        _build_key_audit_sql("article_visibility", "article_id", "day_date"),
        _build_key_audit_sql("article_types", "article_id"),
        _build_key_audit_sql("authors", "author_id"),
        _build_key_audit_sql("title_entities", "article_id", "entity_type"),
        _build_key_audit_sql("tag_entities", "article_id", "entity_type"),
    ]
)


def _build_orphan_audit_sql(
    child: str, foreign_key: str, parent: str, parent_key: str
) -> str:
    is_orphan = (
        f"link NOT IN (SELECT {parent_key} FROM {parent} WHERE {parent_key} NOTNULL)"
    )
    return f"""
SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS n_rows, count(*) - count(link) AS n_null_rows,
    count(link) FILTER ({is_orphan}) AS n_orphan_rows, count(DISTINCT link) FILTER ({is_orphan}) AS n_orphan_keys
FROM (SELECT {foreign_key} AS link FROM {child})
"""


ORPHAN_AUDIT_SQL = " UNION ALL ".join(
    [
        _build_orphan_audit_sql("article_versions", "id", "articles", "id"),
        _build_orphan_audit_sql("article_visibility", "article_id", "articles", "id"),
        _build_orphan_audit_sql("article_types", "article_id", "articles", "id"),
        _build_orphan_audit_sql("title_entities", "article_id", "articles", "id"),
        _build_orphan_audit_sql("tag_entities", "article_id", "articles", "id"),
        _build_orphan_audit_sql("articles", "id", "article_types", "article_id"),
        _build_orphan_audit_sql("articles", "id", "article_versions", "id"),
        _build_orphan_audit_sql(
            "article_versions", "author_id", "authors", "author_id"
        ),
        _build_orphan_audit_sql(
            "article_visibility", "day_date", "dim_day", "day_desc"
        ),
    ]
)

VERSION_COLUMN_PROFILE_SQL = repeat_sql(
    """
SELECT load_month, '{0}' AS column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
    count(*) FILTER (cell::VARCHAR = '') AS n_empty, count(DISTINCT cell) AS n_distinct, max(frequency) AS top_count
FROM (
    SELECT date_trunc('month', loaded_at)::DATE AS load_month, {0} AS cell,
        count({0}) OVER (PARTITION BY load_month, {0}) AS frequency
    FROM article_versions
) GROUP BY load_month
""",
    "visibility_aspects author_id author_name title source content is_gframe rating prominence".split(),
    " UNION ALL ",
)

CURRENT_STATE_MISMATCHES_SQL = """
WITH newest AS (
    SELECT id, author_name, title, updated_at FROM article_versions WHERE updated_at NOTNULL
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id)
)
SELECT coalesce(a.id, n.id) AS id,
    CASE WHEN n.id ISNULL THEN 'no_history' WHEN a.id ISNULL THEN 'no_current_row' ELSE 'text_differs' END AS finding,
    max(updated_at) AS last_updated_at
FROM articles a FULL JOIN newest n ON a.id = n.id GROUP BY a.id, n.id
HAVING 0 = count(*) FILTER (
    a.id = n.id AND a.author_name IS NOT DISTINCT FROM n.author_name AND a.title IS NOT DISTINCT FROM n.title
)
"""

_ARRIVALS_CTE = """arrivals AS (
    SELECT 'article_visibility' AS table_name, day_date, loaded_at FROM article_visibility
    UNION ALL SELECT 'article_versions', updated_at::DATE, loaded_at FROM article_versions
)"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {_ARRIVALS_CTE}
SELECT DISTINCT table_name, (loaded_at::DATE - day_date)::INT AS delay_days,
    count(*) OVER (PARTITION BY table_name, delay_days) AS n_rows,
    cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS share_arrived
FROM arrivals WHERE day_date NOTNULL
"""

SCHEDULED_RUN_COVERAGE_SQL = f"""
WITH {_ARRIVALS_CTE},
scheduled AS (
    SELECT *, date_trunc(grain, day_date)::DATE AS period_start_day, (period_start_day + duration)::DATE AS run_day
    FROM arrivals, (VALUES ('week', INTERVAL 1 WEEK), ('month', INTERVAL 1 MONTH)) grains(grain, duration)
    WHERE period_start_day <= DATE '{LAST_DAY}' AND run_day > DATE '{FIRST_DAY}'
)
SELECT grain, run_day, table_name, period_start_day, run_day - 1 AS period_end_day, count(*) AS n_rows,
    count(*) FILTER (loaded_at > run_day + INTERVAL 12 HOURS) AS n_missed, max(loaded_at) AS complete_at,
    avg((loaded_at <= run_day + INTERVAL 12 HOURS)::INT) AS share_seen
FROM scheduled GROUP BY ALL
"""

DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH {DATES_CTE},
volumes AS (
    SELECT day_date, count(loaded_at) AS row_count, count(DISTINCT article_id) AS n_articles
    FROM dates LEFT JOIN article_visibility USING (day_date) GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT if(count(*) = 7, median(row_count), NULL)::BIGINT FROM volumes earlier
        WHERE v.day_date - earlier.day_date BETWEEN 1 AND 7
    ) AS baseline_rows
    FROM volumes v
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN baseline_rows ISNULL THEN 'unrated'
    WHEN 2 * row_count < baseline_rows THEN 'low' WHEN 2 * row_count > 3 * baseline_rows THEN 'high'
    ELSE 'normal' END AS status
FROM compared
"""
