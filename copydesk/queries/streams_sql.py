"""DuckDB reference SQL for each streaming job's expected output after processing all available data."""

from copydesk.queries.scoring_sql import (
    VERSION_FACTS_CTE,
    VERSION_FLAGS,
    repeat_sql,
    steps,
)
from copydesk.queries.timelines_sql import STATES_CTE

STREAM_LOAD_MONITOR_SQL = """
SELECT day_date, count(*) AS row_count, count(*) FILTER (loaded_at > day_date + INTERVAL 36 HOURS) AS n_late,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM article_visibility WHERE day_date NOTNULL GROUP BY ALL
"""

STREAM_VISIBILITY_INGEST_SQL = """
SELECT DISTINCT article_id, day_date FROM article_visibility JOIN dim_day ON day_desc = day_date
WHERE article_id NOTNULL
"""

STREAM_LAST_VISIBLE_DAY_SQL = """
SELECT article_id, week_id AS period_id, max(day_date) AS last_visible_day_in_period
FROM article_visibility JOIN dim_day ON day_desc = day_date JOIN dim_week USING (week_id)
WHERE article_id NOTNULL GROUP BY ALL
"""

STREAM_DUPLICATE_ALERTS_SQL = """
SELECT day_date, concat(author_name, title) AS dup_check, count(DISTINCT id) AS n_articles, min(id) AS first_article_id
FROM article_visibility JOIN articles ON id = article_id JOIN dim_day ON day_desc = day_date
WHERE dup_check <> '' GROUP BY ALL HAVING n_articles >= 2
"""

STREAM_MEASURED_VERSIONS_SQL = f"""
WITH {VERSION_FACTS_CTE}
SELECT id, updated_at, loaded_at, visibility_aspects, author_id, article_source, dup_check, {repeat_sql("{0}", VERSION_FLAGS)}
FROM measured
"""

STREAM_LIVE_STATUS_SQL = f"""
WITH {VERSION_FACTS_CTE}
SELECT id, updated_at AS date_last_status, {repeat_sql("max({0}) AS {0}", VERSION_FLAGS)}
FROM (FROM measured WHERE visibility_aspects = 0 QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id))
GROUP BY ALL
"""

STREAM_CRITERIA_REGRESSIONS_SQL = f"""
WITH {STATES_CTE} SELECT id, updated_at, criterion, previous_updated_at FROM states WHERE was_met = 1 AND is_met = 0
"""

STREAM_CATEGORY_FLAGS_SQL = """
SELECT article_id, max(if(is_title AND entity_type = 'ARTICLE_CATEGORY', 1, 0)) AS in_title,
    max(if(NOT is_title AND entity_type = 'ARTICLE_CATEGORY', 1, 0)) AS in_tags,
    max(if(entity_type = 'ARTICLE_CATEGORY', 1, 0)) AS article_category_detected
FROM (SELECT *, true AS is_title FROM title_entities UNION ALL SELECT *, false FROM tag_entities)
WHERE article_id NOTNULL GROUP BY ALL
"""

STREAM_EDIT_EXPOSURE_SQL = """
WITH edits AS (SELECT DISTINCT id, updated_at FROM article_versions WHERE visibility_aspects = 0 AND updated_at NOTNULL)
SELECT id, updated_at, count(day_date)::INT AS n_days_shown, min(day_date) AS first_shown_day
FROM edits LEFT JOIN (SELECT DISTINCT article_id, day_date FROM article_visibility)
    ON article_id = id AND day_date BETWEEN updated_at::DATE AND updated_at::DATE + 2
GROUP BY ALL
"""

STREAM_WEEKLY_SCORES_SQL = f"{steps('week')} FROM summary"
