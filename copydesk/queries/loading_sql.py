"""DuckDB SQL for the expected results of the loading queries."""

from copydesk.queries.scoring_sql import steps

VALIDATE_VISIBILITY_DELIVERY_SQL = """
SELECT article_id, day_text, delivered_at, day_desc AS day_date,
    CASE WHEN article_id ISNULL THEN 'no_article' WHEN day_text ISNULL OR day_text = '' THEN 'no_day'
        WHEN day_desc ISNULL THEN 'bad_day' ELSE 'accepted' END AS status
FROM visibility_delivery LEFT JOIN dim_day ON day_desc::VARCHAR = left(day_text, 10)
"""

MERGE_VISIBILITY_DELIVERY_SQL = f"""
WITH kept AS (
    SELECT DISTINCT article_id, day_date FROM article_visibility WHERE article_id NOTNULL AND day_date NOTNULL
),
inserted AS (
    SELECT article_id, day_date FROM ({VALIDATE_VISIBILITY_DELIVERY_SQL}) WHERE status = 'accepted' EXCEPT FROM kept
)
SELECT day_date, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_inserted,
    count(*) AS rows_after
FROM (SELECT *, false AS is_new FROM kept UNION ALL SELECT *, true FROM inserted) GROUP BY day_date
"""

COMPACT_VISIBILITY_STORE_SQL = """
SELECT day_date, count(DISTINCT (loaded_at >= '2025-01-01', loaded_at >= '2025-02-01'))::INT AS n_increments,
    n_increments > 1 AS was_compacted, count(*) AS rows_before, count(*) AS rows_after,
    count(DISTINCT article_id) AS n_articles, max(loaded_at) AS last_loaded_at
FROM article_visibility GROUP BY day_date
"""

UPSERT_CURRENT_ARTICLES_SQL = """
SELECT id, updated_at, loaded_at, author_name, title, visibility_aspects FROM article_versions WHERE updated_at NOTNULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC, title DESC NULLS LAST, author_name DESC NULLS LAST,
        visibility_aspects DESC NULLS LAST
)
"""

INCREMENTAL_SCORE_REFRESH_SQL = f"""
WITH earlier AS ({steps(loaded="loaded_at < TIMESTAMP '2025-02-05'")} FROM scores), later AS ({steps()} FROM scores)
SELECT *, 'kept' AS change_type FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""
