"""DuckDB reference SQL for the scoring steps, run against views named after the source tables.

The SQL modules favor easily verified correctness over performance and share no logic with the Spark code.
"""

from collections.abc import Iterable

FIRST_DAY, LAST_DAY = "2024-11-01", "2025-02-28"
IN_RANGE = f"day_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'"

FLAGS = (
    "is_reasonable_length",
    "is_display_friendly_title",
    "author_bio_shown",
    "is_mobile_friendly",
    "is_featured",
    "reader_rating_shown",
    "no_duplicates",
    "article_category_detected",
)
VERSION_FLAGS = (
    "is_reasonable_length",
    "is_display_friendly_title",
    "is_mobile_friendly",
    "reader_rating_shown",
    "is_featured",
)


def repeat_sql(
    template: str, names: Iterable[str] = FLAGS, separator: str = ", "
) -> str:
    """Substitute each name for `{0}` in the SQL template and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


SCORE_EXPR = f"({repeat_sql('{0}', separator=' + ')})"
FAILED_CRITERIA_EXPR = (
    "concat_ws(',', "
    + repeat_sql("CASE {0} WHEN 0 THEN '{0}' END", sorted(FLAGS))
    + ")"
)

VISIBLE_DAYS_CTE = f"""shown AS (
    SELECT DISTINCT article_id, day_date FROM article_visibility WHERE article_id NOTNULL AND {IN_RANGE}
)"""
DATES_CTE = f"""dates AS (
    SELECT d::DATE AS day_date FROM generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) days(d)
)"""
VERSION_FACTS_CTE = """measured AS (
    SELECT id, updated_at, loaded_at, visibility_aspects, author_id, length(title) AS title_length,
        length(content.regexp_replace('<[^>]*>', '', 'g').regexp_replace('  +', ' ', 'g'))::INT AS text_length,
        if(text_length BETWEEN 3000 AND 15000, 1, 0) AS is_reasonable_length,
        if(title_length BETWEEN 1 AND 120, 1, 0) AS is_display_friendly_title,
        if(is_gframe = 0, 1, 0) AS is_mobile_friendly,
        if(rating NOTNULL, 1, 0) AS reader_rating_shown,
        if(prominence = 5, 1, 0) AS is_featured,
        if(source ISNULL, 'unknown', MAP {'PC': 'Premium Customer', 'cr': 'Crawled'}[source]) AS article_source,
        nullif(concat(author_name, title), '') AS dup_check
    FROM article_versions
)"""


def steps(
    grain: str = "month",
    start: str = FIRST_DAY,
    end: str = LAST_DAY,
    loaded: str = "true",
) -> str:
    """Build a WITH clause with one CTE per pipeline step, from the date-filtered log to `rates` and `summary`."""
    if grain == "day":
        periods_sql = """SELECT day_desc AS day_date, strftime(day_desc, '%Y%m%d')::BIGINT AS period_id,
            day_desc AS period_start_day, day_desc AS period_end_day FROM dim_day"""
    else:
        periods_sql = f"""SELECT day_desc AS day_date, {grain}_id AS period_id, {grain}_start_day AS period_start_day,
            {grain}_end_day AS period_end_day FROM dim_day JOIN dim_{grain} USING ({grain}_id)"""
    return f"""
WITH RECURSIVE {VERSION_FACTS_CTE},
edits AS (FROM measured WHERE {loaded}),
log AS (FROM article_visibility WHERE {loaded} AND day_date BETWEEN DATE '{start}' AND DATE '{end}'),
periods AS ({periods_sql}),
bounds AS (SELECT DISTINCT period_id, period_start_day, period_end_day FROM periods),
entities AS (FROM title_entities UNION ALL FROM tag_entities),
categories AS (
    SELECT id,
        EXISTS (FROM entities WHERE article_id = id AND entity_type = 'ARTICLE_CATEGORY')::INT
            AS article_category_detected
    FROM articles WHERE id IN (SELECT article_id FROM log)
),
keyed_log AS (
    SELECT day_date, article_id, author_name, nullif(concat(author_name, title), '') AS dup_check
    FROM log JOIN articles ON id = article_id WHERE day_date IN (SELECT day_desc FROM dim_day)
),
duplicates AS (
    SELECT day_date, dup_check, count(*) AS article_count FROM keyed_log GROUP BY ALL HAVING article_count >= 2
),
last_days AS (
    SELECT article_id, period_id, max(day_date) AS last_visible_day_in_period
    FROM log JOIN periods USING (day_date) GROUP BY ALL
),
statuses AS (
    FROM (
        SELECT *, (
            SELECT max(updated_at) FROM edits
            WHERE id = article_id AND visibility_aspects = 0 AND updated_at::DATE <= last_visible_day_in_period
        ) AS date_last_article_status
        FROM last_days
    ) WHERE date_last_article_status NOTNULL
),
snapshots AS (
    SELECT DISTINCT article_id, is_premium, updated_at AS date_last_status, last_visible_day_in_period, period_id,
        author_id, dup_check, article_source, {repeat_sql("{0}", VERSION_FLAGS)}
    FROM statuses JOIN article_types USING (article_id)
    JOIN edits ON id = article_id AND updated_at = date_last_article_status
),
criteria AS (
    SELECT *,
        EXISTS (FROM authors a WHERE a.author_id = s.author_id AND author_bio_flag <> 0)::INT AS author_bio_shown,
        EXISTS (FROM categories c WHERE id = article_id AND c.article_category_detected = 1)::INT
            AS article_category_detected,
        1 - EXISTS (FROM duplicates d WHERE d.dup_check = s.dup_check AND day_date = last_visible_day_in_period)::INT
            AS no_duplicates
    FROM snapshots s
),
scores AS (SELECT DISTINCT period_id, article_id, is_premium, {SCORE_EXPR} AS article_completeness_score FROM criteria),
segments(inv_category, label) AS (VALUES ('PAID', 1), ('NOT PAID', 0), ('ALL INVENTORY', NULL)),
segment_criteria AS (FROM criteria JOIN segments ON label ISNULL OR label = is_premium),
segment_scores AS (FROM scores JOIN segments ON label ISNULL OR label = is_premium),
rates AS (
    SELECT inv_category, period_id, period_start_day, period_end_day, count(*) AS nr_articles_total,
        {repeat_sql("avg({0}) AS perc_{0}")}
    FROM segment_criteria JOIN bounds USING (period_id) GROUP BY ALL
),
summary AS (
    SELECT inv_category, period_id, period_start_day, period_end_day,
        floor(125 * sum(article_completeness_score) / count(*) + 0.5) / 1000 AS mean_score,
        floor(125 * median(article_completeness_score) + 0.5) / 1000 AS median_score
    FROM segment_scores JOIN bounds USING (period_id) GROUP BY ALL
)"""


BUILD_CALENDAR_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(day_desc), max(day_desc), INTERVAL 1 DAY))::DATE AS day_desc FROM dim_day
)
SELECT day_desc, strftime(day_desc, '%G%V')::BIGINT AS week_id, strftime(day_desc, '%Y%m')::BIGINT AS month_id,
    day_desc - (isodow(day_desc) - 1)::INT AS week_start_day, day_desc + (7 - isodow(day_desc))::INT AS week_end_day,
    day_desc - (day(day_desc) - 1)::INT AS month_start_day, last_day(day_desc) AS month_end_day
FROM days
"""
VERSION_FLAGS_SQL = f"""
WITH {VERSION_FACTS_CTE}
SELECT id, updated_at, text_length, {repeat_sql("{0}", VERSION_FLAGS)}, article_source, dup_check FROM measured
"""
VISIBLE_ARTICLES_SQL = f"{steps()} SELECT id FROM categories"
CATEGORY_DETECTED_SQL = f"{steps()} FROM categories"
DUPLICATE_GROUPS_SQL = f"{steps()} FROM duplicates"
LAST_VISIBLE_DAY_SQL = f"{steps()} FROM last_days"
LAST_STATUS_ASOF_SQL = f"{steps()} SELECT * EXCLUDE period_id FROM statuses"
ARTICLE_SNAPSHOT_SQL = f"{steps()} FROM snapshots"
ARTICLE_CRITERIA_SQL = f"{steps()} FROM criteria"
ARTICLE_SCORES_SQL = f"{steps()} FROM scores"
