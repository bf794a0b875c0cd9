"""DuckDB reference SQL for the visibility and edit history queries."""

from copydesk.queries.scoring_sql import (
    DATES_CTE,
    VERSION_FACTS_CTE,
    VISIBLE_DAYS_CTE,
    VERSION_FLAGS,
    repeat_sql,
)

STATES_CTE = f"""{VERSION_FACTS_CTE},
long_flags AS (FROM measured UNPIVOT (flag FOR criterion IN ({repeat_sql("{0}", VERSION_FLAGS)}))),
states AS (
    SELECT id, updated_at, criterion, max(flag) AS is_met, lag(max(flag)) OVER in_time AS was_met,
        lag(updated_at) OVER in_time AS previous_updated_at
    FROM long_flags WHERE visibility_aspects = 0 AND updated_at NOTNULL GROUP BY id, updated_at, criterion
    WINDOW in_time AS (PARTITION BY id, criterion ORDER BY updated_at)
)"""

VISIBILITY_SPELLS_SQL = f"""
WITH {VISIBLE_DAYS_CTE},
islands AS (SELECT *, day_date - (rank() OVER (PARTITION BY article_id ORDER BY day_date))::INT AS island FROM shown),
spells AS (SELECT article_id, island, min(day_date) AS first_day, max(day_date) AS last_day FROM islands GROUP BY ALL)
SELECT article_id, (rank() OVER in_time)::INT AS spell_no, first_day, last_day,
    (last_day - first_day + 1)::INT AS n_days, (first_day - lag(last_day) OVER in_time - 1)::INT AS gap_days
FROM spells WINDOW in_time AS (PARTITION BY article_id ORDER BY first_day)
"""

WEEKLY_INVENTORY_CHURN_SQL = f"""
WITH {VISIBLE_DAYS_CTE}, {DATES_CTE},
weeks AS (SELECT DISTINCT date_trunc('week', day_date)::DATE AS week_start_day FROM dates),
seen AS (
    SELECT week_start_day, article_id, bool_or(day_date - week_start_day BETWEEN 0 AND 6) AS this_week,
        bool_or(day_date - week_start_day BETWEEN -7 AND -1) AS last_week, bool_or(day_date < week_start_day) AS earlier
    FROM weeks LEFT JOIN shown ON true GROUP BY ALL
)
SELECT week_start_day, count(*) FILTER (this_week) AS n_visible, count(*) FILTER (this_week AND NOT earlier) AS n_new,
    count(*) FILTER (this_week AND last_week) AS n_retained,
    count(*) FILTER (this_week AND earlier AND NOT last_week) AS n_returned,
    count(*) FILTER (last_week AND NOT this_week) AS n_dropped
FROM seen GROUP BY ALL
"""

ROLLING_INVENTORY_SQL = f"""
WITH {VISIBLE_DAYS_CTE}, {DATES_CTE}
SELECT d.day_date,
    {repeat_sql("count(DISTINCT article_id) FILTER (s.day_date > d.day_date - {0}) AS articles_{0}d", ["1", "7", "28"])}
FROM dates d LEFT JOIN shown s ON s.day_date BETWEEN d.day_date - 27 AND d.day_date GROUP BY ALL
"""

VERSION_INTERVALS_SQL = """
SELECT id, updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to, rank() OVER in_time AS version_no,
    count(*) AS n_rows, count(*) FILTER (visibility_aspects = 0) > 0 AS is_visible
FROM article_versions WHERE updated_at NOTNULL GROUP BY id, updated_at
WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)
"""

EDIT_EFFECTS_SQL = f"""
WITH {STATES_CTE}
SELECT date_trunc('month', updated_at)::DATE AS edit_month, criterion, count(*) AS n_edits,
    count(*) FILTER (was_met = 0 AND is_met = 1) AS n_fixed, count(*) FILTER (was_met = 1 AND is_met = 0) AS n_broken
FROM states WHERE was_met NOTNULL GROUP BY ALL
"""

TIME_TO_FIX_SQL = f"""
WITH {STATES_CTE},
waits AS (
    SELECT id, criterion, date_diff('microsecond', updated_at, (
        SELECT min(later.updated_at) FROM states later
        WHERE later.id = s.id AND later.criterion = s.criterion AND later.is_met = 1
    )) / 3.6e9 AS hours
    FROM states s WHERE was_met ISNULL AND is_met = 0
)
SELECT criterion, count(id) AS n_failing, count(hours) AS n_fixed,
    list(hours ORDER BY hours NULLS LAST)[(n_fixed + 1) // 2] AS median_hours,
    list(hours ORDER BY hours NULLS LAST)[(9 * n_fixed + 9) // 10] AS p90_hours
FROM unnest([{repeat_sql("'{0}'", VERSION_FLAGS)}]) all_criteria(criterion) LEFT JOIN waits USING (criterion)
GROUP BY criterion
"""

COMPACT_VERSION_HISTORY_SQL = """
WITH versions AS (
    SELECT DISTINCT id, updated_at, length(content) AS n_chars,
        (visibility_aspects, author_id, author_name, title, source, content, is_gframe, rating, prominence) AS payload
    FROM article_versions
),
instants AS (
    SELECT id, updated_at, count(*) AS n_versions, sum(n_chars) AS n_chars, list(payload) AS payloads
    FROM versions GROUP BY ALL
),
judged AS (
    SELECT *, n_versions = 1 AND payloads IS NOT DISTINCT FROM lag(payloads) OVER in_time AS is_redundant
    FROM instants WINDOW in_time AS (PARTITION BY id, updated_at ISNULL ORDER BY updated_at)
)
SELECT id, (SELECT count(*) FROM article_versions v WHERE v.id = judged.id) AS rows_before,
    sum(n_versions)::BIGINT AS rows_kept, coalesce(sum(n_chars), 0)::BIGINT AS content_chars_kept
FROM judged WHERE NOT is_redundant GROUP BY id
"""
