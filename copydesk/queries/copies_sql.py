"""DuckDB SQL for the duplicate analysis queries."""

from copydesk.queries.scoring_sql import VISIBLE_DAYS_CTE, steps

DUPLICATE_LISTING_SQL = f"""{steps()}
SELECT row_number() OVER (ORDER BY dup_check DESC NULLS LAST, day_date) AS row_position, * FROM duplicates
"""

_MEMBERS_CTE = "members AS (SELECT DISTINCT day_date, dup_check, article_id FROM keyed_log WHERE dup_check NOTNULL)"

DUPLICATE_MEMBERS_SQL = f"""{steps()}, {_MEMBERS_CTE},
labelled AS (
    SELECT *, EXISTS (FROM article_types t WHERE t.article_id = m.article_id AND is_premium = 1) AS is_paid
    FROM members m
)
SELECT day_date, article_id, count(*) OVER copies AS n_articles,
    first(article_id) OVER (copies ORDER BY is_paid DESC, article_id) AS keeper_id, article_id = keeper_id AS is_keeper
FROM labelled WINDOW copies AS (PARTITION BY day_date, dup_check) QUALIFY n_articles >= 2
"""

DUPLICATE_CAUSES_SQL = f"""{steps()},
causes AS (
    SELECT day_date, count(*) AS n_rows, count(DISTINCT article_id) AS n_articles,
        CASE WHEN dup_check ISNULL THEN 'no_key' WHEN n_articles = 1 THEN 'repeated_row'
            WHEN count(DISTINCT coalesce(author_name, '')) > 1 THEN 'key_collision' ELSE 'true_copy' END AS cause
    FROM keyed_log GROUP BY day_date, dup_check HAVING n_rows >= 2
)
SELECT day_date, cause, count(*) AS n_groups, sum(n_articles)::BIGINT AS n_articles, sum(n_rows)::BIGINT AS n_rows
FROM causes GROUP BY ALL
"""

DUPLICATE_SPELLING_VARIANTS_SQL = rf"""
WITH {VISIBLE_DAYS_CTE}
SELECT day_date, coalesce(author_name, '').lower().regexp_replace('[ \t\r\n]+', ' ', 'g').trim(' ') AS norm_author,
    coalesce(title, '').lower().regexp_replace('[ \t\r\n]+', ' ', 'g').trim(' ') AS norm_title,
    count(DISTINCT (coalesce(author_name, ''), title)) AS n_spellings, count(*) AS n_articles,
    min(id) AS first_article_id
FROM shown JOIN articles ON id = article_id WHERE norm_title <> '' GROUP BY ALL HAVING n_spellings >= 2
"""

DUPLICATE_SOURCE_PAIRS_SQL = f"""{steps()}, {_MEMBERS_CTE},
routes AS (
    SELECT id AS article_id, coalesce(article_source, 'other') AS route FROM edits WHERE updated_at NOTNULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at, route) = 1
),
routed AS (SELECT * REPLACE (coalesce(route, 'other') AS route) FROM members LEFT JOIN routes USING (article_id))
SELECT month_id AS period_id, least(a.route, b.route) AS route_a, greatest(a.route, b.route) AS route_b,
    count(*) AS n_pair_days
FROM routed a JOIN routed b USING (day_date, dup_check) JOIN dim_day ON day_desc = day_date
WHERE a.article_id < b.article_id GROUP BY ALL
"""

HISTORICAL_DUPLICATE_GROUPS_SQL = f"""{steps()}, {VISIBLE_DAYS_CTE},
live AS (
    FROM shown JOIN edits ON id = article_id AND visibility_aspects = 0 AND updated_at::DATE <= day_date
    QUALIFY rank() OVER (PARTITION BY article_id, day_date ORDER BY updated_at DESC) = 1
)
SELECT day_date, dup_check, count(DISTINCT article_id) AS n_articles, count(article_count) > 0 AS in_current_check
FROM live LEFT JOIN duplicates USING (day_date, dup_check) WHERE dup_check NOTNULL GROUP BY ALL HAVING n_articles >= 2
"""

_CLUSTERS_CTE = """
links AS (SELECT DISTINCT a.node, b.node AS neighbour FROM held a JOIN held b USING (shared_text)),
reached(node, origin) AS (
    SELECT node, node FROM held
    UNION SELECT neighbour, origin FROM reached JOIN links USING (node) WHERE origin < neighbour
),
clusters AS (
    SELECT node, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY node
)"""

DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT id AS node, if(trim(title, ' ') <> '', concat(author_name, title), NULL) AS shared_text
    FROM (FROM articles UNION ALL SELECT id, author_name, title FROM article_versions)
), {_CLUSTERS_CTE}
SELECT node AS article_id, cluster_id, cluster_size FROM clusters
"""

AUTHOR_ALIAS_CLUSTERS_SQL = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT author_id AS node, if(trim(author_name, ' ') <> '', author_name, NULL) AS shared_text
    FROM article_versions WHERE author_id NOTNULL
), {_CLUSTERS_CTE}
SELECT node AS author_id, cluster_id, cluster_size, coalesce(author_bio_flag <> 0, false) AS has_bio,
    bool_or(has_bio) OVER (PARTITION BY cluster_id) AS cluster_has_bio
FROM clusters LEFT JOIN authors ON authors.author_id = node
"""
