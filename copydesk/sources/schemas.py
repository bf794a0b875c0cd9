"""Declared schemas of the source tables. Timestamps are wall-clock values without a time zone."""

SCHEMAS = {
    "articles": "id BIGINT, author_name STRING, title STRING",
    "article_versions": (
        "id BIGINT, updated_at TIMESTAMP_NTZ, visibility_aspects INT, author_id BIGINT, author_name STRING, "
        "title STRING, source STRING, content STRING, is_gframe INT, rating DOUBLE, prominence INT, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "article_visibility": "article_id BIGINT, day_date DATE, loaded_at TIMESTAMP_NTZ",
    "visibility_delivery": "article_id BIGINT, day_text STRING, delivered_at TIMESTAMP_NTZ",
    "article_types": "article_id BIGINT, is_premium INT",
    "authors": "author_id BIGINT, author_bio_flag INT",
    "title_entities": "article_id BIGINT, entity_type STRING",
    "tag_entities": "article_id BIGINT, entity_type STRING",
    "article_engagement": "article_id BIGINT, day_date DATE, n_views BIGINT, n_clicks BIGINT, n_shares BIGINT",
    "dim_day": "day_desc DATE, week_id BIGINT, month_id BIGINT",
    "dim_week": "week_id BIGINT, week_start_day DATE, week_end_day DATE",
    "dim_month": "month_id BIGINT, month_start_day DATE, month_end_day DATE",
}
