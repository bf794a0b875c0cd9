"""Duplicate analysis: group membership, causes, and duplicates that the exact-match check misses.

Duplicate groups are unbounded in size, so this module never enumerates a group's pairs or collects its members.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copydesk.functions.criteria import ROUTES, article_source, route
from copydesk.functions.text import (
    duplicate_key,
    has_text,
    is_blank,
    null_to_empty,
    normalize_text,
)
from copydesk.operators.calendar import calendar_days
from copydesk.operators.components import cluster_by_shared_key
from copydesk.operators.duplicates import (
    GROUP,
    duplicate_groups,
    find_duplicate_candidates_in_span,
)
from copydesk.operators.joins import union_all, with_group_aggregates
from copydesk.operators.ordering import with_row_number
from copydesk.operators.scoring import get_authors_with_bio
from copydesk.operators.versions import (
    filter_dated_versions,
    last_status_asof,
    join_versions_at_status,
    filter_visible_versions,
)
from copydesk.operators.visibility import visible_days
from copydesk.periods import Span
from copydesk.session import materialize
from copydesk.sources.tables import Sources


def duplicate_listing(groups: DataFrame) -> DataFrame:
    """Number all duplicate groups by key descending and then by day, so rows with the same key are adjacent."""
    return with_row_number(
        groups, [F.desc_nulls_last("dup_check"), F.asc("day_date")], "row_position"
    )


def duplicate_members(sources: Sources, span: Span) -> DataFrame:
    """List members of daily groups of two or more and flag the survivor: the lowest premium id, else the lowest id."""
    premium_articles = sources.article_types.where(F.col("is_premium") == 1).distinct()
    min_premium_id = F.min(F.when(F.col("is_premium") == 1, F.col("article_id")))
    members = with_group_aggregates(
        find_duplicate_candidates_in_span(sources, span).join(
            premium_articles, "article_id", "left"
        ),
        GROUP,
        "article_id",
        F.count("*").alias("n_articles"),
        F.coalesce(min_premium_id, F.min("article_id")).alias("keeper_id"),
        having="n_articles > 1",
    )
    is_survivor = F.col("article_id") == F.col("keeper_id")
    return members.select(
        "day_date",
        "article_id",
        "n_articles",
        "keeper_id",
        is_survivor.alias("is_keeper"),
    )


def duplicate_causes(sources: Sources, span: Span) -> DataFrame:
    """Count daily duplicate groups by cause: null key, one article's repeated rows, key collision or true duplicate."""
    # Every byline in a group is a prefix of the same key, so bylines differ if and only if their lengths do.
    byline_length = F.octet_length(null_to_empty("author_name"))
    cause = (
        F.when(F.col("dup_check").isNull(), "no_key")
        .when(F.count("*") == 1, "repeated_row")
        .when(F.min(byline_length) != F.max(byline_length), "key_collision")
        .otherwise("true_copy")
    )
    return (
        find_duplicate_candidates_in_span(sources, span)
        .groupBy(*GROUP)
        .agg(
            cause.alias("cause"),
            F.count("*").alias("n_articles"),
            F.sum("n_rows").alias("n_rows"),
        )
        .where(F.col("n_rows") > 1)
        .groupBy("day_date", "cause")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum("n_articles").alias("n_articles"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def duplicate_spelling_variants(
    articles: DataFrame, visibility: DataFrame, span: Span
) -> DataFrame:
    """Find byline and title variants that were visible on the same day and differ only in case or whitespace."""
    normalized_keys = ["norm_author", "norm_title"]
    normalized_articles = articles.where(~is_blank("title")).select(
        F.col("id").alias("article_id"),
        normalize_text("author_name").alias("norm_author"),
        normalize_text("title").alias("norm_title"),
        null_to_empty("author_name").alias("author_name"),
        "title",
    )
    # Few texts have variants, so filter to those before the visibility join fans out to one row per day.
    spelling = F.struct("author_name", "title")
    has_variants = (F.min(spelling) != F.max(spelling)).alias("varies")
    return (
        with_group_aggregates(
            normalized_articles,
            normalized_keys,
            "article_id",
            has_variants,
            having="varies",
        )
        .join(visible_days(visibility, span), "article_id")
        .groupBy("day_date", *normalized_keys, "author_name", "title")
        .agg(F.count("*").alias("n_articles"), F.min("article_id").alias("article_id"))
        .groupBy("day_date", *normalized_keys)
        .agg(
            F.count("*").alias("n_spellings"),
            F.sum("n_articles").alias("n_articles"),
            F.min("article_id").alias("first_article_id"),
        )
        .where(F.col("n_spellings") > 1)
    )


def duplicate_source_pairs(sources: Sources, span: Span) -> DataFrame:
    """Count duplicate pairs visible on the same day, summed by month and pair of ingestion routes.

    An article's route comes from its first version. Pair counts are derived from each group's count per route.
    """
    dated_route = F.struct(
        "updated_at", route(article_source(F.col("source"))).alias("route")
    )
    first_routes = (
        filter_dated_versions(sources.article_versions)
        .groupBy(F.col("id").alias("article_id"))
        .agg(F.min(dated_route).route.alias("route"))
    )

    def count_pairs(route_a: str, route_b: str) -> Column:
        n_a, n_b = F.col(route_a), F.col(route_b)
        n_pairs = (
            F.call_function("div", n_a * (n_a - 1), F.lit(2))
            if route_a == route_b
            else n_a * n_b
        )
        return F.struct(
            F.lit(route_a).alias("route_a"),
            F.lit(route_b).alias("route_b"),
            F.sum(n_pairs).alias("n_pair_days"),
        )

    return (
        find_duplicate_candidates_in_span(sources, span)
        .where(F.col("dup_check").isNotNull())
        .join(first_routes, "article_id", "left")
        .groupBy(*GROUP)
        .agg(*[F.count_if(route("route") == name).alias(name) for name in ROUTES])
        .join(F.broadcast(calendar_days(sources.dim_day, span)), "day_date")
        .groupBy(F.col("month_id").alias("period_id"))
        .agg(
            F.array(
                *[
                    count_pairs(*routes)
                    for routes in combinations_with_replacement(ROUTES, 2)
                ]
            ).alias("pairs")
        )
        .select("period_id", F.inline("pairs"))
        .where(F.col("n_pair_days") > 0)
    )


def historical_duplicate_groups(sources: Sources, span: Span) -> DataFrame:
    """Find duplicate groups using the text visible as of each day, and flag those also found using current text."""
    versions = filter_visible_versions(sources.article_versions)
    status = last_status_asof(
        versions, visible_days(sources.article_visibility, span), "day_date", span
    )

    def select_duplicate_keys(df: DataFrame) -> DataFrame:
        return df.select(
            "id", "updated_at", duplicate_key().alias("dup_check")
        ).dropna()

    groups = (
        join_versions_at_status(
            versions, materialize(status), span, select_duplicate_keys
        )
        .groupBy(*GROUP)
        .agg(F.count("*").alias("n_articles"))
        .where(F.col("n_articles") > 1)
    )
    return groups.join(duplicate_groups(sources, span), list(GROUP), "left").select(
        *groups.columns, F.col("article_count").isNotNull().alias("in_current_check")
    )


def duplicate_clusters(articles: DataFrame, versions: DataFrame) -> DataFrame:
    """Cluster articles that ever shared a byline and title, matching transitively across title changes."""
    key = F.when(has_text("title"), duplicate_key()).alias("key")
    memberships = union_all(
        df.select(F.col("id").alias("node"), key) for df in (articles, versions)
    )
    members = cluster_by_shared_key(memberships).withColumnRenamed("node", "article_id")
    members_with_size = with_group_aggregates(
        members, ["cluster_id"], "article_id", F.count("*").alias("cluster_size")
    )
    return members_with_size.select("article_id", "cluster_id", "cluster_size")


def author_alias_clusters(versions: DataFrame, authors: DataFrame) -> DataFrame:
    """Cluster author ids that ever shared a byline, and flag whether each id and each cluster has a biography."""
    byline = F.when(has_text("author_name"), F.col("author_name")).alias("key")
    memberships = versions.where(F.col("author_id").isNotNull()).select(
        F.col("author_id").alias("node"), byline
    )
    clusters = cluster_by_shared_key(memberships).withColumnRenamed("node", "author_id")
    members = with_group_aggregates(
        clusters.join(get_authors_with_bio(authors), "author_id", "left").fillna(False),
        ["cluster_id"],
        "author_id",
        F.count("*").alias("cluster_size"),
        F.bool_or("has_bio").alias("cluster_has_bio"),
    )
    return members.select(
        "author_id", "cluster_id", "cluster_size", "has_bio", "cluster_has_bio"
    )
