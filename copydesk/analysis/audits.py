"""Data quality checks that detect source table issues before they affect a report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from copydesk.functions.text import fingerprint, value_token
from copydesk.operators.joins import union_all
from copydesk.operators.versions import filter_dated_versions
from copydesk.sources.tables import Sources

# Expected unique key of each table.
TABLE_KEYS = {
    "articles": ("id",),
    "article_versions": ("id", "updated_at"),
    "article_visibility": ("article_id", "day_date"),
    "article_types": ("article_id",),
    "authors": ("author_id",),
    "title_entities": ("article_id", "entity_type"),
    "tag_entities": ("article_id", "entity_type"),
}

# One entry each for articles, authors and days: the key column per table and the (child, parent) relationships.
FOREIGN_KEYS = (
    (
        {name: keys[0] for name, keys in TABLE_KEYS.items() if name != "authors"},
        (
            ("article_versions", "articles"),
            ("article_visibility", "articles"),
            ("article_types", "articles"),
            ("title_entities", "articles"),
            ("tag_entities", "articles"),
            ("articles", "article_types"),
            ("articles", "article_versions"),
        ),
    ),
    (
        {"article_versions": "author_id", "authors": "author_id"},
        (("article_versions", "authors"),),
    ),
    (
        {"article_visibility": "day_date", "dim_day": "day_desc"},
        (("article_visibility", "dim_day"),),
    ),
)


def _sum_if(value: Column, condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, value)))


def audit_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Summarize a table's null, duplicate and conflicting keys in one row. Conflict detection ignores `loaded_at`."""
    value_fields = [
        field for field in df.schema if field.name not in (*keys, "loaded_at")
    ]
    has_conflict = F.lit(False)
    if value_fields:
        df = df.withColumn("others", fingerprint(value_fields))
        has_conflict = F.min("others") != F.max("others")
    key_stats = df.groupBy(*keys).agg(
        F.count("*").alias("n"), has_conflict.alias("conflicts")
    )

    n = F.col("n")
    is_valid_key = F.least(F.lit(True), *[F.col(key).isNotNull() for key in keys])
    return key_stats.agg(
        F.lit(table_name).alias("table_name"),
        F.zeroifnull(F.sum(n)).alias("n_rows"),
        _sum_if(n, ~is_valid_key).alias("n_null_key_rows"),
        F.count_if(is_valid_key).alias("n_keys"),
        F.count_if(is_valid_key & (n > 1)).alias("n_repeated_keys"),
        F.count_if(is_valid_key & F.col("conflicts")).alias("n_conflicting_keys"),
        F.zeroifnull(F.max(F.when(is_valid_key, n))).alias("max_rows_per_key"),
    )


def source_key_audit(sources: Sources) -> DataFrame:
    """Run `audit_keys` on each table that the report reads."""
    return union_all(
        audit_keys(sources[name], name, keys) for name, keys in TABLE_KEYS.items()
    )


def _count_orphan_keys(
    sources: Sources, columns: Mapping[str, str], relations: Sequence[tuple[str, str]]
) -> DataFrame:
    """Check all foreign keys on one id type in a single shuffle, using each id's row count per table."""
    key_values = union_all(
        sources[name].select(
            F.col(column).alias("value"), F.lit(name).alias("table_name")
        )
        for name, column in columns.items()
    )
    counts = key_values.groupBy("value").agg(
        *[F.count_if(F.col("table_name") == name).alias(name) for name in columns]
    )

    def check(child: str, parent: str) -> Column:
        n = F.col(child)
        is_orphan = F.col("value").isNotNull() & (n > 0) & (F.col(parent) == 0)
        return F.struct(
            F.lit(child).alias("child_table"),
            F.lit(parent).alias("parent_table"),
            F.zeroifnull(F.sum(n)).alias("n_rows"),
            _sum_if(n, F.col("value").isNull()).alias("n_null_rows"),
            _sum_if(n, is_orphan).alias("n_orphan_rows"),
            F.count_if(is_orphan).alias("n_orphan_keys"),
        )

    return counts.agg(
        F.array(*[check(*relation) for relation in relations]).alias("checks")
    ).select(F.inline("checks"))


def orphan_audit(sources: Sources) -> DataFrame:
    """Count the child rows with no matching parent row for each foreign key relationship."""
    return union_all(
        _count_orphan_keys(sources, columns, relations)
        for columns, relations in FOREIGN_KEYS
    )


def version_column_profile(versions: DataFrame) -> DataFrame:
    """Profile each version column by load month: null, empty and distinct counts, and the top value's frequency."""

    def to_entry(field: StructField) -> Column:
        is_empty = (
            F.col(field.name) == ""
            if isinstance(field.dataType, StringType)
            else F.lit(False)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            value_token(field).alias("value"),
            is_empty.alias("is_empty"),
        )

    entries = [
        to_entry(field)
        for field in versions.schema
        if field.name not in ("id", "updated_at", "loaded_at")
    ]
    n = F.col("count")
    is_null = F.col("value").isNull()
    return (
        versions.select(
            F.trunc(F.to_date("loaded_at"), "month").alias("load_month"),
            F.inline(F.array(*entries)),
        )
        .groupBy("load_month", "column_name", "value", "is_empty")
        .count()
        .groupBy("load_month", "column_name")
        .agg(
            F.sum(n).alias("n_rows"),
            _sum_if(n, is_null).alias("n_null"),
            _sum_if(n, F.col("is_empty")).alias("n_empty"),
            F.count_if(~is_null).alias("n_distinct"),
            F.zeroifnull(F.max(F.when(~is_null, n))).alias("top_count"),
        )
    )


def current_state_mismatches(articles: DataFrame, versions: DataFrame) -> DataFrame:
    """Return articles whose current text differs from their latest versions, or that exist in only one table."""
    texts = (
        union_all(
            [
                articles,
                filter_dated_versions(versions).select(*articles.columns, "updated_at"),
            ]
        )
        .groupBy("id", "author_name", "title")
        .agg(
            F.max("updated_at").alias("updated_at"),
            F.bool_or(F.col("updated_at").isNull()).alias("is_current"),
        )
    )
    last_updated_at = F.max("updated_at")
    finding = (
        F.when(last_updated_at.isNull(), "no_history")
        .when(~F.bool_or("is_current"), "no_current_row")
        .when(
            ~last_updated_at.eqNullSafe(
                F.max(F.when(F.col("is_current"), F.col("updated_at")))
            ),
            "text_differs",
        )
    )
    findings = texts.groupBy("id").agg(
        finding.alias("finding"), last_updated_at.alias("last_updated_at")
    )
    return findings.where(F.col("finding").isNotNull())
