"""Extract version facts from the change history and look up the version that was live on a given day.

Article bodies account for nearly all of the history's size. They are reduced to facts in the scan task, so only
the facts are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copydesk.functions.criteria import (
    BODY_LENGTH_RANGE,
    VERSION_CRITERIA,
    article_source,
    version_criteria,
    in_range,
)
from copydesk.functions.dates import day_literal
from copydesk.functions.text import duplicate_key, text_length
from copydesk.operators.joins import join_hot_keys, likely_matches, union_all
from copydesk.operators.ordering import previous, scan_in_order
from copydesk.periods import Span

VERSION_KEY = ("id", "updated_at")
STATUS_TIME_COLUMN = "date_last_article_status"
FACTS_SCHEMA = ", ".join(
    [
        "id BIGINT, updated_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, visibility_aspects INT, author_id BIGINT",
        "article_source STRING, dup_check STRING",
        *[f"{name} INT" for name in VERSION_CRITERIA],
    ]
)


def is_visible() -> Column:
    """Return a predicate for versions visible to readers. Nonzero codes mark drafts and takedowns."""
    return F.col("visibility_aspects").eqNullSafe(0)


def filter_dated_versions(versions: DataFrame) -> DataFrame:
    return versions.where(F.col("updated_at").isNotNull())


def filter_visible_versions(versions: DataFrame) -> DataFrame:
    """Return the versions that were visible to readers and have a non-null `updated_at`."""
    return filter_dated_versions(versions).where(is_visible())


def _build_label_columns() -> dict[str, Column]:
    return {
        "article_source": article_source(F.col("source")),
        "dup_check": duplicate_key(),
    }


def extract_version_facts(versions: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each version's scoring facts and `passthrough_columns`, without the article body.

    Input that already contains the facts is returned unchanged, so stored facts can replace the change history.
    """
    if set(VERSION_CRITERIA) <= set(versions.columns):
        return versions
    facts = {**_build_label_columns(), **version_criteria()}
    base_columns = ["id", "updated_at", "loaded_at", "visibility_aspects", "author_id"]
    return versions.select(
        *base_columns,
        *[fact.alias(name) for name, fact in facts.items()],
        *passthrough_columns,
    )


def version_flags(versions: DataFrame) -> DataFrame:
    """Return each version's cleaned body length, five version criteria, source label and duplicate key."""
    length_criteria = {
        "is_reasonable_length": in_range(F.col("text_length"), BODY_LENGTH_RANGE)
    }
    columns = {**version_criteria(), **length_criteria, **_build_label_columns()}
    with_length = versions.withColumn("text_length", text_length("content"))
    return with_length.withColumns(columns).select(
        "id", "updated_at", "text_length", *columns
    )


def merge_tied_states(flags: DataFrame) -> DataFrame:
    """Aggregate to one row per `id` and `updated_at`, setting each version criterion if any tied row meets it."""
    return flags.groupBy("id", "updated_at").agg(
        *[F.max(name).alias(name) for name in VERSION_CRITERIA]
    )


def get_visible_states(versions: DataFrame) -> DataFrame:
    """Return the five version criteria per article and edit timestamp, for visible versions only."""
    return merge_tied_states(extract_version_facts(filter_visible_versions(versions)))


def get_state_changes(states: DataFrame) -> DataFrame:
    """Add the previous state's timestamp and flags as the struct `before`, dropping each article's first state."""
    previous_state = previous(F.struct("updated_at", *VERSION_CRITERIA))
    return scan_in_order(states, "id", "updated_at", before=previous_state).where(
        F.col("before").isNotNull()
    )


def last_status_asof(
    versions: DataFrame, article_days: DataFrame, day_column: str, span: Span
) -> DataFrame:
    """Add the timestamp of each article's latest visible version on or before `day_column`, a day within the span.

    The lookback is unbounded; rows with no such version are dropped. Edits are pre-aggregated to the last per day,
    with dates before the span clamped to its start. Each article's window partition therefore has at most two rows
    per day of the span, regardless of edit volume, and a single pass resolves all of its days.
    """
    edit_day = F.greatest(F.to_date("updated_at"), day_literal(span.start))
    last_edits = (
        versions.where(is_visible() & span.reaches())
        .groupBy(F.col("id").alias("article_id"), edit_day.alias(day_column))
        .agg(F.max("updated_at").alias("edited_at"))
    )
    asof_window = Window.partitionBy("article_id").orderBy(day_column)
    return (
        union_all([article_days, last_edits])
        .where(F.col("article_id").isNotNull())
        .withColumn(STATUS_TIME_COLUMN, F.max("edited_at").over(asof_window))
        .where(F.col("edited_at").isNull() & F.col(STATUS_TIME_COLUMN).isNotNull())
        .drop("edited_at")
    )


def join_versions_at_status(
    versions: DataFrame,
    status: DataFrame,
    span: Span,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to the versions and join the distinct results to `status` on article and timestamp.

    A span needs only a small part of a multi-year history. Most other rows are filtered at the scan, before `transform`.
    `status` is read twice, so it should be a table or a checkpoint.
    """
    keyed_status = status.withColumnsRenamed(
        {"article_id": "id", STATUS_TIME_COLUMN: "updated_at"}
    )
    candidates = likely_matches(
        versions.where(span.reaches()), keyed_status, VERSION_KEY
    )
    joined = join_hot_keys(transform(candidates).distinct(), keyed_status, VERSION_KEY)
    return joined.withColumnsRenamed(
        {"id": "article_id", "updated_at": "date_last_status"}
    )
