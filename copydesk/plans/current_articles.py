"""Maintain a table with one row per article from batches of late-arriving, out-of-order edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.operators.joins import likely_matches
from copydesk.operators.ordering import get_latest_per_key
from copydesk.operators.versions import filter_dated_versions
from copydesk.sources.store import KeyedTable, Store

SCHEMA = (
    "id BIGINT, updated_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, author_name STRING, title STRING, "
    "visibility_aspects INT"
)
# Sort key for selecting the latest edit. It defines a total order, so the result is independent of batch order.
RECENCY_ORDER_COLUMNS = (
    "updated_at",
    "loaded_at",
    "title",
    "author_name",
    "visibility_aspects",
)


def current_articles(store: Store) -> KeyedTable:
    """Return the table of each article's latest edit, regardless of visibility."""
    return store.keyed_table("current_articles", SCHEMA, ["id"])


def upsert_edits(store: Store, edits: DataFrame) -> None:
    """Insert new articles and update existing rows with newer edits. Edits with a null `updated_at` are ignored."""
    table = current_articles(store)
    existing = likely_matches(table.read(), edits, ["id"])
    latest_edits = get_latest_per_key(
        filter_dated_versions(edits).select(*existing.columns),
        ["id"],
        RECENCY_ORDER_COLUMNS,
    )
    recency = F.struct(*RECENCY_ORDER_COLUMNS)
    joined = latest_edits.join(
        existing.select("id", recency.alias("stored")), "id", "left"
    )
    table.upsert(
        joined.where(F.col("stored").isNull() | (recency > F.col("stored"))).drop(
            "stored"
        )
    )
