"""Ingest raw visibility log deliveries with type conversion, quarantine and an idempotent merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.functions.text import null_to_empty
from copydesk.operators.calendar import calendar_days, day_pruning_predicate
from copydesk.operators.joins import anti_join
from copydesk.session import run_concurrently
from copydesk.sources import files
from copydesk.sources.schemas import SCHEMAS
from copydesk.sources.store import LogTable, Store, append_parquet

ACCEPTED = "accepted"
DAY_FORMAT = "yyyy-MM-dd"


class MalformedDayError(ValueError):
    """Raised when a strict load encounters an invalid date."""


def classify_delivery(delivery: DataFrame, dim_day: DataFrame) -> DataFrame:
    """Add a validation `status` to each row, and `day_date` where `day_text` starts with a calendar date.

    The text is matched against formatted calendar dates rather than parsed, so malformed values are never coerced.
    """
    date_lookup = calendar_days(dim_day).select(
        "day_date", F.date_format("day_date", DAY_FORMAT).alias("spelling")
    )
    status = (
        F.when(F.col("article_id").isNull(), "no_article")
        .when(null_to_empty("day_text") == "", "no_day")
        .when(F.col("day_date").isNull(), "bad_day")
        .otherwise(ACCEPTED)
    )
    join_condition = F.substring("day_text", 1, len(DAY_FORMAT)) == F.col("spelling")
    return (
        delivery.join(F.broadcast(date_lookup), join_condition, "left")
        .drop("spelling")
        .withColumn("status", status)
    )


def validate_delivery(
    delivery: DataFrame, dim_day: DataFrame, store: Store, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split a delivery into accepted and quarantined rows, then write and return both tables.

    With `strict`, a non-empty but invalid `day_text` raises `MalformedDayError` before anything is written.
    """
    classified = classify_delivery(delivery, dim_day)
    if strict:
        malformed = classified.where(
            (F.col("day_text") != "") & F.col("day_date").isNull()
        ).first()
        if malformed:
            raise MalformedDayError(
                f"The delivery holds a day that cannot be read: {malformed.day_text!r}"
            )
    is_accepted = F.col("status") == ACCEPTED
    accepted, quarantined = run_concurrently(
        store.spark,
        lambda: store.table("delivery_accepted").replace(classified.where(is_accepted)),
        lambda: store.table("delivery_quarantine").replace(
            classified.where(~is_accepted)
        ),
    )
    return accepted, quarantined


class VisibleDaysTable:
    """The deduplicated visibility table: one row per article and day, stored as plain Parquet partitioned by day."""

    NAME = "visible_days"

    def __init__(self, store: Store) -> None:
        self.store = store

    def read(self) -> DataFrame:
        return self.store.read_folder(self.NAME, "article_id BIGINT, day_date DATE")

    def insert_absent(self, df: DataFrame) -> None:
        """Insert (article, day) pairs missing from the table, reading only the partitions for days in `df`.

        Existing files are never modified. Missing pairs are determined from the data files themselves, so a retry
        completes an interrupted insert and is a no-op after a successful one.
        """
        pairs = df.select("article_id", "day_date").dropna()
        new_pairs = pairs.distinct()
        if files.exists(self.store.spark, self.store.path(self.NAME)):
            new_pairs = anti_join(
                new_pairs,
                self.read().where(day_pruning_predicate(pairs)),
                pairs.columns,
            )
        # Rebalancing coalesces a small day partition into one file and splits a large one across several.
        append_parquet(
            new_pairs.hint("rebalance", "day_date"),
            self.store.path(self.NAME),
            "day_date",
        )


def visibility_log(store: Store) -> LogTable:
    """Return the raw visibility log, including duplicates and nulls, stored as named increments partitioned by day."""
    return store.log_table(
        "visibility_log", SCHEMAS["article_visibility"], F.col("day_date")
    )
