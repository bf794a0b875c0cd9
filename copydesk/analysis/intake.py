"""Source ingestion summary: daily row counts after type casting, or the reason a table was rejected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.operators.joins import union_all
from copydesk.session import create_small_dataframe
from copydesk.sources.conforming import MissingColumnError
from copydesk.sources.tables import ARTICLE_ID_COLUMNS, Sources

INTAKE_SCHEMA = (
    "table_name STRING, own_day DATE, status STRING, n_rows BIGINT, n_articles BIGINT, "
    "last_updated_at TIMESTAMP_NTZ, missing_column STRING"
)


def summarize_source_intake(
    sources: Sources, table_names: Sequence[str] = tuple(ARTICLE_ID_COLUMNS)
) -> DataFrame:
    """Return a `loaded` row per table and event date, or one `refused` row naming the table's missing column."""
    summaries, rejected_rows = [], []
    for table_name in table_names:
        try:
            summaries.append(_summarize_by_event_date(sources[table_name], table_name))
        except MissingColumnError as error:
            rejected_rows.append(
                (table_name, None, "refused", None, None, None, error.column)
            )
    return union_all(
        [
            create_small_dataframe(sources.spark, rejected_rows, INTAKE_SCHEMA),
            *summaries,
        ]
    )


def _summarize_by_event_date(df: DataFrame, table_name: str) -> DataFrame:
    updated_at = (
        F.col("updated_at")
        if "updated_at" in df.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    event_date = (
        F.col("day_date") if "day_date" in df.columns else F.to_date(updated_at)
    )
    return df.groupBy(
        F.lit(table_name).alias("table_name"), event_date.alias("own_day")
    ).agg(
        F.lit("loaded").alias("status"),
        F.count("*").alias("n_rows"),
        F.count_distinct(ARTICLE_ID_COLUMNS[table_name]).alias("n_articles"),
        F.max(updated_at).alias("last_updated_at"),
    )
