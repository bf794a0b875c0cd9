"""Shared helpers for the corpus operators: table reads, document keys, deduplication and bounded sampling."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, unless an operator specifies otherwise.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_write_order(df: DataFrame) -> Column | None:
    """Return a sort key that restores the write order of a Parquet table, or None for other sources.

    Spark scans the largest files first, so the order of a sorted table must be recovered from file metadata.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        # File numbers are padded to only five digits, so longer paths must sort later.
        sort_key = F.struct(
            F.length(metadata["file_path"]),
            metadata["file_path"],
            metadata["row_index"],
        )
        df.select(sort_key)
    except AnalysisException:
        return None
    return sort_key


def null_to_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def document_key(*extra_columns: str) -> Column:
    """Build a composite document key from `doc_id`, a hash of the text and `extra_columns`.

    The struct is never null and its null fields compare equal, so joins on it keep rows with a null ID and
    distinguish different texts that share an ID.
    """
    return F.struct(
        "doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash"), *extra_columns
    )


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select `key` and `text`, replacing null text with the empty string."""
    return documents.select(document_key().alias("key"), null_to_empty("text"))


def deduplicate_by_key(documents: DataFrame, key: Column) -> DataFrame:
    """Keep one row per `key`, with all its columns in the `row` struct. Ties are broken deterministically."""
    tie_breaker = F.to_json(F.col("row").withField("text", F.lit("")))
    # Keys read from a table have nullable fields. Cast now, as casting in a later join would add a shuffle.
    ((_, nullable_type),) = documents.select(key).dtypes
    keyed = documents.select(
        key.cast(nullable_type).alias("key"), F.struct("*").alias("row")
    )
    ranked = keyed.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy(tie_breaker))
    )
    return ranked.where("copy = 1").drop("copy")


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, *columns: Column | str) -> DataFrame:
    """Sample an expected `max_rows` rows by hashing `columns`, or keep all rows if there are at most `max_rows`."""
    return df.where(uniform_hash(F.lit("sample"), *columns) * df.count() < max_rows)
