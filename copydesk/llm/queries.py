"""Queries that apply the corpus operators to a directory of tables: `documents`, `benchmark` and `pages`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copydesk.llm.corpus import null_to_empty, read_table
from copydesk.llm.decontamination import find_overlap
from copydesk.llm.languages import fit_filters, identify_languages
from copydesk.llm.mixing import plan_mix, ramp_schedules
from copydesk.llm.near_duplicates import find_clusters
from copydesk.llm.personal_data import find_personal_data
from copydesk.llm.quality import clean_lines
from copydesk.llm.sharding import HashRing, assign_shards
from copydesk.llm.span_candidates import BASE_RULES
from copydesk.llm.span_model import fit_span_model
from copydesk.llm.token_counts import count_tokens
from copydesk.llm.warc import audit_payloads, read_archive, write_archive
from copydesk.session import new_scratch_path


def token_counts(
    spark: SparkSession,
    source_dir: str,
    tokenizer: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of `limit` tokens."""
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    counts = count_tokens(read_table(spark, source_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matched item ids."""
    overlap = find_overlap(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archive_round_trip(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC bundles, read them back, and return the payload audit for each page."""
    archive_dir = archive_dir or new_scratch_path(spark, "archive")
    write_archive(read_table(spark, source_dir, "pages"), archive_dir)
    return audit_payloads(read_archive(spark, archive_dir))


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and cleaned-text digest after line-level filtering."""
    cleaned = clean_lines(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    summary_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    removal_cols = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "loss",
    ]
    return cleaned.select(
        *summary_cols, *removal_cols, F.sha2("clean_text", 256).alias("clean_sha256")
    )


def curriculum_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report per-document sampling for a budget equal to the corpus word count, with mean ramp weights of 5, 2, 1."""
    documents = read_table(spark, source_dir, "documents")
    report = plan_mix(documents, ramp_schedules(documents)).report()
    return report.withColumns(
        {"first_step": F.array_min("steps"), "last_step": F.array_max("steps")}
    ).drop("steps")


def personal_data_report(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Fit the span model on `labelled`, and return each document's spans with counts and a digest of its base spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_personal_data(documents, fit_span_model(labelled)).select(
        "doc_id",
        *[count_base_spans(rule.kind) for rule in BASE_RULES],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 20% holdout set (`held_out`) from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    filters = fit_filters(documents.where("NOT held_out"))
    return identify_languages(documents, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shard_assignments(
    spark: SparkSession, source_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot on a hash ring with no slack, so shard row counts differ by at most one."""
    text = null_to_empty("text")
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id",
        "text",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    balance_mode = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(documents, HashRing(n_shards))
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_mode, "shard", "slot", grown_shard
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the canonical document."""
    return find_clusters(read_table(spark, source_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )
