"""Personal data (PII) detection and redaction: generate candidate spans, score them with a model, resolve overlaps.

Texts are scanned once and only the spans are shuffled. Spans from duplicate rows are shuffled once per task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copydesk.llm.corpus import document_key
from copydesk.llm.span_candidates import KINDS, generate_candidate_spans
from copydesk.llm.span_model import SpanModel
from copydesk.operators.joins import unique_column_name


def find_personal_data(documents: DataFrame, model: SpanModel | None) -> DataFrame:
    """Return each `doc_id` with its `spans` (`kind`, `start`, `end`, `is_base`), in `KINDS` order and then by start.

    Offsets are in code points, and `end` is exclusive. Spans from the base rules are always kept, even if they overlap.
    If a model is given, it adds the candidates that meet their threshold and are not contained in another span. Ties
    between spans with identical offsets prefer a base span, then the higher probability, then the earlier kind.

    Null text is treated as empty and has no spans. Long texts are scanned in full, in linear time. Rows are
    deduplicated on `doc_id` and `text`, and null is a valid id. Other columns are ignored. Empty input produces an
    empty result.
    """
    return _detect_spans(documents, model).select("key.doc_id", "spans")


def redact(documents: DataFrame, model: SpanModel | None) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null texts, duplicate rows and all other columns
    are preserved.
    """
    key_col = unique_column_name(documents, "key")
    spans_col = unique_column_name(documents, "spans")
    detections = (
        _detect_spans(documents, model)
        .where(F.size("spans") > 0)
        .toDF(key_col, spans_col)
    )
    joined = documents.join(detections, document_key() == F.col(key_col), "left")
    return joined.withColumn(
        "text", F.coalesce(_mask_spans(F.col("text"), F.col(spans_col)), "text")
    ).drop(key_col, spans_col)


def _detect_spans(documents: DataFrame, model: SpanModel | None) -> DataFrame:
    candidates = generate_candidate_spans(documents)
    default_scores = {"probability": F.lit(0.0), "is_accepted": F.lit(False)}
    scored = (
        model.accepted(candidates) if model else candidates.withColumns(default_scores)
    )
    kind_rank = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    span_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), F.desc("is_base"), F.desc("probability"), kind_rank
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    should_keep = F.col("is_base") | (F.col("end") > F.zeroifnull("reach_before"))
    span = F.struct(
        kind_rank, F.struct("kind", "start", "end", "is_base").alias("span")
    )
    return (
        scored.where(F.col("kind").isNull() | F.col("is_base") | F.col("is_accepted"))
        .select("key", "kind", "start", "end", "is_base", "probability")
        .distinct()
        .withColumn("reach_before", max_previous_end)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.when(should_keep, span)))["span"].alias(
                "spans"
            )
        )
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def mask_span(acc: Column, span: Column) -> Column:
        pos = acc["at"]
        chunk = F.concat(
            F.substring(text, pos + 1, span["start"] - pos),
            F.upper(F.format_string("[%s]", span["kind"])),
        )
        redacted = F.concat(
            acc["done"], F.when(span["start"] >= pos, chunk).otherwise("")
        )
        return F.struct(
            redacted.alias("done"), F.greatest(pos, span["end"]).alias("at")
        )

    sorted_spans = F.array_sort(
        spans, lambda left, right: F.signum(left["start"] - right["start"]).cast("int")
    )
    initial = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(
        sorted_spans,
        initial,
        mask_span,
        lambda acc: F.concat(acc["done"], F.substr(text, acc["at"] + 1)),
    )
