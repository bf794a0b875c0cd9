"""Gradient-boosted trees that classify candidate spans as PII or false positives, using format and context features."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copydesk.llm.corpus import bounded_sample, document_key, uniform_hash
from copydesk.llm.span_candidates import CANDIDATE_RULES, generate_candidate_spans
from copydesk.session import materialize, create_small_dataframe
from copydesk.sources.scratch import stored

# Keyword prefixes that indicate, in order: a secret, contact details, a personal account, a non-sensitive identifier.
CONTEXT_KEYWORDS = (
    ("api", "auth", "bearer", "credential", "key", "pass", "pwd", "secret", "token"),
    ("call", "contact", "fax", "mail", "mobile", "phone", "tel"),
    ("account", "card", "iban", "social", "ssn"),
    (
        "build",
        "checksum",
        "commit",
        "invoice",
        "isbn",
        "md5",
        "order",
        "serial",
        "sha",
        "total",
        "version",
    ),
)
# Formats: well-known access key prefixes, dates, UUIDs, dotted quads, decimals, SSNs and a leading plus sign.
FORMAT_PATTERNS = (
    r"^(?:AIza|AKIA|ASIA|eyJ|gh[opsu]_|sk[-_]|xox[abp]-)",
    r"^(?:(?:19|20)\d\d[.-]\d\d?[.-]\d\d?|\d\d?[.-]\d\d?[.-](?:19|20)\d\d)\b",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?:^| )\d{1,3}(?:\.\d{1,3}){3}(?: |$)",
    r"^\d+\.\d+$",
    r"^\d{3}-\d\d-\d{4}$",
    r"^\+",
)
CALIBRATION_FRACTION = 0.3
FIT_PARTITIONS = 4


@dataclass(frozen=True)
class SpanModel:
    scorer: PipelineModel
    """The GBT classifier, followed by an isotonic regression that calibrates its score into a probability."""
    thresholds: dict[str, float]
    """Minimum probability for accepting a candidate, by kind. Kinds without a threshold are always rejected."""

    def accepted(self, candidates: DataFrame) -> DataFrame:
        """Score the candidates, adding `probability` and a non-null `is_accepted` flag."""
        threshold_map = F.create_map(
            *[F.lit(item) for pair in self.thresholds.items() for item in pair]
        )
        scored = self.scorer.transform(
            candidates.withColumn("features", _build_feature_vector())
        )
        is_accepted = F.col("calibrated") >= F.try_element_at(
            threshold_map.cast("map<string, double>"), "kind"
        )
        return scored.select(
            *candidates.columns,
            F.col("calibrated").alias("probability"),
            F.coalesce(is_accepted, F.lit(False)).alias("is_accepted"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.scorer.save(f"{path}/scorer")
        thresholds = create_small_dataframe(
            spark, self.thresholds.items(), "kind string, threshold double"
        )
        thresholds.write.parquet(f"{path}/thresholds")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpanModel":
        return cls(
            PipelineModel.load(f"{path}/scorer"),
            dict(spark.read.parquet(f"{path}/thresholds").collect()),
        )


def fit_span_model(
    labelled: DataFrame,
    sample_rows: int = 20_000,
    min_precision: float = 0.98,
    n_trees: int = 16,
) -> SpanModel | None:
    """Train on `doc_id`, `text` and `spans`, an array with the `start` and `end` of every PII span in the text.

    Uses a deterministic sample of about `sample_rows` rows, or all rows if there are fewer. A candidate is positive if
    it exactly matches a labelled span, and negative if no labelled span contains it. The classifier is fitted on 70%
    of the rows. The rest are held out to calibrate it and to choose, for each kind, the lowest threshold of at least
    0.5 that meets `min_precision`. Returns None if either split lacks positive or negative examples.
    """
    examples = stored(
        _build_training_examples(
            materialize(bounded_sample(labelled, sample_rows, document_key()))
        )
    )
    if examples.select("calibrates", "label").distinct().count() < 4:
        return None
    examples = examples.coalesce(FIT_PARTITIONS)
    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=6, stepSize=0.3, minInstancesPerNode=3, seed=1
    )
    gbt_model = gbt.fit(examples.where("NOT calibrates"))
    held_out = gbt_model.transform(examples.where("calibrates"))
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="calibrated"
    )
    calibrator = isotonic.fit(held_out)

    score_window = Window.partitionBy("kind").orderBy(F.desc("calibrated"))
    thresholds = (
        calibrator.transform(held_out)
        .groupBy("kind", "calibrated")
        .agg(F.sum("label").alias("n_right"), F.count("*").alias("n_all"))
        .withColumn(
            "precision",
            F.sum("n_right").over(score_window) / F.sum("n_all").over(score_window),
        )
        .where((F.col("precision") >= min_precision) & (F.col("calibrated") >= 0.5))
        .groupBy("kind")
        .agg(F.min("calibrated"))
    )
    return SpanModel(PipelineModel([gbt_model, calibrator]), dict(thresholds.collect()))


def _build_training_examples(labelled: DataFrame) -> DataFrame:
    ground_truth = labelled.select(
        document_key().alias("key"), F.coalesce("spans", F.array()).alias("spans")
    )
    start, end = F.col("start"), F.col("end")
    is_exact_match = F.exists(
        "spans", lambda span: (span["start"] == start) & (span["end"] == end)
    )
    is_contained = F.exists(
        "spans", lambda span: (span["start"] <= start) & (span["end"] >= end)
    )
    return (
        generate_candidate_spans(labelled)
        .where(~F.col("is_base"))
        .join(ground_truth, "key")
        .where(is_exact_match | ~is_contained)
        .select(
            "kind",
            _build_feature_vector().alias("features"),
            is_exact_match.cast("double").alias("label"),
            (uniform_hash("key") < CALIBRATION_FRACTION).alias("calibrates"),
        )
    )


def _build_feature_vector() -> Column:
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    length = F.length(value)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(
            rf"(?i)(?<![a-z])(?:{'|'.join(keywords)})\w*\W+(?:(?:at|id|is|no|number|on)\W+)?$"
        )

    format_features = [
        *[
            F.col("kind") == kind
            for kind in dict.fromkeys(rule.kind for rule in CANDIDATE_RULES)
        ],
        *[value.rlike(pattern) for pattern in FORMAT_PATTERNS],
        *[
            count_matches(pattern)
            for pattern in (r"\d", " ", "-", r"\.", ":", r"[()\[\]]")
        ],
        *[
            count_matches(pattern) / length
            for pattern in (r"\d", "[A-Z]", "[a-z]", r"\p{XDigit}")
        ],
        F.col("checks_out"),
        length,
        F.size(F.array_distinct(F.split(value, ""))),
        F.length(F.regexp_extract(value, r"\d+", 0)),
        F.length(F.regexp_extract(value, r"(?<!\d)\d++$", 0)),
    ]
    context_features = [
        *[is_preceded_by(keywords) for keywords in CONTEXT_KEYWORDS],
        before.rlike(r"""[=:] ?["']?$"""),
        before.rlike(r"[\d)] $"),
        after.rlike(r"^ [\d(]"),
    ]
    features = [
        F.zeroifnull(feature.cast("double"))
        for feature in format_features + context_features
    ]
    return array_to_vector(F.array(*features))
