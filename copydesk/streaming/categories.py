"""Streaming job over the output of the title and tag entity detectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.operators.categories import union_detections
from copydesk.streaming.runner import UpsertJob


class CategoryFlags(UpsertJob):
    """Track which detectors found a category, for each article reported by either detector."""

    name = "category_flags"
    schema = (
        "article_id BIGINT, in_title INT, in_tags INT, article_category_detected INT"
    )
    keys = ("article_id",)

    def changes(self) -> DataFrame:
        return (
            union_detections(
                self.arrivals.stream("title_entities"),
                self.arrivals.stream("tag_entities"),
            )
            .where(F.col("article_id").isNotNull())
            .groupBy("article_id")
            .agg(F.max("in_title").alias("in_title"), F.max("in_tags").alias("in_tags"))
            .withColumn("article_category_detected", F.greatest("in_title", "in_tags"))
        )
