"""Flag articles for which the entity detectors found a category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copydesk.functions.criteria import flag

CATEGORY_TYPE = "ARTICLE_CATEGORY"


def is_category() -> Column:
    return F.col("entity_type") == CATEGORY_TYPE


def union_detections(title_entities: DataFrame, tag_entities: DataFrame) -> DataFrame:
    """Union the output of both detectors, setting `in_title` or `in_tags` to 1 on category rows."""
    category_flag = flag(is_category())
    zero = F.lit(0)
    titles = title_entities.withColumns({"in_title": category_flag, "in_tags": zero})
    return titles.unionByName(
        tag_entities.withColumns({"in_title": zero, "in_tags": category_flag})
    )


def category_detected(
    articles: DataFrame, title_entities: DataFrame, tag_entities: DataFrame
) -> DataFrame:
    """Flag each article `id` by whether a category was detected in its title or tags."""
    entities = title_entities.unionByName(tag_entities)
    categorised_ids = entities.where(is_category()).select("article_id").distinct()
    return articles.join(
        categorised_ids, F.col("id") == F.col("article_id"), "left"
    ).select(
        "id", flag(F.col("article_id").isNotNull()).alias("article_category_detected")
    )
