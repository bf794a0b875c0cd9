"""The eight completeness criteria and the completeness score. Flags are 1 or 0, never null."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from copydesk.functions.text import text_length

# Inclusive length bounds in code points, and the placement code of the front page.
BODY_LENGTH_RANGE = (3_000, 15_000)
TITLE_LENGTH_RANGE = (1, 120)
FRONT_PAGE = 5

# The criteria and their requirements, in report column order.
DESCRIPTIONS = {
    "is_reasonable_length": "have a body of {:,} to {:,} characters without markup".format(
        *BODY_LENGTH_RANGE
    ),
    "is_display_friendly_title": "have a title of {} to {} characters".format(
        *TITLE_LENGTH_RANGE
    ),
    "author_bio_shown": "come with a biography of their author",
    "is_mobile_friendly": "use a format that fits a phone",
    "is_featured": "are placed on the front page",
    "reader_rating_shown": "carry a rating by readers",
    "no_duplicates": "share their byline and title with nothing else shown on their last visible day",
    "article_category_detected": "were given a category from their title or their tags",
}
CRITERIA = tuple(DESCRIPTIONS)
VERSION_CRITERIA = (
    "is_reasonable_length",
    "is_display_friendly_title",
    "is_mobile_friendly",
    "reader_rating_shown",
    "is_featured",
)
MAX_SCORE = len(CRITERIA)

# Collection route labels for known, null and unmapped source codes.
SOURCE_LABELS = {"PC": "Premium Customer", "cr": "Crawled"}
UNKNOWN_SOURCE = "unknown"
OTHER_SOURCE = "other"
ROUTES = tuple(sorted([*SOURCE_LABELS.values(), UNKNOWN_SOURCE, OTHER_SOURCE]))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def in_range(length: Column, bounds: tuple[int, int]) -> Column:
    """Flag a length within inclusive bounds. Unlike `Column.between`, this evaluates `length` only once."""
    return flag(F.call_function("between", length, *map(F.lit, bounds)))


def is_reasonable_length(content: Column) -> Column:
    # Cleaning only shortens a body, so skip it when the byte length is already below the minimum.
    return in_range(
        F.when(F.octet_length(content) >= BODY_LENGTH_RANGE[0], text_length(content)),
        BODY_LENGTH_RANGE,
    )


def is_display_friendly_title(title: Column) -> Column:
    return in_range(F.length(title), TITLE_LENGTH_RANGE)


def is_mobile_friendly(is_gframe: Column) -> Column:
    return flag(is_gframe == 0)


def reader_rating_shown(rating: Column) -> Column:
    return flag(rating.isNotNull())


def is_featured(prominence: Column) -> Column:
    return flag(prominence == FRONT_PAGE)


def version_criteria() -> dict[str, Column]:
    """Return the five flags that can be computed from a single change history row."""
    return {
        "is_reasonable_length": is_reasonable_length(F.col("content")),
        "is_display_friendly_title": is_display_friendly_title(F.col("title")),
        "is_mobile_friendly": is_mobile_friendly(F.col("is_gframe")),
        "reader_rating_shown": reader_rating_shown(F.col("rating")),
        "is_featured": is_featured(F.col("prominence")),
    }


def article_source(source: Column) -> Column:
    """Map a source code to its collection route label, or to null if the code is unmapped."""
    label = F.when(source.isNull(), UNKNOWN_SOURCE)
    for code, name in SOURCE_LABELS.items():
        label = label.when(source == code, name)
    return label


def route(source_label: Column | str) -> Column:
    """Default a null source label to `OTHER_SOURCE`, so reports always show one of `ROUTES`."""
    return F.coalesce(source_label, F.lit(OTHER_SOURCE))


def completeness_score() -> Column:
    """Count the criteria that a row meets."""
    return reduce(operator.add, map(F.col, CRITERIA))


def failed_criteria() -> Column:
    """Return the names of the criteria that a row fails, as an alphabetically sorted array."""
    return F.array_compact(
        F.array(*[F.when(F.col(name) == 0, name) for name in sorted(CRITERIA)])
    )


def unpivot_criteria(
    measures: Callable[[str], dict[str, Column]], names: Sequence[str] = CRITERIA
) -> Column:
    """Unpivot to one row per criterion, with its name in `criterion` and the columns returned by `measures`."""
    structs = [
        F.struct(
            F.lit(name).alias("criterion"),
            *[value.alias(column) for column, value in measures(name).items()],
        )
        for name in names
    ]
    return F.inline(F.array(*structs))
