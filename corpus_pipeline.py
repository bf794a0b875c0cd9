"""Pipeline that turns raw documents into training shards.

Each stage consumes the previous stage's output. Results are written to shared storage as Parquet and read back, so
losing an executor recomputes at most part of one stage. Only the final stage's table is retained.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from copydesk.llm.corpus import read_table, get_write_order
from copydesk.llm.decontamination import drop_contaminated
from copydesk.llm.languages import drop_unidentified, fit_filters
from copydesk.llm.mixing import plan_mix, ramp_schedules
from copydesk.llm.near_duplicates import drop_near_duplicates
from copydesk.llm.sharding import assign_shards, write_shards
from copydesk.session import build_session
from copydesk.sources.scratch import ScratchTables, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled rows and drop documents that match no known language.

    Null, empty and letterless texts are always dropped. Unlabelled rows can be retained, and if no row has a label,
    nothing else is dropped.
    """
    return drop_unidentified(docs, fit_filters(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping one row with the smallest ID per cluster.

    Null texts are treated as empty.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap `benchmark` passages. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources with target weights 5, 2, 1, in curriculum order. A document appears at most three times.

    A null source is treated as its own source. Texts with no words are never sampled.
    """
    return plan_mix(docs, ramp_schedules(docs)).in_training_order()


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a `shard` (one of 16, balanced by row count) and a `slot` within it.

    Slots preserve the write order of `docs`, so every shard follows the curriculum. Rows not read directly from
    Parquet files have no write order and fall back to hash ring order.
    """
    return assign_shards(docs, order=get_write_order(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Extra columns are preserved, and empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchTables(spark) as scratch_tables:
        for stage in intermediate_stages:
            docs = scratch_tables.stored(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "sources", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.sources), args.output)


if __name__ == "__main__":
    main()
