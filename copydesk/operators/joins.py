"""Join helpers for skewed data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Both are powers of two. A full Bloom filter has 16 MiB of bits and takes 80 MiB as a broadcast hash table.
FILTER_WORDS = 1 << 21
SALTS = 1 << 8
BITS_PER_KEY = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys. Types must agree, or equal values would hash differently and silently fail to match."""
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"The join key {key} must have the same type on both sides")
    return F.xxhash64(*keys)


def join_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key in `rows` across tasks.

    Spark only splits a skewed join if both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning. A lookup aggregated on the join keys, or a downstream aggregation, silently disables
    this. Adding a hash of the keys to the join gives it a partitioning that no adjacent operator shares, and lets
    it sort long string keys by an eight-byte value.
    """
    hash_col = unique_column_name(rows, "key_hash")
    key_hash = _key_hash(rows, lookup, keys)
    return (
        rows.withColumn(hash_col, key_hash)
        .join(lookup.withColumn(hash_col, key_hash), [hash_col, *keys], how)
        .drop(hash_col)
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys`, without shuffling a whole group to one task.

    Rows are salted by the `salt_by` column. Aggregates are computed first and joined back on only the salts present
    in each group, so small groups are not needlessly replicated and large ones are spread over all salts. Rows with
    a null key, and groups whose aggregates fail `having`, are dropped.
    """
    salted = rows.withColumn("salt", F.xxhash64(salt_by).bitwiseAND(SALTS - 1))
    groups = (
        salted.groupBy(*keys)
        .agg(*aggregates, F.collect_set("salt").alias("salt"))
        .where(having)
    )
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def likely_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys may occur in `others`, with no false negatives and without shuffling `rows`.

    `others` is reduced to a Bloom filter of at most `FILTER_WORDS` rows. The false positive rate is about 1% at ten
    million keys and over 50% at a hundred million, so this is only a prefilter and an exact join must follow.
    """
    return _join_bloom_filter(rows, others, keys, "left_semi")


def definite_non_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the complement of `likely_matches`, also without a shuffle. No returned key occurs in `others`."""
    return _join_bloom_filter(rows, others, keys, "left_anti")


def _join_bloom_filter(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = _key_hash(rows, others, keys)
    word_index = key_hash.bitwiseAND(FILTER_WORDS - 1)
    bit_positions = [
        F.shiftrightunsigned(key_hash, 58 - 6 * i).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    # Only the lowest six bits of the shift distance are used.
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ],
    )
    bloom_filter = others.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    might_contain = (word_index == F.col("bloom_word")) & (
        mask.bitwiseAND(F.bitwise_not("bloom_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `others`.

    Spark may push a native anti join below the aggregation that deduplicated `rows`, where the keys are still skewed.
    A left join with a null filter avoids that pushdown.
    """
    joined = rows.join(
        others.select(*keys, F.lit(True).alias("is_matched")), list(keys), "left"
    )
    return joined.where(F.col("is_matched").isNull()).select(*rows.columns)
