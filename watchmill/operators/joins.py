"""Joins that keep partitions balanced when the join keys are skewed.

Only ``split_by_bloom_filter`` forces a broadcast, and its filter is bounded in size. Otherwise Spark broadcasts
a side that is below the broadcast threshold, or shuffles both and lets adaptive execution split skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.operators.frames import get_shuffle_parallelism

# The Bloom filter has at most 2 ** 20 64-bit words, and each key sets three bits in one word.
_SIEVE_ADDRESS_BITS = 20
_BITS_PER_KEY = 3


def skew_aware_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``table`` on the shared columns ``keys``.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not
    the case for a table just grouped by the join keys. Wrapping one key in a no-op expression
    forces Spark to reshuffle the grouped rows.
    """
    return rows.join(
        table.withColumn(keys[-1], F.greatest(keys[-1], keys[-1])), list(keys), how
    )


def order_keys_ids_first(keys: Sequence[str]) -> list[str]:
    """Return the keys with ID columns first. Spark sorts fastest when the first column distinguishes the rows."""
    return sorted(keys, key=lambda name: not name.endswith("_id"))


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join of ``rows``. Use when both sides grow with the input.

    Spark estimates table size from compressed files and assumes that ``explode`` does not increase it.
    Broadcasting would collect many times the estimated size on the driver, for all joins in a plan at once.
    """
    return rows.hint("merge")


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``right``. Both sides may contain duplicate keys."""
    return skew_aware_join(rows, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``right``. Keys containing a null never match."""
    return skew_aware_join(rows, right.select(*keys).distinct(), keys, "left_anti")


def with_match_flag(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that flags rows whose key exists in ``table``, which must have unique keys."""
    joined = skew_aware_join(rows, table.select(*keys, F.lit(True).alias(name)), keys)
    return joined.withColumn(name, F.col(name).isNotNull())


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys_df`` and definite non-matches.

    The comparison is null-safe and uses the columns of ``keys_df``. Use this before an exact join of
    wide rows so that only possible matches are shuffled. The keys are stored in a blocked Bloom filter
    (Putze, Sanders and Singler, 2007). The false positive rate is about 1 in 15 with ten million keys.
    A few hundred million keys saturate the filter, which removes the benefit but never causes false negatives.
    """
    word_index, mask = _bloom_word_and_mask(
        [keys_df[name].try_cast(rows.schema[name].dataType) for name in keys_df.columns]
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    word_index, mask = _bloom_word_and_mask([rows[name] for name in keys_df.columns])
    might_match = (bloom_filter["word"] == word_index) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def _bloom_word_and_mask(key: Sequence[Column]) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    key_hash, mask = F.xxhash64(*key), F.lit(0)
    for i in range(_BITS_PER_KEY):
        position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )
    return F.shiftrightunsigned(key_hash, 64 - _SIEVE_ADDRESS_BITS), mask


def salted_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 100
) -> DataFrame:
    """Perform a many-to-many inner join using salted keys.

    Spark detects skew from a partition's input size, so it misses keys with few input rows but a large output.
    Each key's ``rows`` are hashed into salt buckets of about ``rows_per_salt`` rows, and the matching rows
    of ``right`` are replicated for each salt. A rare key has a single salt, so it is not replicated.
    """
    salt_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_lots")
    )
    salted = skew_aware_join(rows, salt_counts, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), F.col("_lots")) + 1
    )
    replicated = skew_aware_join(right, salt_counts, keys, "inner").withColumn(
        "_salt", F.explode(F.sequence(F.lit(1), "_lots"))
    )
    salted_keys = [*keys, "_salt"]
    salted, replicated = (
        side.drop("_lots").repartition(
            get_shuffle_parallelism(rows.sparkSession), *salted_keys
        )
        for side in (salted, replicated)
    )
    return disable_broadcast(salted).join(replicated, salted_keys).drop("_salt")
