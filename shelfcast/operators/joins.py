"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter built by ``split_by_bloom_filter``.
_FILTER_WORDS = 2**20


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, using null-safe equality.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits skewed partitions of
    the shuffle join. Skew handling applies only if both sides were shuffled for the join itself
    and nothing downstream relies on that partitioning, which rules out a join adjacent to an
    aggregation on the same keys. Joining on a single struct key always meets both conditions.
    """
    join_key = F.struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*keys)
    return (
        rows.withColumn("_key", join_key)
        .join(keyed_lookup_df, "_key", how)
        .drop("_key")
    )


def flag_matching_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``lookup_df``."""
    flagged_keys_df = _cast_join_keys(rows, lookup_df, keys).withColumn(
        flag_col, F.lit(True)
    )
    return join_lookup(rows, flagged_keys_df, keys).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def exclude_matching_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``lookup_df`` (left anti join)."""
    return join_lookup(rows, _cast_join_keys(rows, lookup_df, keys), keys, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``lookup_df``.

    ``rows`` is not shuffled: each lookup key sets one bit in a broadcast Bloom filter of bounded
    size. Only the possible matches need an exact check. The false positive rate is about 1.5% per
    million lookup keys.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS))
    bit_idx = key_hash.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_idx)
    cast_keys = (
        F.col(field.name).try_cast(field.dataType).alias(field.name)
        for field in rows[[*keys]].schema
    )
    bloom_filter_df = (
        lookup_df.select(*cast_keys)
        .groupBy(word_idx.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    joined_df = rows.join(
        F.broadcast(bloom_filter_df), word_idx == F.col("_word"), "left"
    )
    might_match = F.zeroifnull("_bits").bitwiseAND(mask) != 0
    return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def _cast_join_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``lookup_df``, cast to the key types of ``rows``.

    Keys that don't round-trip are dropped: '42' matches SKU 42, but '42.0' and '042' don't.
    """
    for key in keys:
        target_type = rows.schema[key].dataType
        source_type = lookup_df.schema[key].dataType
        if target_type != source_type:
            cast_key = F.col(key).try_cast(target_type)
            lookup_df = lookup_df.filter(
                cast_key.cast(source_type) == F.col(key)
            ).withColumn(key, cast_key)
    return lookup_df.select(*keys).distinct()
