"""Hot key detection and joins for skewed data.

Keys are identified by hash, so they must have the same type on both sides of a join.
Aggregations need no skew handling, as Spark partially aggregates each key before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from requestlake.operators.sizes import fits_broadcast

# Approximate row threshold for a hot key. No key outside the top 1,000 can exceed 0.1% of rows.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000

# Lower approximate threshold for isolating a key when full records are sorted by key.
BUSY_KEY_ROWS = 1_000

# Fraction of rows sampled to detect hot keys. It affects performance only, never results.
PROBE_SHARE = 0.01

_MIN_SALT_BUCKETS = 64


def hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample `df` and return its hot key hashes. Null keys count, as they also go to one task."""
    sampled = df.select(xxhash64(*keys).alias("key")).sample(PROBE_SHARE, seed=0)
    return _collect_hot_keys(sampled.groupBy("key").count(), HOT_KEY_ROWS * PROBE_SHARE)


def hot_among(counts: DataFrame, keys: Sequence[str], rows: str) -> list[int]:
    """Return hot key hashes without sampling, using the per-key `rows` column of `counts`."""
    return _collect_hot_keys(
        counts.select(xxhash64(*keys), rows).toDF("key", "count"), HOT_KEY_ROWS
    )


def is_hot_key(keys: Sequence[str], hot_hashes: list[int]) -> Column:
    """Check if a row's key hash is in `hot_hashes`, which may come from another DataFrame."""
    return xxhash64(*keys).isin(hot_hashes)


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with unskewed keys (safe to partition by key) and rows with skewed keys.

    Every row is in exactly one output, with all other rows of its key. Skewed keys are detected
    eagerly by scanning the keys of `df`, and each output then reads `df` again.
    """
    sampled = df.select(xxhash64(*keys).alias("key")).sample(PROBE_SHARE, seed=0)
    is_skewed = is_hot_key(
        keys,
        _collect_hot_keys(sampled.groupBy("key").count(), BUSY_KEY_ROWS * PROBE_SHARE),
    )
    return df.filter(~is_skewed), df.filter(is_skewed)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    get_hot_keys: Callable[[], list[int]] | None = None,
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to a `lookup` with at most one row per key.

    `how` is "inner", "left", "left_semi" or "left_anti". A lookup within the session's broadcast
    threshold is broadcast. Otherwise hot keys are salted, and their lookup rows are replicated to
    every salt bucket. The salt is derived from the input partition ID rather than a random value,
    so a retried task assigns each row to the same bucket.

    Hot keys are detected by scanning the join keys of `facts`. If those are expensive to compute,
    pass `get_hot_keys` as a cheaper way to get the `hot_keys` hashes.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    hot_hashes = get_hot_keys() if get_hot_keys else hot_keys(facts, keys)
    if not hot_hashes:
        return facts.join(lookup, list(keys), how)
    is_hot = is_hot_key(keys, hot_hashes)
    buckets = max(
        _MIN_SALT_BUCKETS,
        int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Make the salt column's name longer than any existing one to avoid a collision.
    salt = "_lane".ljust(1 + max(map(len, facts.columns + lookup.columns)), "_")
    salted = facts.withColumn(
        salt, when(is_hot, spark_partition_id() % buckets).otherwise(0)
    )
    max_salt = when(is_hot, buckets - 1).otherwise(0)
    replicated = lookup.withColumn(salt, explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [*keys, salt], how).drop(salt)


def skew_full_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join like `skew_join`, but as a full outer join.

    If the lookup can be broadcast, `facts` is not shuffled. Otherwise each side is shuffled once,
    except for rows with hot keys. Those use a broadcast join against their lookup rows, of which
    there are at most `MAX_HOT_KEYS`.
    """
    if fits_broadcast(lookup):
        return _broadcast_full_join(facts, lookup, key)
    hot_hashes = hot_keys(facts, [key])
    if not hot_hashes:
        return facts.join(lookup, key, "full")
    is_hot = is_hot_key([key], hot_hashes)
    unskewed = facts.filter(~is_hot).join(lookup.filter(~is_hot), key, "full")
    return unskewed.unionByName(
        _broadcast_full_join(facts.filter(is_hot), lookup.filter(is_hot), key)
    )


def _collect_hot_keys(counts: DataFrame, min_count: float) -> list[int]:
    hot_counts = counts.filter(col("count") >= min_count).orderBy(desc("count"))
    return [row["key"] for row in hot_counts.take(MAX_HOT_KEYS)]


def _broadcast_full_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Full outer join to a small lookup. Matched keys are a subset of it, so safe to broadcast."""
    matched_keys = (
        facts.select(key)
        .join(broadcast(lookup.select(key)), key, "left_semi")
        .distinct()
    )
    unmatched = lookup.join(broadcast(matched_keys), key, "left_anti")
    joined = facts.join(broadcast(lookup), key, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)
