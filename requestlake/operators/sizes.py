"""Broadcast and shuffle tuning from DataFrame size estimates, without triggering a Spark job."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from requestlake.session import default_settings

TASK_BYTES = 128 * 2**20

# Records are several times larger in a shuffle than in Parquet.
_SHUFFLE_GROWTH = 4

# Spark estimates a source of unknown size, such as a message queue, at exabytes.
_UNKNOWN_SIZE_BYTES = 2**50


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For stored data, this is the file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark puts the size of `df` within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimate_shuffle_partitions(*dfs: DataFrame) -> int:
    """Estimate the shuffle partitions for file-backed `dfs`, as a multiple of the core count."""
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    input_bytes = sum(
        size for size in map(estimated_bytes, dfs) if size < _UNKNOWN_SIZE_BYTES
    )
    return cores * max(
        1, math.ceil(input_bytes * _SHUFFLE_GROWTH / (cores * TASK_BYTES))
    )


def scoped_shuffle_partitions(*dfs: DataFrame) -> AbstractContextManager[None]:
    """Temporarily set the session's initial shuffle partitions from `estimate_shuffle_partitions`.

    Spark coalesces small partitions, but doesn't split those of an aggregation or an unskewed join.
    The count is never set below the session's `spark.sql.shuffle.partitions`.
    """
    spark = dfs[0].sparkSession
    num_partitions = max(
        estimate_shuffle_partitions(*dfs),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions
    }
    return default_settings(spark, settings)
