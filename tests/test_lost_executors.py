"""Tests that operators return the same results after executor loss.

Spark reruns the lost tasks and combines their output with the surviving shuffle files. This is only
correct if partitioning is deterministic, which is at risk when rows are salted by input partition.
"""

from collections import Counter

import pytest

from requestlake.operators.cleaning import current_requests, rejected_records
from requestlake.operators.merge import upsert_latest
from requestlake.operators.skew import skew_join
from requestlake.storage.scratch import materialize
from tests.support import frame, record

OPERATORS = {
    "silver": current_requests,
    "rejects": rejected_records,
    "merge": lambda df: upsert_latest(df, df.filter("ward < '2'")),
    "join": lambda df: skew_join(
        df, df.groupBy("sr_number").count(), ["sr_number"], "left"
    ),
}


def lose_every_other_shuffle_file(spark, after: int) -> int:
    """Unregister every other map output for shuffle IDs above `after` and return the count."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    lost_outputs = [
        (shuffle_id, map_index)
        for shuffle_id in range(after + 1, next_shuffle_id(spark))
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2)
    ]
    for shuffle_id, map_index in lost_outputs:
        tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
    return len(lost_outputs)


def next_shuffle_id(spark) -> int:
    return spark._jsc.sc().newShuffleId()


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_losing_half_of_shuffle_files(
    spark, as_if_large, name
):
    keys = [key for n in range(100) for key in ("hot", f"R{n % 70}", None)]
    records = [record(key, str(n % 7), ward=str(n % 11)) for n, key in enumerate(keys)]
    result_df = OPERATORS[name](materialize(frame(spark, records)))
    baseline_shuffle_id = next_shuffle_id(spark)
    expected = Counter(result_df.collect())

    assert lose_every_other_shuffle_file(spark, after=baseline_shuffle_id) > 0
    assert Counter(result_df.collect()) == expected
