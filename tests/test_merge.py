import random

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from requestlake.errors import AmbiguousMatchError
from requestlake.operators import changes
from requestlake.operators.merge import upsert, upsert_latest, upsert_unambiguous
from requestlake.operators.skew import skew_full_join, skew_join
from requestlake.operators.versions import latest_per_key
from requestlake.session import create_literal_df
from requestlake.storage.scratch import materialize
from tests.support import frame, get_executed_plan, record, rows, values

STATUS_COLUMNS = ("sr_number", "status")


def make_status_df(spark, *pairs):
    return frame(spark, [record(key, status=status) for key, status in pairs])


def test_upsert_updates_matched_and_inserts_unmatched_rows(spark):
    target_df = make_status_df(
        spark, ("A", "old"), ("A", "older"), ("B", "old"), (None, "old")
    )
    source_df = make_status_df(
        spark, ("A", None), ("C", "1"), ("C", "2"), (None, "1"), (None, "2")
    )
    assert rows(upsert(target_df, source_df), *STATUS_COLUMNS) == [
        (None, "1"),
        (None, "2"),
        (None, "old"),
        ("A", None),
        ("A", None),
        ("B", "old"),
        ("C", "1"),
        ("C", "2"),
    ]


def test_upsert_rejects_multiple_source_matches_even_if_identical(spark):
    target_df = make_status_df(spark, ("A", "old"))
    source_df = make_status_df(
        spark, ("A", "new"), ("A", "new"), ("B", "1"), ("B", "2"), (None, "1")
    )
    with pytest.raises(AmbiguousMatchError, match="2 source rows .* 'A'"):
        upsert(target_df, source_df)
    merged_df, ambiguous_df = upsert_unambiguous(target_df, source_df)
    assert rows(merged_df, *STATUS_COLUMNS) == [
        (None, "1"),
        ("A", "old"),
        ("B", "1"),
        ("B", "2"),
    ]
    assert values(ambiguous_df) == ["A", "A"]


def test_upsert_preserves_target_schema(spark):
    target_df = frame(spark, [record("A", ward="7")])
    source_df = (
        make_status_df(spark, ("A", "new")).drop("ward").withColumn("extra", lit(1))
    )
    merged_df = upsert(target_df, source_df)
    assert merged_df.columns == target_df.columns
    assert rows(merged_df, "status", "ward") == [("new", None)]


def test_upsert_latest_inserts_only_one_null_key_row(spark):
    source_df = make_status_df(spark, (None, "1"), (None, "2"), (None, "3"))
    merged_df = upsert_latest(make_status_df(spark, (None, "0")), source_df)
    assert rows(merged_df, *STATUS_COLUMNS) == [(None, "0"), (None, "3")]


@pytest.mark.parametrize(
    ("guard", "kept"), [(False, []), (True, ["newer", "newer than null"])]
)
def test_stale_updates_are_skipped_only_with_version_guard(spark, guard, kept):
    target_rows = [("A", "3", "newer"), ("A", "2", "tied"), ("A", None, "undated")]
    target_rows += [("B", "1", "newer than null"), ("B", None, "both null")]
    target_df = frame(
        spark,
        [record(key, version, status=label) for key, version, label in target_rows],
    )
    merged_df = upsert_latest(
        target_df, frame(spark, [record("A", "2"), record("B", None)]), guard=guard
    )
    assert merged_df.count() == len(target_rows)
    assert values(merged_df.dropna(subset="status"), "status") == kept


def test_guarded_upserts_are_idempotent_and_independent_of_batching(spark):
    rng = random.Random(0)
    records = [
        record(rng.choice("ABCDEFG"), f"{n:03d}") for n in rng.sample(range(999), 60)
    ]
    target_df = frame(spark, [])
    for batch in (records[40:], records[:25], records[25:40], records[:25]):
        target_df = materialize(
            upsert_latest(target_df, frame(spark, batch), guard=True)
        )
    assert rows(target_df) == rows(latest_per_key(frame(spark, records)))


def test_detects_and_applies_inserts_updates_and_deletes(spark):
    target_rows = [("gone", "x"), ("other", "x"), ("same", None), ("set", None)]
    target_df = make_status_df(spark, *target_rows).select(*STATUS_COLUMNS)
    batch_df = make_status_df(
        spark, ("gone", "-"), ("never", "-"), ("new", "x"), ("same", None), ("set", "x")
    )
    changes_df = changes.find_changes(
        target_df, batch_df, ~col("status").eqNullSafe("-")
    )
    assert rows(changes.describe_changes(changes_df)) == [
        ("delete", "gone", "x"),
        ("insert", "new", "x"),
        ("update", "set", "x"),
    ]
    assert values(changes.apply_changes(target_df, changes_df)) == [
        "new",
        "other",
        "same",
        "set",
    ]
    assert rows(changes.weighted_rows(changes_df).groupBy("status").sum()) == [
        (None, -1),
        ("x", 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, as_if_large, how):
    keys = ["hot", "hot", "lonely", None] * 30 + ["cold", "unmatched"]
    facts_df = create_literal_df(spark, enumerate(keys), "id int, key string")
    lookup_rows = [("hot", 1), ("cold", 2), (None, 3), ("idle", 4)]
    lookup_df = create_literal_df(spark, lookup_rows, "key string, n int")
    assert rows(skew_join(facts_df, lookup_df, ["key"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("copies", [1, 30])
def test_skew_full_join_matches_standard_join(spark, as_if_large, copies):
    keys = ["hot", "hot", "lonely", None] * copies + ["cold", "unmatched"]
    facts_df = create_literal_df(spark, enumerate(keys), "id int, key string")
    lookup_rows = [("hot", 1), ("cold", 2), (None, 3), ("idle", 4)]
    lookup_df = create_literal_df(spark, lookup_rows, "key string, n int")
    assert rows(skew_full_join(facts_df, lookup_df, "key")) == rows(
        facts_df.join(lookup_df, "key", "full")
    )


def test_upsert_keeps_hot_key_rows_in_their_input_partitions(spark, as_if_large):
    target_df = spark.range(0, 900, numPartitions=9).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "0 AS v"
    )
    source_df = create_literal_df(spark, [(0, 1), (1, 1), (-1, 1)], "k long, v int")
    merged_df = materialize(upsert_latest(target_df, source_df, "k", "v"))
    assert rows(merged_df.groupBy("v").count()) == [(0, 599), (1, 302)]
    assert (
        merged_df.filter("k = 0").select("_metadata.file_name").distinct().count() == 9
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(0, 6400, numPartitions=64).withColumn(
        "key", expr("sign(id)")
    )
    joined_df = skew_join(
        facts_df, create_literal_df(spark, [(1.0,)], "key double"), ["key"], "left"
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(partition_sizes) < 6400 / 4
