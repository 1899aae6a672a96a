import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, expr, input_file_name, sha2, unhex

from requestlake.storage import scratch, tables
from requestlake.storage.location import Location, TaskLocation, for_each_file
from requestlake.storage.tables import Layer, Layout
from tests.support import frame, local, rows, values

ID_RANGE_LAYOUT = Layout(lambda: expr("id DIV 10"), order=("id",))


@pytest.fixture
def layer(lake):
    return Layer(lake.root / "layer")


def test_staged_table_is_not_visible_until_published(spark, layer):
    staged = layer.stage("t", spark.range(3))
    with pytest.raises(FileNotFoundError):
        layer.read_table("t")
    layer.publish({"t": staged})
    assert layer.read_table("t").count() == 3


def test_table_can_be_replaced_by_query_on_itself(spark, layer):
    original_df = layer.replace_table("t", spark.range(2))
    layer.replace_table("t", original_df.selectExpr("string(id + 5) AS name"))
    assert rows(layer.read_table("t")) == [("5",), ("6",)]
    assert rows(original_df) == [(0,), (1,)]


def test_failed_write_leaves_published_tables_unchanged(spark, layer):
    layer.publish(layer.stage_all({"a": spark.range(1), "b": spark.range(1)}))
    failing_df = spark.range(9).selectExpr("if(id > 7, raise_error('no'), id) AS id")
    with pytest.raises(PySparkException):
        layer.publish(layer.stage_all({"a": spark.range(9), "b": failing_df}))
    assert [layer.read_table(name).count() for name in "ab"] == [1, 1]


def test_publish_preserves_unspecified_tables_and_metadata(spark, layer):
    layer.publish({"a": layer.stage("a", spark.range(1))}, first=1, second=1)
    layer.publish({"b": layer.stage("b", spark.range(2))}, second=2)
    release = Layer(layer.folder).current()
    assert (release.number, set(release.tables)) == (2, {"a", "b"})
    assert release.notes == {"first": 1, "second": 2}


def test_create_empty_like_does_not_overwrite_existing_table(spark, layer):
    layer.create_empty_like("t", spark.range(5))
    assert (layer.read_table("t").columns, layer.read_table("t").count()) == (["id"], 0)
    layer.replace_table("t", spark.range(2))
    layer.create_empty_like("t", frame(spark, []))
    assert rows(layer.read_table("t")) == [(0,), (1,)]


def test_merge_affects_only_partitions_containing_or_receiving_batch_keys(
    spark, as_if_large, layer
):
    layer.replace_table(
        "t", spark.range(40).selectExpr("id AS key", "id"), ID_RANGE_LAYOUT
    )
    batch_df = spark.sql("VALUES (5L, 25L), (5L, 99L), (NULL, 99L) AS batch(key, id)")
    affected, unaffected = layer.table("t").split_for_merge(
        batch_df, "key", ID_RANGE_LAYOUT
    )
    assert (sorted(affected.partitions), sorted(unaffected.partitions)) == (
        ["0", "2"],
        ["1", "3"],
    )

    layer.publish({"t": unaffected})
    assert [folder.path for folder in layer.unused_folders()] == affected.paths


def test_unpartitioned_rows_are_always_rewritten_until_compacted(spark, layer):
    unpartitioned_df = layer.replace_table("t", spark.range(30).repartition(4, "id"))
    assert layer.table("t").split([1])[1].paths == []
    compacted_df = layer.compact("t", ID_RANGE_LAYOUT)
    assert (
        rows(compacted_df) == rows(unpartitioned_df)
        and len(compacted_df.inputFiles()) == 3
    )
    assert [part.read().count() for part in layer.table("t").split([1])] == [10, 20]


def test_append_limits_folders_per_partition(spark, layer, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    for n in range(4):
        layer.publish(
            {
                "t": layer.appended(
                    "t", layer.stage("t", spark.range(n, n + 1), ID_RANGE_LAYOUT)
                )
            }
        )
    assert (len(layer.table("t").paths), values(layer.read_table("t"), "id")) == (
        2,
        [0, 1, 2, 3],
    )


def test_finds_latest_release_without_directory_listing(layer, monkeypatch):
    monkeypatch.delattr(Location, "_matches")
    for number in range(20):
        assert layer.current().number == number
        layer.publish({})


def test_files_are_never_overwritten(lake):
    file = lake.root / "notes" / "é.txt"
    file.write_text("first 🚧")
    with pytest.raises(FileExistsError):
        file.write_text("second")
    assert file.read_text() == "first 🚧"


def test_task_location_reports_file_size_and_modification_time(lake):
    (lake.root / "file").write_text("four")
    mtime_ms = local(lake.root / "file").stat().st_mtime_ns // 1_000_000
    assert (TaskLocation.of(lake.root.uri) / "file").stamp() == (4, mtime_ms)
    assert (TaskLocation.of(lake.root.uri) / "none").stamp() is None


def test_rejects_file_system_inaccessible_to_tasks(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.city.link./data", tmp_path.as_uri()
    )
    with pytest.raises(OSError, match="tasks can't reach"):
        for_each_file(spark.range(3), Location.of(spark, "viewfs://city/data"), print)


def test_scratch_space_uses_session_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "test.checkpoint.dir")
    spark.conf.set("test.checkpoint.dir", str(tmp_path))
    assert local(scratch.create_scratch_folder(spark, "trial")).parent == tmp_path
    with scratch.materialized(spark.range(4), spark) as batch_df:
        assert batch_df.count() == 4
        assert len(list(tmp_path.iterdir())) == 2
    assert [folder.name[:5] for folder in tmp_path.iterdir()] == ["trial"]


def test_materialize_on_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "test.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.materialize(spark.range(1))


def test_rebalance_splits_large_partition_with_default_config(spark, layer):
    payload = concat(*(unhex(sha2(expr(f"id || '-{n}'"), 512)) for n in range(16)))
    large_df = spark.range(0, 150_000, 1, 8).withColumn("noise", payload)
    staged = layer.stage(
        "large", large_df, Layout(lambda: expr("id DIV 1000000")), gather=True
    )
    rows_per_file = values(staged.read().groupBy(input_file_name()).count(), "count")
    assert sum(rows_per_file) == 150_000 and max(rows_per_file) <= 75_000


def test_layout_does_not_coalesce_large_shuffle_into_one_task(spark, layer):
    session = spark.newSession()
    # Otherwise AQE keeps one task per core, which makes the result machine-dependent.
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    payload = concat(*(unhex(sha2(expr(f"id || '-{n}'"), 512)) for n in range(16)))
    large_df = (
        session.range(0, 150_000, 1, 8).withColumn("noise", payload).repartition("id")
    )
    staged = layer.stage("large", large_df, Layout(lambda: expr("id DIV 1000000")))
    rows_per_file = values(staged.read().groupBy(input_file_name()).count(), "count")
    assert sum(rows_per_file) == 150_000 and max(rows_per_file) <= 75_000
