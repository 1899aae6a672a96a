from requestlake.llm import corpus
from tests.llm.support import documents
from tests.support import rows


def write_and_read_documents(spark, data_dir, files: int):
    docs = documents(spark, [None, "", *map(str, range(1_000))])
    docs.repartition(files).write.parquet(str(data_dir / "documents.parquet"))
    return corpus.documents(spark, str(data_dir))


def test_repartitions_table_with_few_files_across_all_cores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    docs = write_and_read_documents(spark, tmp_path, files=2)
    repartitioned = corpus.repartition_for_parallelism(docs)
    assert repartitioned.selectExpr("spark_partition_id()").distinct().count() == 6
    assert rows(repartitioned) == rows(docs)


def test_skips_repartition_for_table_with_enough_files_or_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    multi_file_df = write_and_read_documents(spark, tmp_path / "many", files=3)
    assert corpus.repartition_for_parallelism(multi_file_df) is multi_file_df

    monkeypatch.setattr(corpus, "TASK_BYTES", 100)
    large_df = write_and_read_documents(spark, tmp_path / "large", files=1)
    assert corpus.repartition_for_parallelism(large_df) is large_df
