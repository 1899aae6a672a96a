"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from requestlake.operators.sizes import TASK_BYTES, estimated_bytes


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels for a subset of documents: `doc_id` and `quality` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from the training data: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the blocked pages, identified by `url`."""
    return spark.read.parquet(f"{data_dir}/blocklist.parquet")


def url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site- and path-level URL rules: `host`, `path` and `verdict` (allow or block)."""
    return spark.read.parquet(f"{data_dir}/url_rules.parquet")


def repartition_for_parallelism(table: DataFrame) -> DataFrame:
    """Repartition a file-backed table across all cores if its scan would use fewer than half.

    Each row group is read by a single task, and processing text costs far more than shuffling it.
    A table with enough files or bytes for the cluster is returned unchanged, without a shuffle.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    if (
        2 * estimated_bytes(table) >= cores * TASK_BYTES
        or 2 * len(table.inputFiles()) >= cores
    ):
        return table
    return table.repartition(cores)
