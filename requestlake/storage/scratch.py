"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from requestlake.session import default_settings
from requestlake.storage.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Dictionary encoding costs more than it saves for files that are read once or twice. Disabling it
# also makes file size a better estimate of the memory needed to broadcast the rows. Small row
# groups let many tasks read in parallel even when there are few files.
SCRATCH_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
}

# Once a result is materialized, its upstream shuffle files are no longer read and can be deleted.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty folder shared by all executors and deleted when the application exits."""
    return _shared_folder(spark).folder_for_this_run(purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back. The files last until the application exits.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer accurate
    size statistics. Use a `workspace` for short-lived intermediate results.
    """
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, "step"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialize` whose results `spark` can read within the context."""
    with _shared_folder(spark).temporary_folder("work") as folder:
        yield lambda df: _write_and_read_back(df, folder)


@contextmanager
def materialized(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize a single DataFrame in a temporary `workspace`."""
    with workspace(spark) as store:
        yield store(df)


def _write_and_read_back(df: DataFrame, folder: Location) -> DataFrame:
    path = (folder / uuid4().hex).path
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(**SCRATCH_PARQUET_OPTIONS).parquet(path)
    return folder.spark.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Location.of(spark, checkpoint_dir or _folder_for_local_mode())


@cache
def _folder_for_local_mode() -> str:
    return tempfile.mkdtemp(prefix="requestlake-")
