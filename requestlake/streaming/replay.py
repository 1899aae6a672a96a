"""Backfill a new live table by replaying the archive through a streaming job."""

import math
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, unix_date
from pyspark.sql.streaming import StreamingQuery

from requestlake.operators.sizes import estimate_shuffle_partitions
from requestlake.schema import ARCHIVE_SCHEMA
from requestlake.sources.landing import BATCH_BYTES, STREAM_OPTIONS
from requestlake.storage.location import Location
from requestlake.storage.scratch import SCRATCH_PARQUET_OPTIONS
from requestlake.storage.tables import Layer

StreamingJob = Callable[[DataFrame, Layer], StreamingQuery]


def read_inbox_stream(inbox: Location, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream extracted records from Parquet files anywhere under `inbox`.

    Micro-batches are limited to about `batch_bytes`, regardless of the backlog size.
    """
    inbox.make_folder()
    reader = inbox.spark.readStream.schema(ARCHIVE_SCHEMA)
    return reader.options(maxBytesPerTrigger=batch_bytes, **STREAM_OPTIONS).parquet(
        inbox.path
    )


def replay(
    archive: DataFrame,
    inbox: Location,
    job: StreamingJob,
    layer: Layer,
    num_batches: int = 3,
) -> None:
    """Write the archive to `inbox` in equal date ranges, running `job` after each batch.

    The job restarts from its checkpoint for each batch, as it does for later incremental loads.
    """
    with (inbox.parent / "drafts").temporary_folder("replay") as staging_dir:
        batch_dirs = _write_replay_batches(
            archive, staging_dir / "instalments", num_batches
        )
        for batch_dir in batch_dirs:
            batch_dir.move_to(inbox / uuid4().hex)
            job(read_inbox_stream(inbox), layer).awaitTermination()
    if not batch_dirs:
        # The job must create its tables even if the archive is empty.
        job(read_inbox_stream(inbox), layer).awaitTermination()


def estimate_replay_partitions(archive: DataFrame) -> int:
    """Estimate shuffle partitions from a stored archive's size, as a multiple of the core count.

    Spark can't coalesce or split state store partitions, and defaults to 200 for any input size.
    """
    return estimate_shuffle_partitions(archive)


def _write_replay_batches(
    archive: DataFrame, output_dir: Location, num_batches: int
) -> list[Location]:
    """Partition the archive by date range in one write; return non-empty partitions in order."""
    day = unix_date("extract_date")
    min_day, max_day = archive.agg(F.min(day), F.max(day)).first()
    if min_day is None:
        return []
    batch_days = math.ceil((max_day - min_day + 1) / num_batches)
    batched = archive.withColumn(
        "since", date_from_unix_date(day - (day - min_day) % batch_days)
    )
    batched.write.options(**SCRATCH_PARQUET_OPTIONS).partitionBy("since").parquet(
        output_dir.path
    )
    return output_dir.children("since=*")
