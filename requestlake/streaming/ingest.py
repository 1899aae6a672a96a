"""Streaming ingestion of daily files from the landing folder."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from requestlake.plans.bronze import (
    DELIVERIES,
    archive_loaded_files,
    build_delivery_tables,
)
from requestlake.plans.lake import Lake
from requestlake.session import default_settings
from requestlake.sources.landing import parse_deliveries
from requestlake.streaming.runner import Publish, start_stream

_STREAM_NAME = "ingest"


def ingest_new_files(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Append each new daily file's records to a table exactly once, then archive the file.

    Malformed files are quarantined and don't stop the stream. Spark tracks files by path, so a
    corrected file needs a new name. Use either this or `load_bronze` on a landing folder, not both.

    File listing is limited to the daily entries, which Hadoop can't do if any name in the folder
    contains a colon. The arrival of such an entry stops a running stream; on restart, the stream
    falls back to listing the whole folder.
    """
    layer = lake.stream(_STREAM_NAME)
    stream_df = lake.landing.deliveries(lake.raw_table().schema, streaming=True)
    layer.create_empty_like(DELIVERIES, stream_df)
    archive_loaded_files(lake, layer)

    def append_and_archive(batch_df: DataFrame, publish: Publish) -> None:
        staged = layer.stage(DELIVERIES, batch_df)
        publish(
            build_delivery_tables(layer, staged),
            load_id=uuid4().hex,
            files_to_archive=True,
        )
        archive_loaded_files(lake, layer)
        lake.landing.quarantine_zero_byte_files()

    return start_stream(stream_df, layer, append_and_archive, every=every)


def ingest_waiting_files(lake: Lake) -> None:
    """Run `ingest_new_files` until all pending files are processed."""
    # By default, Spark launches one task per file in a batch just to look up its size.
    parallelism = lake.spark.sparkContext.defaultParallelism
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with default_settings(lake.spark, listing_settings):
        ingest_new_files(lake).awaitTermination()


def ingested_records(lake: Lake) -> DataFrame:
    """Return all records ingested so far, each with its source `file_path`."""
    return parse_deliveries(
        lake.stream(_STREAM_NAME).read_table(DELIVERIES), "file_path"
    )
