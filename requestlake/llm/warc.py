"""Write and read pages as WARC records in seekable Zstandard bundles.

An archive is a directory containing `bundles/*.warc.zst` and a Parquet `index` that maps each
record ID to its bundle, frame and offset within the frame. Fetching one record therefore reads
only the bundle's seek table and one frame.

Tasks write content-addressed bundles and Spark commits the index, so a failed or repeated task
can leave an orphan file but cannot corrupt the archive.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, length, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from requestlake.llm.frames import utf8
from requestlake.llm.seekable_zstd import BundleReader, BundleWriter
from requestlake.llm.warc_records import format_record, parse_record
from requestlake.operators.skew import hot_among, skew_join
from requestlake.storage.location import Location, TaskLocation
from requestlake.storage.scratch import Store, workspace

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# Adjacent frames go to the same task so that it loads the seek table only once.
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class BundleConfig:
    """Target sizes for frames (`frame_bytes`, uncompressed) and files (`bundle_bytes`, compressed).

    Larger frames compress better, while smaller ones make random access cheaper. Each task
    buffers one bundle in memory at a time.
    """

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**26
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    shape: BundleConfig = BundleConfig(),
) -> None:
    """Write one record per row of `pages` to `folder`, which must not already contain an archive.

    The payload is UTF-8 encoded `html`, with null treated as empty. `captured_at` must be in UTC.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest
    `page_id` becomes a response and the others become revisits of it. Rows tied for the lowest ID
    are all responses, and null IDs sort last. Null IDs and URLs round-trip as null. Frames grow to
    fit oversized records. Extra columns are ignored, and empty input produces an empty archive.
    """
    root = Location.of(pages.sparkSession, folder)
    bundle_dir = (root / "bundles").for_tasks()
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (row["page_id"], *format_record(**row, date=date))
            for row in _iter_rows(batches)
        )
        while index_rows := _write_bundle(records, TaskLocation.of(bundle_dir), shape):
            yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)

    with workspace(pages.sparkSession) as store:
        records = _with_revisit_targets(pages, min_revisit_bytes, store)
        records.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet((root / "index").path)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: `record_id`, `page_id`, `bundle`, `frame`, in-frame `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records listed in `index`, which may be any subset of the rows from `read_index`.

    Reads only the required frames and verifies each response against its digest. Returns
    `record_id`, `page_id`, `url`, `record_type`, `refers_to` (for revisits, the original response's
    `page_id`), `payload_bytes`, `payload_digest` and `payload` (null for revisits).
    """
    spark = index.sparkSession
    bundle_dir = (Location.of(spark, folder) / "bundles").for_tasks()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle_name, bundle_rows in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with (TaskLocation.of(bundle_dir) / bundle_name).open() as file:
                reader = BundleReader(file)
                for frame_idx, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                    frame = reader.frame(frame_idx)
                    records = (
                        frame[row["offset"] : row["offset"] + row["length"]]
                        for row in frame_rows
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(parse_record, records)), _RECORDS_SCHEMA
                    )

    # Set the partition count explicitly, or Spark would size tasks by the index, not the records.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(num_partitions, "bundle", floor(col("frame") / _FRAMES_PER_READ))
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archived pages as `page_id`, `url` and `html`, resolving revisit payloads."""
    records = read_records(read_index(spark, folder), folder)
    payloads = records.where("record_type = 'response'").select(
        "payload_digest", "payload"
    )
    pages = records.select("page_id", "url", "payload_digest")
    join_keys = ["payload_digest"]
    resolved = skew_join(pages, payloads.dropDuplicates(join_keys), join_keys, "inner")
    return resolved.select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _with_revisit_targets(pages: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Set `refers_to` to each duplicate's original page. Compares payloads by SHA-256, not SHA-1."""
    payload = coalesce(utf8("html"), lit(b""))
    hashed = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    by_content = hashed.where(length("payload") >= min_bytes).groupBy("content")
    counts = by_content.agg(F.min("page_id").alias("first"), count("*").alias("copies"))
    originals = store(counts.where("copies > 1"))
    find_hot_keys = partial(hot_among, originals, ["content"], "copies")
    return skew_join(hashed, originals, ["content"], "left", find_hot_keys).selectExpr(
        "page_id", "url", "payload", "if(page_id <=> first, NULL, first) AS refers_to"
    )


def _write_bundle(
    records: Iterator[tuple], folder: TaskLocation, shape: BundleConfig
) -> list[dict]:
    """Write up to one bundle's worth of `records` to a file and return their index rows."""
    writer = BundleWriter(shape.frame_bytes, shape.level)
    index_rows = []
    for page_id, record_id, record in records:
        frame, offset = writer.add(record)
        position = {"frame": frame, "offset": offset, "length": len(record)}
        index_rows.append({"record_id": record_id, "page_id": page_id, **position})
        if writer.compressed_bytes >= shape.bundle_bytes:
            break
    if not index_rows:
        return []
    content = writer.finish()
    bundle_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    (folder / bundle_name).write_bytes(content)
    return [row | {"bundle": bundle_name} for row in index_rows]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
