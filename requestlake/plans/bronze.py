"""Load raw records from the landing folder into the bronze table."""

import logging
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, isnotnull, isnull, when

from requestlake.errors import EmptyBatchError
from requestlake.functions.dates import previous_day
from requestlake.operators.filters import BACKFILL_DAYS
from requestlake.operators.merge import upsert, upsert_latest, upsert_unambiguous
from requestlake.operators.quality import (
    batch_profile,
    quality_findings,
    require_nonempty,
)
from requestlake.operators.versions import latest_per_key
from requestlake.plans.extract import extract_days, land_extract
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.schema import ARCHIVE_SCHEMA, KEY, VERSION, extend_schema
from requestlake.session import create_literal_df
from requestlake.sources.bodies import infer_schema
from requestlake.sources.landing import DAILY, parse_dated_deliveries, parse_deliveries
from requestlake.sources.paged import Extract, PagedSource
from requestlake.storage.layouts import BRONZE_LAYOUT
from requestlake.storage.tables import Layer, Table

log = logging.getLogger(__name__)

DELIVERIES = "deliveries"
LAST_DELIVERIES = "last_deliveries"
AMBIGUOUS_RECORDS = "ambiguous_backfill_records"


def backfill(
    lake: Lake,
    source: PagedSource,
    as_of: datetime,
    days: int = BACKFILL_DAYS,
    hold_back_ambiguous: bool = False,
) -> int:
    """Land and merge requests created in the last `days` days, and return the bronze row count."""
    extract = Extract.backfill(as_of, days)
    records = land_extract(lake, source, extract)
    lake.bronze.create_empty_like(REQUESTS, records)
    merge_backfill(lake, records, hold_back_ambiguous)
    lake.landing.shelve(lake.landing.folder / extract.name, "backfills")
    row_count = lake.bronze.read_table(REQUESTS).count()
    log.info("bronze has %d rows after the backfill", row_count)
    return row_count


def merge_backfill(
    lake: Lake, records: DataFrame, hold_back_ambiguous: bool = False
) -> None:
    """Upsert records into bronze without deduplicating them.

    If multiple records match the same existing key, the merge raises `AmbiguousMatchError` and
    leaves bronze unchanged. With `hold_back_ambiguous`, those records are quarantined in a table
    in `lake.rejects` and the rest are merged.
    """
    release = lake.bronze.current()
    # If no existing rows can match, the merge is insert-only and this is the only write.
    rewritten = incoming = lake.bronze.stage(REQUESTS, records, BRONZE_LAYOUT)
    touched, untouched = lake.raw_table().split_for_merge(
        incoming.read(), KEY, BRONZE_LAYOUT
    )
    if hold_back_ambiguous:
        merged, ambiguous = upsert_unambiguous(touched.read(), incoming.read())
        lake.rejects.replace_table(AMBIGUOUS_RECORDS, ambiguous)
        rewritten = lake.bronze.stage(REQUESTS, merged, BRONZE_LAYOUT)
    elif touched.paths:
        merged = upsert(touched.read(), incoming.read())
        rewritten = lake.bronze.stage(REQUESTS, merged, BRONZE_LAYOUT)
    lake.bronze.publish({REQUESTS: untouched + rewritten}, based_on=release)


def load_bronze(
    lake: Lake, allow_empty: bool = False, load_id: str | None = None
) -> None:
    """Validate the pending daily files, merge them into bronze as one batch, and archive them.

    An empty batch raises `EmptyBatchError`, unless `allow_empty` is set or this call has just
    recovered an interrupted load. If `load_id` matches the last merged load, the call is treated
    as a retry and skips the merge.
    """
    recovered = archive_loaded_files(lake, lake.bronze)
    if load_id is None or load_id != lake.bronze.current().notes.get("load_id"):
        merge_pending(lake, allow_empty or recovered, load_id)
        archive_loaded_files(lake, lake.bronze)


def with_inferred_schema(lake: Lake) -> Lake:
    """Return the lake with its schema extended from the pending daily files, preserving nesting."""
    inferred_schema = infer_schema(lake.landing.files(DAILY), nested=True)
    return Lake(
        lake.spark,
        lake.root.path,
        extend_schema(lake.raw_table().schema, inferred_schema),
    )


def merge_pending(
    lake: Lake, allow_empty: bool = False, load_id: str | None = None
) -> None:
    """Run the validate and merge phase of `load_bronze`, without archiving the loaded files.

    The file list is published atomically with the merged table, so bronze records exactly which
    pending files it already contains, even if the job is interrupted.
    """
    release = lake.bronze.current()
    if release.notes.get("files_to_archive"):
        raise RuntimeError(
            "the files of the last load must be archived before the next merge"
        )
    target = lake.raw_table()
    deliveries = lake.bronze.stage(
        LAST_DELIVERIES, lake.landing.deliveries(target.schema)
    )
    batch = parse_deliveries(deliveries.read())
    profile = _profile_and_warn(batch)
    try:
        require_nonempty(profile)
        merged = _stage_merge(lake, target, batch)
    except EmptyBatchError:
        if not allow_empty:
            lake.landing.file_away(deliveries.read().filter("NOT sound"), uuid4().hex)
            raise
        if deliveries.read().isEmpty():
            return
        merged = target
    lake.bronze.publish(
        {REQUESTS: merged, **build_delivery_tables(lake.bronze, deliveries)},
        based_on=release,
        last_merge=[target.version, merged.version],
        load_id=load_id or uuid4().hex,
        files_to_archive=True,
        profile=profile.first().asDict(),
    )


def build_delivery_tables(layer: Layer, incoming: Table) -> dict[str, Table]:
    """Return the latest and cumulative delivery tables of `layer` after appending `incoming`."""
    partitioned = replace(
        incoming, partitions={f"{datetime.now(UTC):%Y%m%d}": tuple(incoming.paths)}
    )
    return {
        LAST_DELIVERIES: incoming,
        DELIVERIES: layer.appended(DELIVERIES, partitioned),
    }


def read_history(lake: Lake) -> DataFrame:
    """Return every ingested record with its `extract_date`.

    These are the same rows as in the archive, read from the Parquet files staged by each load.
    """
    deliveries = lake.bronze.current().tables.get(DELIVERIES)
    if deliveries is None:
        return Table(lake.spark, ARCHIVE_SCHEMA).read()
    return parse_dated_deliveries(deliveries.read())


def archive_loaded_files(lake: Lake, layer: Layer) -> bool:
    """Archive the files last loaded into `layer`. Return False if none are awaiting archival."""
    release = layer.current()
    if not release.notes.get("files_to_archive"):
        return False
    lake.landing.file_away(
        release.tables[LAST_DELIVERIES].read(), release.notes["load_id"]
    )
    layer.publish({}, files_to_archive=False)
    return True


def catch_up(
    lake: Lake, source: PagedSource, last_loaded: date, as_of: datetime
) -> None:
    """After an outage, extract and load every day after `last_loaded` through yesterday."""
    extract_days(lake, source, last_loaded + timedelta(days=1), previous_day(as_of))
    load_bronze(lake, allow_empty=True)


def repair_from_archive(lake: Lake, archive: DataFrame) -> None:
    """Upsert the latest archived version of each request that is stale or missing in bronze.

    A row is never replaced by an older version, so the repair is idempotent.
    """
    release = lake.bronze.current()
    repaired = _stage_merge(
        lake, lake.raw_table(), archive.filter(isnotnull(KEY)), guard=True
    )
    lake.bronze.publish({REQUESTS: repaired}, based_on=release)


def replay_archive(lake: Lake, archive: DataFrame) -> DataFrame:
    """Rebuild bronze to match the daily merges, and return it with each row's `extract_date`.

    Sequential daily merges keep the latest row from each key's last batch, plus one null-key row
    per batch. A single aggregation gives the same result for any number of days.
    """
    records = archive.withColumn(
        "keyless_batch", when(isnull(KEY), col("extract_date"))
    )
    latest = latest_per_key(records, [KEY, "keyless_batch"], ["extract_date", VERSION])
    rebuilt = lake.bronze.stage(REQUESTS, latest.drop("keyless_batch"), BRONZE_LAYOUT)
    lake.bronze.publish({REQUESTS: replace(rebuilt, schema=lake.raw_table().schema)})
    return rebuilt.read()


def rebuild_bronze(lake: Lake) -> None:
    """Rebuild bronze and its history from the lake's archived and backfill JSON files.

    A backfill is assigned to the last day it fully covered. Files left in the landing folder by an
    interrupted load are excluded, so the next load merges them again.
    """
    schema = lake.raw_table().schema
    deliveries = lake.bronze.stage(DELIVERIES, lake.landing.archived_deliveries(schema))
    lake.bronze.publish({DELIVERIES: deliveries}, files_to_archive=False, load_id=None)
    day_before = date_sub("extract_date", 1)
    backfills = lake.landing.read_backfills(schema).withColumn(
        "extract_date", day_before
    )
    replay_archive(lake, read_history(lake).unionByName(backfills))


def _stage_merge(
    lake: Lake, target: Table, batch: DataFrame, guard: bool = False
) -> Table:
    touched, untouched = target.split_for_merge(batch, KEY, BRONZE_LAYOUT)
    merged = upsert_latest(touched.read(), batch, guard=guard)
    return untouched + lake.bronze.stage(REQUESTS, merged, BRONZE_LAYOUT)


def _profile_and_warn(batch: DataFrame) -> DataFrame:
    metrics = batch_profile(batch)
    metrics_row = metrics.first()
    log.info("batch profile: %s", metrics_row.asDict())
    profile = create_literal_df(
        batch.sparkSession, [metrics_row], metrics.schema.toDDL()
    )
    for finding in quality_findings(profile).collect():
        log.warning("%s", finding.message)
    return profile
