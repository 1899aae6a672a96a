"""Tables maintained incrementally from a stream of raw records.

None of these jobs sets a watermark: late records are never dropped, and the final tables don't
depend on arrival order or batch boundaries. Each job needs its own layer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_date,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from requestlake.functions.dates import day_of, hour_start
from requestlake.functions.parsing import parse_timestamp
from requestlake.operators.changes import split_by_keys
from requestlake.operators.cleaning import SILVER_FIELDS, conform
from requestlake.operators.filters import filter_non_null
from requestlake.operators.sizes import scoped_shuffle_partitions
from requestlake.operators.versions import latest_per_key
from requestlake.plans.lake import REQUESTS
from requestlake.schema import KEY, RECORD_FIELDS, VERSION, fields_through
from requestlake.storage.layouts import BRONZE_LAYOUT, SILVER_LAYOUT
from requestlake.storage.scratch import materialized
from requestlake.storage.tables import Layer, Layout
from requestlake.streaming.runner import Publish, start_stream

WARD_STATUS_COUNTS = "ward_status_counts"
OVERDUE_REQUESTS = "overdue_requests"
HOURLY_CHANGES = "hourly_changes"
VERSION_LOG = "version_log"

_COUNTED = "counted_requests"
_NOT_YET_DUE = "requests_not_yet_due"

# State column listing every partition that any version of a request has belonged to. It tells a
# batch which partitions may contain the rows it replaces, without scanning the table.
_CLOSING_MONTHS = "homes"

_BY_CLOSING_MONTH = Layout(SILVER_LAYOUT.partition)
_BY_CREATION_WEEK = Layout(lambda: _week_number(col("created_date")))
_BY_MODIFICATION_WEEK = Layout(
    lambda: floor(col("modified_day") / 7), order=("modified_day",)
)


def keep_silver(
    records: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Maintain a silver table in which a late-arriving version never overwrites a newer one.

    The state store holds each request's latest raw record, even if it is invalid for silver. A
    request deleted by such a record is therefore not reinserted when an older version arrives.
    """
    latest_df = _latest_with_closing_months(records.select(*SILVER_FIELDS))
    layer.create_empty_like(REQUESTS, latest_df.drop(_CLOSING_MONTHS))

    def merge_batch(batch_df: DataFrame, publish: Publish) -> None:
        affected, unaffected = layer.table(REQUESTS).split(
            _collect_closing_months(batch_df)
        )
        _, unchanged_df = split_by_keys(affected.read(), batch_df, KEY)
        merged_df = unchanged_df.unionByName(
            filter_non_null(batch_df, ["created_date"]).drop(_CLOSING_MONTHS)
        )
        publish(
            {REQUESTS: unaffected + layer.stage(REQUESTS, merged_df, SILVER_LAYOUT)}
        )

    return start_stream(latest_df, layer, merge_batch, stateful=True, every=every)


def keep_ward_status_counts(
    records: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Maintain total and open request counts per ward and status.

    An updated request is subtracted from its previous group and added to its new one.
    """
    columns = KEY, "ward", "status", "closed_date"
    latest_df = _latest_with_closing_months(records.select(*fields_through("ward")))
    latest_df = latest_df.select(*columns, "created_date", _CLOSING_MONTHS)

    def to_count_deltas(requests_df: DataFrame, sign: int) -> DataFrame:
        open_expr = f"bigint(closed_date IS NULL) * {sign} AS still_open"
        return requests_df.selectExpr(
            "ward", "status", f"{sign}L AS request_count", open_expr
        )

    def update_counts(batch_df: DataFrame, publish: Publish) -> None:
        new_df = filter_non_null(batch_df, ["created_date"]).select(*columns)
        affected, unaffected = layer.table(_COUNTED, new_df.schema).split(
            _collect_closing_months(batch_df)
        )
        replaced_df, unchanged_df = split_by_keys(affected.read(), batch_df, KEY)
        staged_requests = layer.stage(
            _COUNTED, unchanged_df.union(new_df), _BY_CLOSING_MONTH
        )
        counts_df = (
            layer.read_table(WARD_STATUS_COUNTS)
            .union(to_count_deltas(new_df, 1))
            .union(to_count_deltas(replaced_df, -1))
            .groupBy("ward", "status")
            .agg(*(F.sum(name).alias(name) for name in ("request_count", "still_open")))
            .filter("request_count > 0")
        )
        staged_counts = layer.stage(WARD_STATUS_COUNTS, counts_df)
        publish(
            {_COUNTED: unaffected + staged_requests, WARD_STATUS_COUNTS: staged_counts}
        )

    layer.create_empty_like(WARD_STATUS_COUNTS, to_count_deltas(latest_df, 1))
    return start_stream(latest_df, layer, update_counts, stateful=True, every=every)


def keep_overdue_requests(
    records: DataFrame, layer: Layer, every: str | None = None, limit_days: int = 30
) -> StreamingQuery:
    """Maintain a table of requests that have been open for more than `limit_days`.

    The as-of date (`clock`) is the latest `extract_date` seen, including on records with a null
    key. Open requests that are not yet due are tracked in a second table, so they can become
    overdue without receiving an update. Ages are not stored because they would all change daily;
    `overdue_requests` computes them at read time.
    """
    columns = KEY, "sr_type", "owner_department", "created_date"
    latest_df = latest_per_key(
        records.select(*fields_through("closed_date"), "extract_date"),
        last_seen=F.max(unix_date("extract_date")),
        homes=collect_set(_week_number(parse_timestamp("created_date"))),
    )
    states_df = conform(latest_df, "last_seen", _CLOSING_MONTHS).selectExpr(
        *columns,
        f"{KEY} IS NOT NULL AND created_date IS NOT NULL AND closed_date IS NULL AS is_open",
        "last_seen",
        _CLOSING_MONTHS,
    )

    def update_overdue(batch_df: DataFrame, publish: Publish) -> None:
        clock = lit(layer.current().notes.get("clock"))
        (clock,) = batch_df.agg(greatest(F.max("last_seen"), clock)).first()
        _, pending_df = split_by_keys(layer.read_table(_NOT_YET_DUE), batch_df, KEY)
        candidates_df = pending_df.union(batch_df.filter("is_open").select(*columns))
        overdue_df = candidates_df.filter(_days_open(clock) > limit_days)

        weeks = [
            *_collect_closing_months(batch_df),
            *_BY_CREATION_WEEK.partitions_of(overdue_df),
        ]
        affected, unaffected = layer.table(OVERDUE_REQUESTS).split(weeks)
        _, unchanged_df = split_by_keys(affected.read(), batch_df, KEY)
        staged_overdue = layer.stage(
            OVERDUE_REQUESTS,
            unchanged_df.union(overdue_df),
            _BY_CREATION_WEEK,
            gather=True,
        )
        staged_pending = layer.stage(
            _NOT_YET_DUE, candidates_df.filter(_days_open(clock) <= limit_days)
        )
        publish(
            {
                OVERDUE_REQUESTS: unaffected + staged_overdue,
                _NOT_YET_DUE: staged_pending,
            },
            clock=clock,
        )

    for name in (OVERDUE_REQUESTS, _NOT_YET_DUE):
        layer.create_empty_like(name, states_df.select(*columns))
    return start_stream(states_df, layer, update_overdue, stateful=True, every=every)


def overdue_requests(layer: Layer) -> DataFrame:
    """Read the `keep_overdue_requests` table, computing `days_open` from its stored as-of date."""
    release = layer.current()
    days_open = _days_open(release.notes.get("clock"))
    return release.tables[OVERDUE_REQUESTS].read().withColumn("days_open", days_open)


def keep_hourly_changes(
    records: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of delivered records per modification hour and department.

    A gap indicates an outage; a spike indicates a system repeatedly saving the same requests.
    """
    hour = hour_start(parse_timestamp(VERSION)).alias("hour_start")
    counts_df = records.groupBy(hour, "owner_department").agg(
        count("*").alias("changes"),
        count(parse_timestamp("closed_date")).alias("closed_changes"),
    )
    layer.create_empty_like(HOURLY_CHANGES, counts_df)

    def upsert_counts(batch_df: DataFrame, publish: Publish) -> None:
        # Counts only increase, so the row with the highest count for each key is the latest.
        combined_df = layer.read_table(HOURLY_CHANGES).union(batch_df)
        latest_df = latest_per_key(
            combined_df, ["hour_start", "owner_department"], ["changes"]
        )
        publish({HOURLY_CHANGES: layer.stage(HOURLY_CHANGES, latest_df)})

    return start_stream(counts_df, layer, upsert_counts, stateful=True, every=every)


def keep_version_log(
    records: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Append each distinct record to a log once, no matter how often or late it is redelivered.

    Batches are deduplicated against the log itself, which stores a SHA-256 `fingerprint` and the
    `modified_day` with each record. The log is partitioned by week and sorted by day, so a batch
    reads fingerprints only for the days it contains. Using Spark's state store instead would
    shuffle all duplicates of a record to a single task.
    """
    projected_df = records.select(*RECORD_FIELDS)
    dedup_columns = {
        "fingerprint": unhex(sha2(to_json(struct(*RECORD_FIELDS)), 256)),
        "modified_day": _day_number(parse_timestamp(VERSION)),
    }
    layer.create_empty_like(VERSION_LOG, projected_df.withColumns(dedup_columns))

    def append_new_records(batch_df: DataFrame, publish: Publish) -> None:
        deduped_df = batch_df.withColumns(dedup_columns).dropDuplicates(["fingerprint"])
        with scoped_shuffle_partitions(batch_df), materialized(
            deduped_df, layer.spark
        ) as incoming_df:
            # Safe to collect: the number of distinct calendar days is bounded.
            days = [
                day
                for (day,) in incoming_df.select("modified_day").distinct().collect()
            ]
            affected, _ = layer.table(VERSION_LOG).split(day // 7 for day in days)
            existing_df = (
                affected.read()
                .filter(col("modified_day").isin(days))
                .select("fingerprint")
            )
            new_df = incoming_df.join(existing_df, "fingerprint", "left_anti").select(
                *incoming_df.columns
            )
            with scoped_shuffle_partitions(incoming_df, existing_df):
                staged = layer.stage(
                    VERSION_LOG, new_df, _BY_MODIFICATION_WEEK, gather=True
                )
        publish({VERSION_LOG: layer.appended(VERSION_LOG, staged)})

    return start_stream(projected_df, layer, append_new_records, every=every)


def _latest_with_closing_months(records: DataFrame) -> DataFrame:
    """Return each request's latest version in silver types, with all versions' closing months."""
    months = collect_set(BRONZE_LAYOUT.partition())
    return conform(
        latest_per_key(filter_non_null(records, [KEY]), homes=months), _CLOSING_MONTHS
    )


def _collect_closing_months(batch_df: DataFrame) -> list[int]:
    return [
        partition
        for (partition,) in batch_df.select(explode(_CLOSING_MONTHS))
        .distinct()
        .collect()
    ]


def _days_open(clock: int | None) -> Column:
    return lit(clock) - _day_number(col("created_date"))


def _day_number(timestamp: Column) -> Column:
    return zeroifnull(unix_date(day_of(timestamp)))


def _week_number(timestamp: Column) -> Column:
    return floor(_day_number(timestamp) / 7)
