"""Request history reports. These read the archive because bronze overwrites earlier versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from requestlake.functions.dates import MICROS_PER_HOUR, day_of, epoch_micros
from requestlake.functions.parsing import parse_timestamp
from requestlake.functions.ratios import percentage
from requestlake.operators.cleaning import parse_fields
from requestlake.operators.filters import filter_non_null
from requestlake.operators.ranking import share_of_total
from requestlake.operators.runs import compute_value_runs
from requestlake.operators.skew import split_skewed_keys
from requestlake.operators.versions import latest_per_key, latest_row_agg
from requestlake.schema import (
    FINISHED_STATUSES,
    KEY,
    OPEN_STATUS,
    VERSION,
    fields_through,
)

_FIELDS = fields_through(VERSION)

# Version ties are broken field by field, so fields after `status` can't affect the chosen status.
_STATUS_FIELDS = (*_FIELDS[: _FIELDS.index("status") + 1], VERSION)


def versions(
    archive: DataFrame, fields: Sequence[str] = _FIELDS, by_request: bool = False
) -> DataFrame:
    """Deduplicate to one row per request and parseable `modified` time, including late arrivals.

    With `by_request`, the result is partitioned by request to avoid a downstream shuffle. Use this
    only when the archive has no skewed keys.
    """
    parsed = parse_fields(archive.select(*fields), [VERSION]).withColumnRenamed(
        VERSION, "modified"
    )
    valid = filter_non_null(parsed, [KEY, "modified"])
    if by_request:
        valid = valid.repartition(KEY)
    return latest_per_key(valid, [KEY, "modified"], version=[])


def request_status_history(archive: DataFrame) -> DataFrame:
    """Return each request's status history as SCD Type 2 periods, without gaps or overlaps."""
    periods = _status_periods(archive).withColumn("is_current", isnull("valid_to"))
    return periods.select(
        KEY, "valid_from", "valid_to", "status", "versions", "is_current"
    )


def status_transitions(archive: DataFrame) -> DataFrame:
    """Return the transition count, distinct requests and mean wait in hours per status pair.

    Non-skewed requests are shuffled once and counted on their first transition for each status
    pair. Skewed requests span many tasks, so they are pre-aggregated per status pair instead.
    """
    status_pair = ("from_status", "to_status")
    non_skewed, skewed = split_skewed_keys(archive, [KEY])
    row_num = row_number().over(
        Window.partitionBy(KEY, *status_pair).orderBy("valid_from")
    )
    non_skewed_transitions = _status_transitions(non_skewed, by_request=True).select(
        *status_pair, "wait", lit(1).alias("moves"), (row_num == 1).alias("is_first")
    )
    skewed_transitions = (
        _status_transitions(skewed)
        .groupBy(KEY, *status_pair)
        .agg(F.sum("wait").alias("wait"), count("*").alias("moves"))
        .select(*status_pair, "wait", "moves", lit(True).alias("is_first"))
    )
    transitions = non_skewed_transitions.unionByName(skewed_transitions)
    return transitions.groupBy(*status_pair).agg(
        F.sum("moves").alias("transitions"),
        count_if("is_first").alias("requests"),
        (F.sum("wait").cast("double") / F.sum("moves") / MICROS_PER_HOUR).alias(
            "avg_wait_hours"
        ),
    )


def reopen_and_handoff_rates(archive: DataFrame) -> DataFrame:
    """Return reopen and department handoff counts and rates, by each request's latest type."""
    status = col("status")
    modified = col("modified")
    first_finished = F.min(when(status.isin(*FINISHED_STATUSES), modified))
    last_open = F.max(when(status == OPEN_STATUS, modified))
    requests = (
        versions(archive)
        .groupBy(KEY)
        .agg(
            max_by("sr_type", modified).alias("sr_type"),
            (first_finished < last_open).alias("reopened"),
            (F.min("owner_department") < F.max("owner_department")).alias("handed_off"),
        )
    )
    events = ("reopened", "handed_off")
    type_counts = requests.groupBy("sr_type").agg(
        count("*").alias("requests"), *(count_if(name).alias(name) for name in events)
    )
    return type_counts.withColumns(
        {f"pct_{name}": percentage(col(name), col("requests")) for name in events}
    )


def digest_restatement(archive: DataFrame) -> DataFrame:
    """Compare each day's historical count of updated requests with the count from current state.

    The digest reads current state, so a request that is updated again drops out of the counts for
    earlier days.
    """
    day = day_of("modified")
    dated_versions = versions(archive).withColumns(
        {
            "report_date": day,
            "is_update": day_of(parse_timestamp("created_date")) != day,
        }
    )
    request_days = dated_versions.groupBy(KEY, "report_date").agg(
        bool_or("is_update").alias("updated"),
        max_by("is_update", "modified").alias("ends_updated"),
    )
    is_last_day = col("report_date") == F.max("report_date").over(
        Window.partitionBy(KEY)
    )
    return (
        request_days.withColumn("still_counts", is_last_day & col("ends_updated"))
        .filter("updated")
        .groupBy("report_date")
        .agg(
            count("*").alias("updated_then"),
            count_if("still_counts").alias("updated_now"),
        )
        .withColumn("moved_on", expr("updated_then - updated_now"))
    )


def status_snapshots_by_day(archive: DataFrame) -> DataFrame:
    """Return the count and share of requests in each status as of each daily extract.

    To avoid rebuilding every snapshot, each request emits +1 on the day it enters a status and -1
    on the day it leaves. The snapshots are the running totals of these deltas.
    """
    deltas = (
        _statuses_per_extract(archive)
        .selectExpr("extract_date", "stack(2, before, -1, after, 1) AS (state, move)")
        .filter("state IS NOT NULL")
        .groupBy("extract_date", "state.status")
        .agg(F.sum("move").alias("move"))
    )
    extract_days = archive.select("extract_date").distinct()
    status_window = Window.partitionBy("status").orderBy("extract_date")
    last_day = extract_days.agg(F.max("extract_date")).scalar()
    running_totals = deltas.withColumns(
        {
            "request_count": F.sum("move").over(status_window),
            "until": coalesce(
                date_sub(lead("extract_date").over(status_window), 1), last_day
            ),
        }
    )
    daily_counts = running_totals.filter("request_count > 0").select(
        explode(sequence("extract_date", "until")).alias("extract_date"),
        "status",
        "request_count",
    )
    snapshots = daily_counts.join(extract_days, "extract_date", "left_semi")
    return share_of_total(snapshots, "request_count", within=["extract_date"])


def _status_periods(archive: DataFrame, by_request: bool = False) -> DataFrame:
    timeline = versions(archive, _STATUS_FIELDS, by_request)
    return compute_value_runs(timeline, KEY, "modified", "status", whole=by_request)


def _status_transitions(archive: DataFrame, by_request: bool = False) -> DataFrame:
    """Return one row per status transition, with the preceding `wait` in microseconds."""
    closed_periods = filter_non_null(_status_periods(archive, by_request), ["valid_to"])
    wait_micros = (epoch_micros("valid_to") - epoch_micros("valid_from")).cast(
        "decimal(20,0)"
    )
    return closed_periods.withColumn("wait", wait_micros).withColumnsRenamed(
        {"status": "from_status", "next_value": "to_status"}
    )


def _statuses_per_extract(archive: DataFrame) -> DataFrame:
    """Return each request's status `before` and `after` each extract that contains it.

    Either is null if the request would not be in silver at that point. Records are deduplicated to
    one row per request and day before the window sort.
    """
    records = filter_non_null(archive, [KEY]).select(*_FIELDS, "extract_date")
    daily_latest = latest_per_key(records, [KEY, "extract_date"])
    request_window = Window.partitionBy(KEY).orderBy("extract_date")
    latest_row = latest_row_agg([name for name in _FIELDS if name != KEY])
    in_silver = isnotnull(parse_timestamp("newest.created_date"))
    return (
        daily_latest.withColumn("newest", latest_row.over(request_window))
        .withColumn("after", when(in_silver, struct("newest.status")))
        .withColumn("before", lag("after").over(request_window))
    )
