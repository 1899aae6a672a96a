"""Entry points that run the reports and audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from requestlake.dataset import archive, bronze, portal, silver
from requestlake.reports import (
    activity,
    audits,
    backlog,
    drift,
    estimates,
    geography,
    gold,
    history,
    hygiene,
    repeats,
)
from requestlake.snapshot import CITY, LAST_LOADED, LAST_RUN, empty_lake


def requests_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current requests per ward."""
    return gold.requests_by_ward(silver(spark, data_dir, through="ward"))


def requests_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current requests per type."""
    return gold.requests_by_type(silver(spark, data_dir, through="closed_date"))


def response_time_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean days to close per type."""
    return gold.response_time_by_type(silver(spark, data_dir, through="closed_date"))


def resolution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of current requests in each status."""
    return gold.resolution_rate(silver(spark, data_dir, through="closed_date"))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests created per day, and how many of them are still open."""
    return gold.daily_volume(silver(spark, data_dir, through="closed_date"))


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map point for every request with coordinates."""
    return gold.geo_points(silver(spark, data_dir))


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five aggregate reports in one table, with their display order."""
    return gold.dashboard_feed(silver(spark, data_dir, through="ward"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and response time for every dashboard filter on ward, type and status."""
    return gold.dashboard_cube(silver(spark, data_dir, through="ward"))


def created_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests created on the last loaded day."""
    return activity.created_count(
        silver(spark, data_dir, through="created_date"), LAST_LOADED
    )


def modified_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests last modified, but not created, on the last loaded day."""
    return activity.modified_count(
        silver(spark, data_dir, through="created_date"), LAST_LOADED
    )


def top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent types of new request on the last loaded day."""
    return activity.top_types(
        silver(spark, data_dir, through="created_date"), LAST_LOADED
    )


def top_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five known wards with the most new requests on the last loaded day."""
    return activity.top_wards(silver(spark, data_dir, through="ward"), LAST_LOADED)


def daily_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and updated requests per day."""
    return activity.daily_activity_counts(
        silver(spark, data_dir, through="created_date")
    )


def daily_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent types of new request for each day."""
    return activity.daily_top_types(silver(spark, data_dir, through="created_date"))


def daily_top_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five known wards with the most new requests for each day."""
    return activity.daily_top_wards(silver(spark, data_dir, through="ward"))


def intake_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request volume per channel, weekday and hour."""
    return activity.intake_by_hour(silver(spark, data_dir, through="created_date"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a type's volume spiked above its trailing four-week baseline."""
    return activity.volume_spikes(silver(spark, data_dir, through="created_date"))


def open_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open requests per department and day."""
    return backlog.open_backlog_by_day(silver(spark, data_dir, through="closed_date"))


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of each department's open requests as of the last daily run."""
    return backlog.backlog_aging(
        silver(spark, data_dir, through="closed_date"), LAST_RUN.date()
    )


def late_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open requests older than their type's p90 time to close, as of the last daily run."""
    requests = silver(spark, data_dir, through="closed_date")
    return backlog.late_open_requests(requests, LAST_RUN.date())


def close_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail percentiles of days to close per type."""
    return backlog.close_time_percentiles(
        silver(spark, data_dir, through="closed_date")
    )


def closure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's survival curve for days to close, accounting for still-open requests."""
    return backlog.closure_survival(
        silver(spark, data_dir, through="closed_date"), LAST_RUN.date()
    )


def ward_response_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's response time, adjusted for its mix of request types."""
    return backlog.ward_response_index(silver(spark, data_dir, through="ward"))


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per heat map grid cell."""
    return geography.geo_grid_counts(silver(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-volume grid cells into regions."""
    return geography.hotspot_regions(silver(spark, data_dir))


def geo_points_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 200 map points per ward."""
    return geography.geo_points_sample(silver(spark, data_dir))


def recover_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute locations for requests whose coordinates are missing, swapped or outside the city."""
    return hygiene.recover_locations(silver(spark, data_dir), CITY)


def repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten addresses with the most requests in each ward."""
    return repeats.repeat_addresses(silver(spark, data_dir, through="ward"))


def repeat_request_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeat requests by address and type, with a maximum gap of one week."""
    return repeats.repeat_request_episodes(silver(spark, data_dir))


def nearby_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests within 100 metres and 72 hours of an earlier request of the same type."""
    return repeats.nearby_duplicate_candidates(silver(spark, data_dir))


def duplicate_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each duplicate request to its root request."""
    return repeats.duplicate_chain_roots(bronze(spark, data_dir))


def request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods that each request spent in each status."""
    return history.request_status_history(archive(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and the mean wait before each transition."""
    return history.status_transitions(archive(spark, data_dir))


def reopen_and_handoff_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reopen and department handoff rates per type."""
    return history.reopen_and_handoff_rates(archive(spark, data_dir))


def status_snapshots_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status distribution as of each daily extract."""
    return history.status_snapshots_by_day(archive(spark, data_dir))


def digest_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's historical count of updated requests with the count from current state."""
    return history.digest_restatement(archive(spark, data_dir))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late record versions arrive in the daily extracts."""
    return audits.delivery_lag(archive(spark, data_dir))


def empty_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day in the archive's date range for an empty batch."""
    return audits.empty_batch_gate(archive(spark, data_dir))


def merge_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each daily merge inserted, updated, left unchanged or regressed."""
    return audits.merge_outcomes_by_day(archive(spark, data_dir))


def batch_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each daily batch's distribution drift against the preceding four weeks."""
    return drift.batch_value_drift(archive(spark, data_dir))


def overwritten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the daily merges populated, changed or cleared each field."""
    return audits.overwritten_fields(archive(spark, data_dir))


def missing_request_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in bronze's request numbers, and keys without a parseable serial."""
    return hygiene.missing_request_numbers(bronze(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label variants that split a type, department, status, channel or ward across groups."""
    return hygiene.label_variants(silver(spark, data_dir, through="ward"))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that differ between bronze and the source."""
    return audits.source_reconciliation(
        portal(spark, data_dir), bronze(spark, data_dir)
    )


def unmerged_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each archived batch was never merged into bronze."""
    return audits.unmerged_batch_audit(
        archive(spark, data_dir), bronze(spark, data_dir)
    )


def lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with inconsistent dates and status."""
    return audits.lifecycle_anomalies(silver(spark, data_dir, through="closed_date"))


def approx_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct requests per daily batch and cumulatively."""
    return estimates.approx_batch_profile(archive(spark, data_dir))


def approx_close_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of hours to close per ward and type."""
    return estimates.approx_close_time_percentiles(
        silver(spark, data_dir, through="ward")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter request numbers and addresses in the extracts."""
    return estimates.approx_heavy_keys(archive(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses per ward and month, with totals from stored sketches."""
    sketches = estimates.address_sketches(silver(spark, data_dir, through="ward"))
    stored_sketches = empty_lake(spark).analyses.replace_table(
        "address_sketches", sketches
    )
    return estimates.approx_distinct_addresses(stored_sketches)
