"""Run reports, audits and models on a lake, and publish the results to `lake.analyses`."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from requestlake.functions.geo import BoundingBox
from requestlake.models import addresses, close_time, duplicates, forecast, wards, zones
from requestlake.operators import quality
from requestlake.plans.bronze import read_history
from requestlake.plans.extract import read_full_source
from requestlake.plans.lake import REQUESTS, Lake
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
from requestlake.schema import ARCHIVE_SCHEMA, RECORD_FIELDS
from requestlake.sources import inspection
from requestlake.sources.paged import PagedSource

log = logging.getLogger(__name__)

ADDRESS_SKETCHES = "address_sketches"
RECONCILIATION = "source_reconciliation"

# Models score requests from this many most recent days, and train on earlier ones.
RECENT_DAYS = 30


@dataclass(frozen=True)
class AnalysisInputs:
    """Shared analysis inputs. Each table is opened once, to isolate a run from concurrent loads."""

    lake: Lake
    today: date
    recent: date

    @cached_property
    def bronze(self) -> DataFrame:
        return self.lake.bronze.read_table(REQUESTS).select(*RECORD_FIELDS)

    @cached_property
    def silver(self) -> DataFrame:
        return self.lake.silver.read_table(REQUESTS)

    @cached_property
    def history(self) -> DataFrame:
        return read_history(self.lake).select(*ARCHIVE_SCHEMA.names)

    @cached_property
    def files(self) -> DataFrame:
        return self.lake.landing.files()

    @cached_property
    def city(self) -> BoundingBox:
        return zones.city_bounding_box(self.silver)


def _batch_profile(data: AnalysisInputs) -> DataFrame:
    return quality.batch_profile(data.history, per=["extract_date"])


def _quality_findings(data: AnalysisInputs) -> DataFrame:
    return quality.quality_findings(_batch_profile(data), per=["extract_date"])


def _distinct_addresses(data: AnalysisInputs) -> DataFrame:
    sketches = estimates.address_sketches(data.silver)
    stored_sketches = data.lake.analyses.replace_table(ADDRESS_SKETCHES, sketches)
    return estimates.approx_distinct_addresses(stored_sketches)


ANALYSES: Mapping[str, Callable[[AnalysisInputs], DataFrame]] = {
    # Volume and response times
    "dashboard_feed": lambda data: gold.dashboard_feed(data.silver),
    "dashboard_cube": lambda data: gold.dashboard_cube(data.silver),
    "daily_activity_counts": lambda data: activity.daily_activity_counts(data.silver),
    "daily_top_types": lambda data: activity.daily_top_types(data.silver),
    "daily_top_wards": lambda data: activity.daily_top_wards(data.silver),
    "intake_by_hour": lambda data: activity.intake_by_hour(data.silver),
    "volume_spikes": lambda data: activity.volume_spikes(data.silver),
    "open_backlog_by_day": lambda data: backlog.open_backlog_by_day(data.silver),
    "backlog_aging": lambda data: backlog.backlog_aging(data.silver, data.today),
    "late_open_requests": lambda data: backlog.late_open_requests(
        data.silver, data.today
    ),
    "close_time_percentiles": lambda data: backlog.close_time_percentiles(data.silver),
    "approx_close_time_percentiles": (
        lambda data: estimates.approx_close_time_percentiles(data.silver)
    ),
    "closure_survival": lambda data: backlog.closure_survival(data.silver, data.today),
    "ward_response_index": lambda data: backlog.ward_response_index(data.silver),
    # Geography and repeat requests
    "geo_grid_counts": lambda data: geography.geo_grid_counts(data.silver),
    "geo_points_sample": lambda data: geography.geo_points_sample(data.silver),
    "hotspot_regions": lambda data: geography.hotspot_regions(data.silver),
    "recover_locations": lambda data: hygiene.recover_locations(data.silver, data.city),
    "approx_distinct_addresses": _distinct_addresses,
    "repeat_addresses": lambda data: repeats.repeat_addresses(data.silver),
    "repeat_request_episodes": lambda data: repeats.repeat_request_episodes(
        data.silver
    ),
    "nearby_duplicate_candidates": lambda data: repeats.nearby_duplicate_candidates(
        data.silver
    ),
    "duplicate_chain_roots": lambda data: repeats.duplicate_chain_roots(data.bronze),
    # Request history
    "request_status_history": lambda data: history.request_status_history(data.history),
    "status_transitions": lambda data: history.status_transitions(data.history),
    "status_snapshots_by_day": lambda data: history.status_snapshots_by_day(
        data.history
    ),
    "reopen_and_handoff_rates": lambda data: history.reopen_and_handoff_rates(
        data.history
    ),
    "digest_restatement": lambda data: history.digest_restatement(data.history),
    # Data quality and pipeline health
    "landing_file_check": lambda data: inspection.validate_files(
        data.files, data.lake.rejects
    ),
    "landing_schema_drift": lambda data: inspection.schema_drift(data.files),
    "batch_profile": _batch_profile,
    "approx_batch_profile": lambda data: estimates.approx_batch_profile(data.history),
    "quality_findings": _quality_findings,
    "batch_value_drift": lambda data: drift.batch_value_drift(data.history),
    "empty_batch_gate": lambda data: audits.empty_batch_gate(data.history),
    "delivery_lag": lambda data: audits.delivery_lag(data.history),
    "approx_heavy_keys": lambda data: estimates.approx_heavy_keys(data.history),
    "merge_outcomes_by_day": lambda data: audits.merge_outcomes_by_day(data.history),
    "overwritten_fields": lambda data: audits.overwritten_fields(data.history),
    "unmerged_batch_audit": lambda data: audits.unmerged_batch_audit(
        data.history, data.bronze
    ),
    "column_completeness": lambda data: quality.column_completeness(data.bronze),
    "missing_request_numbers": lambda data: hygiene.missing_request_numbers(
        data.bronze
    ),
    "label_variants": lambda data: hygiene.label_variants(data.silver),
    "lifecycle_anomalies": lambda data: audits.lifecycle_anomalies(data.silver),
    # Models
    "predict_days_to_close": (
        lambda data: close_time.predict_days_to_close(data.silver, data.recent)
    ),
    "predict_duplicate_flag": (
        lambda data: duplicates.predict_duplicate_flag(data.silver, data.recent)
    ),
    "impute_ward": lambda data: wards.impute_ward(data.silver, data.recent),
    "forecast_daily_volume": lambda data: forecast.forecast_daily_volume(
        data.silver, data.today
    ),
    "cluster_service_zones": lambda data: zones.cluster_service_zones(
        data.silver, data.city
    ),
    "address_matching": lambda data: addresses.match_addresses(data.silver),
}


def publish_analyses(
    lake: Lake, names: Iterable[str], today: date, recent_days: int = RECENT_DAYS
) -> None:
    """Compute the named `ANALYSES` as of `today`. Each overwrites the table of the same name."""
    inputs = AnalysisInputs(lake, today, today - timedelta(days=recent_days))
    for name in names:
        lake.analyses.replace_table(name, ANALYSES[name](inputs))
        log.info("published %s in %s", name, lake.analyses.folder.path)


def reconcile(lake: Lake, source: PagedSource) -> DataFrame:
    """Compare bronze with the full source, then publish and return the requests that differ.

    This is the only way to detect source deletes and backdated changes, which daily extracts miss.
    """
    source_records = read_full_source(source)
    bronze = lake.bronze.read_table(REQUESTS).select(*RECORD_FIELDS)
    differences = audits.source_reconciliation(source_records, bronze)
    return lake.analyses.replace_table(RECONCILIATION, differences)
