"""Recovery drills: inject a failure on a copy of a data folder, recover, and return the result.

Recovery always uses a new `Lake` instance, so it can only rely on persisted state.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from requestlake import dataset, snapshot
from requestlake.errors import DuplicateKeysError, StepFailedError
from requestlake.functions.dates import timestamp_literal
from requestlake.operators.cleaning import conform, current_requests
from requestlake.plans import silver
from requestlake.plans.bronze import load_bronze, merge_pending
from requestlake.plans.daily import STEPS, read_journal, run_daily
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.session import create_literal_df
from requestlake.sources.paged import PagedSource

_INTERRUPTED_AT = datetime(2025, 5, 7)


class _InjectedFailure(Exception):
    """Raised by a drill to simulate a failure."""


def load_bronze_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between merge and archive, land more files, restart, and return bronze."""
    files = dataset.landing_files(spark, data_dir)
    landed_before_failure = col("landed_at") < timestamp_literal(_INTERRUPTED_AT)
    interrupted_lake = snapshot.lake_with_bronze(spark, data_dir)
    interrupted_lake.landing.restore(files.filter(landed_before_failure))
    merge_pending(interrupted_lake, allow_empty=True)
    interrupted_lake.landing.restore(files.filter(~landed_before_failure))

    # The first restart finishes the interrupted load and merges the rest. The second is a no-op.
    for _ in range(2):
        lake = Lake(spark, interrupted_lake.root.path)
        load_bronze(lake, allow_empty=True)
    return lake.bronze.read_table(REQUESTS)


def run_daily_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a daily run at the gold step, resume it, and return the journal of both attempts."""
    source = snapshot.source(spark, data_dir)
    interrupted_lake = snapshot.lake_with_landing(spark, data_dir)
    try:
        run_daily(
            interrupted_lake,
            source,
            snapshot.AS_OF,
            steps={**STEPS, "gold": _failing_step},
        )
    except StepFailedError as error:
        if not isinstance(error.__cause__, _InjectedFailure):
            raise

    lake = Lake(spark, interrupted_lake.root.path)
    run_daily(lake, source, snapshot.AS_OF)
    return read_journal(lake, snapshot.YESTERDAY)


def validate_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver promotion results for a valid candidate, then a non-deduplicated one."""
    bronze = dataset.bronze(spark, data_dir)
    layer = snapshot.empty_lake(spark).silver
    attempts = []
    for attempt, candidate in enumerate(
        [current_requests(bronze), conform(bronze)], start=1
    ):
        try:
            row_count = silver.validate_and_promote(layer, candidate)
            result = row_count, row_count, True
        except DuplicateKeysError as error:
            result = error.total_rows, error.distinct_ids, False
        attempts.append((attempt, *result, layer.read_table(REQUESTS).count()))
    schema = "attempt int, total_rows long, distinct_ids long, promoted boolean, live_rows long"
    return create_literal_df(spark, attempts, schema)


def _failing_step(lake: Lake, source: PagedSource, day: date) -> int:
    raise _InjectedFailure
