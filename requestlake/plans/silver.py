"""Bronze-to-silver jobs that build the cleaned table with one row per current request."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from requestlake.errors import UnparseableValuesError
from requestlake.operators.changes import apply_changes, find_changes, weighted_rows
from requestlake.operators.cleaning import (
    SILVER_FIELDS,
    conform,
    current_requests,
    rejected_records,
    unreadable_values,
)
from requestlake.operators.quality import require_unique
from requestlake.operators.versions import get_latest_records
from requestlake.plans.bronze import LAST_DELIVERIES
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.schema import KEY
from requestlake.sources.landing import parse_deliveries
from requestlake.storage.layouts import SILVER_LAYOUT
from requestlake.storage.scratch import materialized
from requestlake.storage.tables import Layer, Table

log = logging.getLogger(__name__)

STAGING_VIEW = "silver_candidate"
CHANGES = "last_changes"
REJECTED = "rejected_records"
UNREADABLE = "unreadable_values"
WITHDRAWN = "withdrawn"


def build_silver(lake: Lake, strict: bool = False) -> int:
    """Rebuild silver from all of bronze, publish it if its keys are unique, and return its row count.

    Unparseable dates and coordinates become null. With `strict` they fail the job instead: they
    are written to a table in `lake.rejects`, and `UnparseableValuesError` is raised. Withdrawn
    requests are excluded.
    """
    bronze = lake.bronze.table(REQUESTS)
    if strict:
        unparseable_count = lake.rejects.replace_table(
            UNREADABLE, unreadable_values(bronze.read())
        ).count()
        if unparseable_count:
            raise UnparseableValuesError(
                f"{unparseable_count} values are unreadable; see {UNREADABLE}"
            )
    requests = current_requests(bronze.read())
    if withdrawn := lake.silver.current().tables.get(WITHDRAWN):
        requests = requests.join(withdrawn.read(), KEY, "left_anti")
    return validate_and_promote(lake.silver, requests, bronze.version)


def update_silver(lake: Lake) -> None:
    """Update silver if it is stale: incrementally if one load behind bronze, otherwise in full."""
    bronze = lake.bronze.current()
    bronze_version = bronze.tables[REQUESTS].version
    built_from = lake.silver.current().notes.get("built_from")
    if built_from == bronze_version:
        return
    if bronze.notes.get("last_merge") == [built_from, bronze_version]:
        refresh_silver(
            lake,
            parse_deliveries(bronze.tables[LAST_DELIVERIES].read()),
            bronze_version,
        )
    else:
        build_silver(lake)


def staging_view(layer: Layer, candidate: DataFrame, name: str = STAGING_VIEW) -> Table:
    """Stage `candidate` alongside the live table and register it as the temp view `name`."""
    staged = layer.stage(REQUESTS, candidate, SILVER_LAYOUT)
    staged.read().createOrReplaceTempView(name)
    return staged


def validate_and_promote(
    layer: Layer, candidate: DataFrame, built_from: str | None = None
) -> int:
    """Publish `candidate` as the requests table if its keys are unique, and return its row count.

    Otherwise `DuplicateKeysError` is raised and the live table is unchanged. Validation reads the
    staged files that would be published, so the candidate is computed only once. `built_from` is
    the bronze version the candidate was derived from, if known.
    """
    staged = staging_view(layer, candidate)
    row_count = require_unique(staged.read())
    layer.publish({REQUESTS: staged}, built_from=built_from)
    log.info("published %d requests in %s", row_count, layer.folder.path)
    return row_count


def refresh_silver(
    lake: Lake,
    batch: DataFrame,
    built_from: str | None = None,
    withdrawn: Table | None = None,
) -> DataFrame:
    """Merge a batch of raw records into the published silver table and return the change set.

    This is equivalent to loading the batch into bronze and rebuilding, but only the batch is
    cleaned, and only partitions containing an old or new version of a changed row are rewritten.
    The change set is also published for `refresh_gold`, along with any new `withdrawn` table.
    """
    layer = lake.silver
    release = layer.current()
    current_table = layer.table(REQUESTS)
    withdrawn = withdrawn or release.tables.get(WITHDRAWN)
    cleaned = conform(get_latest_records(batch.select(*SILVER_FIELDS)))
    is_eligible = isnotnull("created_date")
    if withdrawn:
        cleaned = cleaned.join(
            withdrawn.read().withColumn("_listed", lit(True)), KEY, "left"
        )
        is_eligible &= isnull("_listed")
    with materialized(cleaned, lake.spark) as merge_source:
        merge_target, _ = current_table.split_for_merge(
            merge_source, KEY, SILVER_LAYOUT
        )
        changes = layer.stage(
            CHANGES, find_changes(merge_target.read(), merge_source, is_eligible)
        )

    changed_partitions = SILVER_LAYOUT.partitions_of(weighted_rows(changes.read()))
    affected, unaffected = current_table.split(changed_partitions)
    merged = apply_changes(affected.read(), changes.read())
    rewritten = layer.stage(REQUESTS, merged, SILVER_LAYOUT)
    # The other partitions already passed the uniqueness check and contain no changed keys.
    require_unique(rewritten.read())
    updated_table = unaffected + rewritten
    layer.publish(
        {REQUESTS: updated_table, CHANGES: changes}
        | ({WITHDRAWN: withdrawn} if withdrawn else {}),
        based_on=release,
        built_from=built_from,
        last_refresh=[current_table.version, updated_table.version],
        changed_partitions=changed_partitions,
    )
    return changes.read()


def quarantine_rejects(lake: Lake) -> DataFrame:
    """Store and return each bronze row excluded from silver, with its rejection reason."""
    return lake.rejects.replace_table(
        REJECTED, rejected_records(lake.bronze.read_table(REQUESTS))
    )
