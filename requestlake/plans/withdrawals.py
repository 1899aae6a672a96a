"""Soft deletion of requests that have been withdrawn from the source.

Merges never delete, so bronze retains these requests indefinitely. A table of withdrawn keys,
published with silver, excludes them from silver and gold instead.
"""

import logging

from pyspark.sql import DataFrame

from requestlake.errors import EmptyBatchError
from requestlake.operators.skew import skew_join
from requestlake.plans.gold import refresh_gold
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.plans.silver import WITHDRAWN, refresh_silver, update_silver
from requestlake.schema import KEY

log = logging.getLogger(__name__)


def retire_withdrawn(lake: Lake, source_snapshot: DataFrame) -> None:
    """Soft-delete the bronze requests missing from `source_snapshot`, which must be complete.

    The withdrawn table is replaced, so a request that reappears in the source is restored. Only
    keys added to or removed from that table are reprocessed, and bronze is unchanged. An empty
    snapshot is treated as a source failure: `EmptyBatchError` is raised before anything is written.
    """
    if source_snapshot.isEmpty():
        raise EmptyBatchError("the source serves no records")
    update_silver(lake)
    refresh_gold(lake)

    bronze = lake.bronze.table(REQUESTS)
    bronze_keys, source_keys = (
        df.select(KEY).dropna().distinct() for df in (bronze.read(), source_snapshot)
    )
    withdrawn = lake.silver.stage(
        WITHDRAWN, bronze_keys.join(source_keys, KEY, "left_anti")
    )
    old_keys = lake.silver.table(WITHDRAWN, if_missing=withdrawn.schema).read()
    new_keys = withdrawn.read()
    changed_keys = new_keys.join(old_keys, KEY, "left_anti").union(
        old_keys.join(new_keys, KEY, "left_anti")
    )
    if WITHDRAWN in lake.silver.current().tables and changed_keys.isEmpty():
        return
    records = skew_join(bronze.read(), changed_keys, [KEY], "left_semi")
    changes = refresh_silver(lake, records, bronze.version, withdrawn)
    refresh_gold(lake)
    log.info("%d requests were retired or came back", changes.count())
