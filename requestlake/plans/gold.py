"""Silver-to-gold jobs that build the tables read by dashboards."""

from pyspark.sql import DataFrame

from requestlake.operators.changes import weighted_rows
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.plans.silver import CHANGES
from requestlake.plans.views import refresh_gold_views
from requestlake.reports.gold import (
    AGGREGATES,
    GEO_POINTS,
    merge_partial_aggregates,
    geo_points,
    finalize_aggregate,
    compute_partial_aggregates,
)
from requestlake.storage.layouts import POINTS_LAYOUT
from requestlake.storage.tables import Table

PARTIAL_AGGREGATES = "tallies"


def build_gold(lake: Lake) -> None:
    """Rebuild the six gold tables in two scans of silver, then refresh the published views.

    The tables are published atomically, so readers of the lake never mix tables from different runs.
    """
    silver = lake.silver.table(REQUESTS)
    requests = silver.read()
    lake.gold.publish(
        _stage_gold_tables(lake, compute_partial_aggregates(requests), requests),
        built_from=silver.version,
    )
    refresh_gold_views(lake)


def refresh_gold(lake: Lake) -> None:
    """Incrementally update gold from the change set of the last silver refresh.

    The changes are merged into the aggregates, and the affected geo point partitions are rewritten.
    Falls back to a full rebuild if the change set doesn't span gold's source version to the current
    silver version. Nothing is published if gold is up to date, so changes are never double-counted.
    """
    silver = lake.silver.current()
    gold = lake.gold.current()
    requests = silver.tables[REQUESTS]
    built_from = gold.notes.get("built_from")
    if built_from != requests.version:
        if silver.notes.get("last_refresh") != [built_from, requests.version]:
            build_gold(lake)
            return
        changed_partitions = silver.notes["changed_partitions"]
        (affected_requests, _), (_, unaffected_points) = requests.split(
            changed_partitions
        ), gold.tables[GEO_POINTS].split(changed_partitions)
        deltas = compute_partial_aggregates(
            weighted_rows(silver.tables[CHANGES].read()), weight="weight"
        )
        tables = _stage_gold_tables(
            lake,
            merge_partial_aggregates(gold.tables[PARTIAL_AGGREGATES].read(), deltas),
            affected_requests.read(),
        )
        tables[GEO_POINTS] += unaffected_points
        lake.gold.publish(tables, built_from=requests.version)
    refresh_gold_views(lake)


def gold_inventory(lake: Lake) -> DataFrame:
    """Return the `row_count` and number of `requests` covered for each published gold table."""
    tables = lake.gold.current().tables

    def summarize_table(name: str, request_count_expr: str) -> DataFrame:
        return (
            tables[name]
            .read()
            .selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"coalesce(sum({request_count_expr}), 0) AS requests",
            )
        )

    inventory = summarize_table(GEO_POINTS, "1")
    for name, aggregate in AGGREGATES.items():
        inventory = inventory.union(summarize_table(name, aggregate.count_column))
    return inventory


def _stage_gold_tables(
    lake: Lake, partial_aggregates: DataFrame, requests: DataFrame
) -> dict[str, Table]:
    """Stage the partial aggregates, their finalized aggregates and the geo points of `requests`."""
    dataframes = {
        PARTIAL_AGGREGATES: partial_aggregates,
        GEO_POINTS: geo_points(requests, *POINTS_LAYOUT.unstored),
    }
    tables = lake.gold.stage_all(dataframes, **{GEO_POINTS: POINTS_LAYOUT})
    staged_partials = tables[PARTIAL_AGGREGATES].read()
    return tables | lake.gold.stage_all(
        {name: finalize_aggregate(staged_partials, name) for name in AGGREGATES}
    )
