"""Update a full snapshot of a source with the changes logged while it was being read."""

from pyspark.sql import DataFrame

from requestlake.operators.versions import latest_per_key

ROW_ID = "row_id"


def apply_change_log(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `snapshot` with the upserts and deletes in `changes` applied.

    Both are keyed by the source's unique `row_id`. Changes are ordered by `change_id` and carry
    either the full new row or the `withdrawn` delete flag. Only each row's latest change applies,
    so changes already in the snapshot and deletes of missing rows are harmless.
    """
    change_rows = changes.select("change_id", "withdrawn", *snapshot.columns)
    latest_changes = latest_per_key(change_rows, [ROW_ID], ["change_id"])
    unchanged = snapshot.join(changes.select(ROW_ID).distinct(), ROW_ID, "left_anti")
    return unchanged.unionByName(
        latest_changes.filter("NOT withdrawn").select(*snapshot.columns)
    )
