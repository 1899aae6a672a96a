"""Change data capture (CDC) for incrementally updating a uniquely keyed table and its aggregates.

A change record has the key and two structs, `before` and `after`. `before` is null for an insert
and `after` is null for a delete.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, struct, when

from requestlake.schema import KEY


def split_by_keys(
    table: DataFrame, batch: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a table with unique keys into rows with and without a matching key in `batch`."""
    matched_df, unmatched_df = (
        table.join(batch.select(key), key, how) for how in ("semi", "anti")
    )
    return matched_df.select(*table.columns), unmatched_df.select(*table.columns)


def find_changes(
    table: DataFrame, batch: DataFrame, keep_condition: Column, key: str = KEY
) -> DataFrame:
    """Diff `batch` against `table`. The batch must have the table's columns and one row per key.

    A batch row that doesn't satisfy `keep_condition` deletes its key. Unchanged rows are omitted.
    """
    row_struct = struct(*table.columns)
    matched_df, _ = split_by_keys(table, batch, key)
    before_df = matched_df.select(key, row_struct.alias("before"))
    after_df = batch.select(key, when(keep_condition, row_struct).alias("after"))
    return after_df.join(before_df, key, "left").filter("before IS DISTINCT FROM after")


def apply_changes(table: DataFrame, changes: DataFrame, key: str = KEY) -> DataFrame:
    """Return the table with the inserts, updates and deletes in `changes` applied."""
    _, unchanged_df = split_by_keys(table, changes, key)
    return unchanged_df.unionByName(
        changes.filter("after IS NOT NULL").select("after.*")
    )


def describe_changes(changes: DataFrame) -> DataFrame:
    """Label each change `insert`, `update` or `delete`, alongside the new or deleted row."""
    change_type = when(isnull("before"), "insert").when(isnull("after"), "delete")
    labelled_df = changes.withColumns(
        {"change": change_type.otherwise("update"), "_row": coalesce("after", "before")}
    )
    return labelled_df.select("change", "_row.*")


def weighted_rows(changes: DataFrame) -> DataFrame:
    """Return old rows with `weight` -1 and new rows with +1, for incremental sums and counts."""
    deltas = changes.selectExpr("stack(2, before, -1, after, 1) AS (_row, weight)")
    return deltas.filter("_row IS NOT NULL").select("_row.*", "weight")
