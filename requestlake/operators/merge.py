"""Upserts of a source batch into a target table by key.

Matched target rows are fully overwritten, including with nulls; if a target key is duplicated,
all of its rows are. Unmatched source rows are inserted. Null keys never match, and no rows are
deleted. The target schema is enforced: extra source columns are dropped and missing ones are null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from requestlake.errors import AmbiguousMatchError
from requestlake.operators.ranking import count_by
from requestlake.operators.skew import skew_full_join, skew_join
from requestlake.operators.versions import is_older, latest_per_key
from requestlake.schema import KEY, VERSION
from requestlake.storage.scratch import materialize


def upsert(target: DataFrame, source: DataFrame, key: str = KEY) -> DataFrame:
    """Upsert `source` without deduplicating it, so all rows that share a new key are inserted.

    Raises `AmbiguousMatchError` if multiple source rows match the same target key.
    """
    duplicate_keys = _find_duplicate_keys(target, source, key)
    if conflict := duplicate_keys.filter("_in_target").first():
        raise AmbiguousMatchError(
            f"{conflict['_claims']} source rows match the target's {key} {conflict[key]!r}"
        )
    merged_df, _ = _merge_with_duplicate_keys(duplicate_keys, target, source, key)
    return merged_df


def upsert_unambiguous(
    target: DataFrame, source: DataFrame, key: str = KEY
) -> tuple[DataFrame, DataFrame]:
    """Upsert `source`, skipping ambiguous matches. Return the merged table and the skipped rows."""
    return _merge_with_duplicate_keys(
        _find_duplicate_keys(target, source, key), target, source, key
    )


def upsert_latest(
    target: DataFrame,
    source: DataFrame,
    key: str = KEY,
    version_col: str = VERSION,
    guard: bool = False,
) -> DataFrame:
    """Upsert the latest source row for each key, treating all null keys as one key.

    By default the source overwrites the target even if its version is older. With `guard`, it must
    be at least as recent as the target row, so late-arriving data can't overwrite a newer record.
    """
    latest_df = latest_per_key(_align_to_target(source, target), [key], [version_col])
    return _merge_unique_source(target, latest_df, key, version_col if guard else None)


def _find_duplicate_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return each duplicate source key with its row count and whether it exists in `target`."""
    keyed_df = _align_to_target(source, target).filter(isnotnull(key))
    duplicate_counts = count_by(keyed_df, key, name="_claims").filter("_claims > 1")
    matched_keys = skew_join(
        target.select(key), duplicate_counts.select(key), [key], "left_semi"
    ).distinct()
    return materialize(
        duplicate_counts.join(
            matched_keys.withColumn("_in_target", lit(True)), key, "left"
        )
    )


def _merge_with_duplicate_keys(
    duplicate_keys: DataFrame, target: DataFrame, source: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Upsert unique-key rows, insert other unmatched rows, and return ambiguous rows separately."""
    source = _align_to_target(source, target)
    # Spark bounds an anti-join's size estimate by its input, so a small batch is planned as small.
    unique_df = skew_join(
        source.filter(isnotnull(key)), duplicate_keys, [key], "left_anti"
    )
    null_or_duplicate_df = skew_join(source, duplicate_keys, [key], "left").filter(
        isnull(key) | isnotnull("_claims")
    )
    inserts = null_or_duplicate_df.filter("_in_target IS NULL").select(*target.columns)
    ambiguous_df = null_or_duplicate_df.filter("_in_target").select(*target.columns)
    return (
        _merge_unique_source(target, unique_df, key).unionByName(inserts),
        ambiguous_df,
    )


def _merge_unique_source(
    target: DataFrame, source: DataFrame, key: str, guard_version_col: str | None = None
) -> DataFrame:
    """Merge a source that has the target's columns and at most one row per key."""
    value_struct = struct(*(name for name in target.columns if name != key))
    joined_df = skew_full_join(
        target.select(key, value_struct.alias("_old")),
        source.select(key, value_struct.alias("_new")),
        key,
    )
    keep_target = isnull("_new")
    if guard_version_col:
        keep_target |= is_older(
            f"_new.{guard_version_col}", f"_old.{guard_version_col}"
        )
    merged_row = when(keep_target, col("_old")).otherwise(col("_new"))
    return (
        joined_df.select(key, merged_row.alias("_row"))
        .select(key, "_row.*")
        .select(*target.columns)
    )


def _align_to_target(source: DataFrame, target: DataFrame) -> DataFrame:
    source_types = {field.name: field.dataType for field in source.schema}
    casts = {
        name: (col(name) if name in source_types else lit(None)).cast(
            target.schema[name].dataType
        )
        for name in target.columns
        if source_types.get(name) != target.schema[name].dataType
    }
    return source.withColumns(casts).select(*target.columns)
