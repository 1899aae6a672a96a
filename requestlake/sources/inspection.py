"""Pre-load validation of landing files, given as rows of `file_path` and `body`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    concat,
    count_distinct,
    inline,
    isnull,
    lit,
    nullif,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from requestlake.operators.skew import skew_join
from requestlake.schema import FLAG_FIELDS, RECORD_FIELDS
from requestlake.sources.bodies import record_shapes, with_record_count
from requestlake.sources.landing import BACKFILL, DAILY, is_extract
from requestlake.storage.scratch import materialize
from requestlake.storage.tables import Layer

BROKEN_FILES = "broken_files"


def validate_files(files: DataFrame, rejects: Layer) -> DataFrame:
    """Classify each file and write the malformed ones, unchanged, to a table in `rejects`.

    Files are classified by path as `archived` (under `processed/`), `backfill` or `stray`, and
    daily files by body as `broken`, `empty` or `ready`. `copy_of` names the first ready file with
    the same body. Duplicates are detected by SHA-256 to avoid shuffling valid bodies.
    """
    path, body = col("file_path"), col("body")
    is_daily = is_extract(path, DAILY)
    with_sizes = files.select(
        "file_path",
        octet_length(body).cast("long").alias("body_bytes"),
        when(is_daily, body).alias("body"),
    )
    # A large file spans multiple rows. Reduce each to a narrow summary, then aggregate per file.
    chunk_stats = with_record_count(with_sizes).select(
        path,
        "body_bytes",
        "records",
        when(col("records") > 0, sha2(body, 256)).alias("digest"),
        when(isnull("records"), body).alias("body"),
    )
    file_stats = chunk_stats.groupBy(path).agg(
        *(F.sum(name).alias(name) for name in ("body_bytes", "records")),
        sha2(array_join(sort_array(collect_list("digest")), ""), 256).alias("digest"),
        F.max(body).alias("body"),
    )
    verdict = (
        when(path.startswith("processed/"), "archived")
        .when(is_extract(path, BACKFILL), "backfill")
        .when(~is_daily, "stray")
        .when(isnull("records"), "broken")
        .when(col("records") == 0, "empty")
        .otherwise("ready")
    )
    classified = materialize(file_stats.withColumn("verdict", verdict))
    rejects.replace_table(
        BROKEN_FILES, classified.filter("verdict = 'broken'").select(path, body)
    )

    ready_files = classified.filter("verdict = 'ready'")
    originals = ready_files.groupBy("digest").agg(F.min(path).alias("original"))
    return skew_join(classified, originals, ["digest"], "left").select(
        path,
        "verdict",
        "records",
        "body_bytes",
        nullif("original", path).alias("copy_of"),
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Count records and daily files per field and JSON type, using `absent` for missing fields.

    The bronze schema is fixed, so new fields and type changes would otherwise go undetected.
    These are reported with `is_expected` set to false.
    """
    daily_files = files.filter(is_extract(col("file_path"), DAILY)).select(
        "file_path", "body"
    )
    missing_fields = transform(
        array_except(lit(list(RECORD_FIELDS)), "members.field"),
        lambda name: struct(name.alias("field"), lit("absent").alias("json_type")),
    )
    shapes = record_shapes(daily_files)
    observed_types = shapes.select(
        "file_path", "records", inline(concat("members", missing_fields))
    )
    field = col("field")
    json_type = col("json_type")
    expected_type = when(field.isin(*FLAG_FIELDS), "boolean").otherwise("string")
    return (
        observed_types.groupBy(field, json_type)
        .agg(
            F.sum("records").alias("records"),
            count_distinct("file_path").alias("files"),
        )
        .withColumn(
            "is_expected",
            field.isin(*RECORD_FIELDS)
            & json_type.isin("absent", "null", expected_type),
        )
    )
