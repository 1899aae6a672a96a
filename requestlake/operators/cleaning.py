"""Cleaning rules that turn raw records into silver, with audits of rejected rows and values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from requestlake.functions.parsing import (
    any_missing,
    fill_unknown,
    parse_double,
    parse_timestamp,
)
from requestlake.operators.filters import filter_non_null
from requestlake.operators.skew import hot_keys, is_hot_key
from requestlake.operators.versions import get_latest_records
from requestlake.schema import (
    AREA_FIELDS,
    COORDINATE_FIELDS,
    KEY,
    RECORD_FIELDS,
    TIME_FIELDS,
    VERSION,
    fields_through,
)

SILVER_FIELDS = fields_through("legacy_record")

_PARSERS = {
    **dict.fromkeys(TIME_FIELDS, parse_timestamp),
    **dict.fromkeys(COORDINATE_FIELDS, parse_double),
}


def parse_fields(records: DataFrame, columns: list[str]) -> DataFrame:
    """Parse the given timestamp and coordinate columns, moving them to the end of the schema.

    The values come from a single-row generator so that the optimizer doesn't duplicate the parsing
    in every downstream filter on them. Filters on other columns are still pushed down.
    """
    if not columns:
        return records
    parsed_struct = struct(*(_PARSERS[name](name).alias(name) for name in columns))
    return records.select(*records.drop(*columns).columns, inline(array(parsed_struct)))


def conform(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Conform raw records to the silver schema without dropping rows.

    Unparseable timestamps and coordinates become null, and missing area codes become `Unknown`.
    Fields absent from `records` are skipped. Other columns are dropped unless in `extra_columns`.
    """
    columns = [name for name in SILVER_FIELDS if name in records.columns]
    typed_df = parse_fields(
        records, [name for name in _PARSERS if name in columns]
    ).withColumns({name: fill_unknown(name) for name in AREA_FIELDS if name in columns})
    if "longitude" in columns:
        is_missing_location = any_missing(*COORDINATE_FIELDS).alias(
            "is_missing_location"
        )
        columns.insert(columns.index("longitude") + 1, is_missing_location)
    return typed_df.select(*columns, *extra_columns)


def current_requests(records: DataFrame) -> DataFrame:
    """Return the latest version of each request, conformed to the silver schema.

    Deduplication runs before validation. If the latest version has no valid creation timestamp,
    the request is dropped rather than falling back to a stale version.
    """
    columns = [name for name in SILVER_FIELDS if name in records.columns]
    return filter_non_null(
        conform(get_latest_records(records.select(*columns))), ["created_date"]
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw rows that `current_requests` drops, each with the first matching `reason`."""
    reason = (
        when(isnull(KEY), "null_key")
        .when(col("_superseded"), "superseded")
        .when(isnull("created_date"), "null_created_date")
        .when(isnull(parse_timestamp("created_date")), "unreadable_created_date")
    )
    flagged_df = _flag_superseded(records.select(*RECORD_FIELDS))
    return filter_non_null(
        flagged_df.select(*RECORD_FIELDS, reason.alias("reason")), ["reason"]
    )


def unreadable_values(records: DataFrame) -> DataFrame:
    """Return timestamps and coordinates in the latest records that parsing would silently null."""
    latest_df = get_latest_records(records.select(*fields_through("longitude")))
    parse_failures = filter_non_null(latest_df, ["created_date"]).withColumns(
        {name: when(isnull(parse(name)), col(name)) for name, parse in _PARSERS.items()}
    )
    unpivoted_df = parse_failures.unpivot(KEY, list(_PARSERS), "field", "raw_value")
    return filter_non_null(unpivoted_df, ["raw_value"])


def _flag_superseded(records: DataFrame) -> DataFrame:
    """Flag every row except the latest for each key.

    All rows must be preserved, so this ranks instead of aggregating. Hot keys are salted by input
    partition and ranked in two stages, so only each partition's latest row reaches the final task.
    """
    latest_first = [desc(name) for name in dict.fromkeys([VERSION, *RECORD_FIELDS[1:]])]

    def is_superseded(*partition_cols: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*partition_cols).orderBy(*latest_first)
            )
            > 1
        )

    skewed_keys = hot_keys(records, [KEY])
    if not skewed_keys:
        return records.withColumn("_superseded", is_superseded(KEY))
    salt = when(is_hot_key([KEY], skewed_keys), spark_partition_id())
    salted_df = records.withColumn("_heat", salt).withColumn(
        "_superseded", is_superseded(KEY, "_heat")
    )
    needs_rerank = isnotnull("_heat") & ~col("_superseded")
    reranked_df = salted_df.filter(needs_rerank).withColumn(
        "_superseded", is_superseded(KEY)
    )
    return salted_df.filter(~needs_rerank).unionByName(reranked_df).drop("_heat")
