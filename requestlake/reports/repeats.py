"""Reports on repeat and duplicate requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, trim

from requestlake.functions.text import normalize_text
from requestlake.operators.chains import resolve_chain_roots
from requestlake.operators.proximity import find_previous_nearby
from requestlake.operators.ranking import top_k
from requestlake.operators.runs import sessionize
from requestlake.operators.versions import get_latest_records
from requestlake.schema import KEY


def repeat_addresses(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return each ward's top `k` addresses by request count, among those with at least two."""
    type_counts = (
        _with_address(silver)
        .groupBy("ward", "address", "sr_type")
        .agg(
            count("*").alias("n"),
            count_if(isnull("closed_date")).alias("still_open"),
            F.max("created_date").alias("last_created"),
        )
    )
    addresses = type_counts.groupBy("ward", "address").agg(
        F.sum("n").alias("request_count"),
        count("sr_type").alias("distinct_types"),
        F.sum("still_open").alias("still_open"),
        F.max("last_created").alias("last_created"),
    )
    ranked = top_k(
        addresses.filter("request_count > 1"), "request_count", "address", k, ["ward"]
    )
    return ranked.select("ward", "rank", *addresses.columns[1:])


def repeat_request_episodes(silver: DataFrame, gap_hours: int = 168) -> DataFrame:
    """Sessionize requests by address and type, keeping episodes with two or more requests.

    Consecutive requests in an episode are at most `gap_hours` apart. Few `flagged_duplicates` in a
    long episode suggest a recurring problem rather than many reports of a single incident.
    """
    episodes = sessionize(
        _with_address(silver),
        ["address", "sr_type"],
        "created_date",
        gap_hours,
        request_count=lit(True),
        flagged_duplicates=col("duplicate"),
    )
    return episodes.filter("request_count > 1").withColumnsRenamed(
        {"first_time": "first_created", "last_time": "last_created"}
    )


def nearby_duplicate_candidates(
    silver: DataFrame, radius_m: float = 100, lookback_hours: int = 72
) -> DataFrame:
    """Match each potential duplicate to the latest earlier nearby request of the same type."""
    return find_previous_nearby(silver, radius_m, lookback_hours).drop("hours_apart")


def duplicate_chain_roots(bronze: DataFrame) -> DataFrame:
    """Resolve each duplicate request to the root of its parent chain, at any depth.

    Reads bronze because silver drops the parent column. See `resolve_chain_roots` for the outcomes.
    """
    roots = resolve_chain_roots(get_latest_records(bronze), KEY, "parent_sr_number")
    return roots.withColumnRenamed("root", "root_sr_number")


def _with_address(silver: DataFrame) -> DataFrame:
    non_blank = silver.filter(trim("street_address") != "")
    return non_blank.withColumn("address", normalize_text("street_address"))
