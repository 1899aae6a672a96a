"""Reconstruct limit/offset paginated reads ("pulls") from the source's response log.

A response is valid if its status is 200 and its body is a JSON array of objects. The latest valid
response for an offset is used as that page. A pull ends at the first page with fewer records than
its limit, and is complete if the pages up to that point have no gaps or overlaps.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull

from requestlake.operators.ranking import count_by
from requestlake.operators.skew import skew_join
from requestlake.sources.bodies import with_record_count, explode_records
from requestlake.storage.scratch import materialize
from requestlake.storage.tables import Layer

log = logging.getLogger(__name__)

INCOMPLETE_PULLS = "incomplete_pulls"


def read_paged(responses: DataFrame, rejects: Layer) -> DataFrame:
    """Return the records of complete pulls, with their `pull_id` and `position` in the pull.

    Incomplete pulls are excluded entirely, since partial data would look like a low-volume day.
    They are logged and written to a table in `rejects` so that they can be fetched again.
    """
    offsets = _summarize_offsets(responses)
    incomplete = rejects.replace_table(
        INCOMPLETE_PULLS, _summarize_pulls(offsets).filter("NOT is_complete")
    )
    if incomplete_count := incomplete.count():
        log.warning(
            "%d incomplete pulls held back; see %s",
            incomplete_count,
            rejects.folder.path,
        )
    pages = skew_join(offsets, incomplete.select("pull_id"), ["pull_id"], "left_anti")
    return _read_records_at_offsets(pages, responses)


def audit_pulls(responses: DataFrame) -> DataFrame:
    """Return each pull's completeness and its counts of responses, invalid responses, pages,
    records and duplicate records. Duplicates indicate that source rows shifted during the read.
    """
    offsets = _summarize_offsets(responses)
    distinct_records = (
        _read_records_at_offsets(offsets, responses).drop("position").distinct()
    )
    pulls = _summarize_pulls(offsets).join(
        count_by(distinct_records, "pull_id", name="different"), "pull_id", "left"
    )
    return pulls.selectExpr(
        "pull_id",
        "answers",
        "bad_answers",
        "pages",
        "records",
        "records - coalesce(different, 0) AS repeated_records",
        "is_complete",
    )


def _summarize_offsets(responses: DataFrame) -> DataFrame:
    """Return one narrow row per pull and offset, with response counts and its `page`, if usable."""
    masked_responses = responses.withColumn(
        "body", expr("if(http_status = 200, body, NULL)")
    )
    with_counts = with_record_count(masked_responses)
    page_expr = "struct(response_id, records, records < page_limit AS is_short)"
    offsets = materialize(
        with_counts.groupBy("pull_id", "page_offset").agg(
            count("*").alias("answers"),
            count_if(isnull("records")).alias("bad_answers"),
            expr(f"max({page_expr}) FILTER (WHERE records IS NOT NULL)").alias("page"),
        )
    )
    last_offsets = (
        offsets.filter("page.is_short")
        .groupBy("pull_id")
        .agg(F.min("page_offset").alias("last"))
    )
    with_last_offset = skew_join(offsets, last_offsets, ["pull_id"], "left")
    return with_last_offset.withColumn(
        "page", expr("if(page_offset > last, NULL, page)")
    ).drop("last")


def _summarize_pulls(offsets: DataFrame) -> DataFrame:
    totals = offsets.groupBy("pull_id").agg(
        F.sum("answers").alias("answers"),
        F.sum("bad_answers").alias("bad_answers"),
        count("page").alias("pages"),
        expr("coalesce(sum(page.records), 0)").alias("records"),
        expr("count_if(page.is_short) > 0").alias("has_end"),
        expr("min(page_offset) FILTER (WHERE page IS NOT NULL) <=> 0").alias(
            "has_start"
        ),
    )
    with_completeness = totals.join(
        _pulls_with_gaps(offsets), "pull_id", "left"
    ).withColumn("is_complete", expr("has_start AND has_end AND gaps IS NULL"))
    return with_completeness.drop("has_start", "has_end", "gaps")


def _pulls_with_gaps(offsets: DataFrame) -> DataFrame:
    """Find pulls with non-contiguous pages, without sorting a whole pull in a single task.

    Pages are contiguous if every page after the first starts where exactly one non-final page ends.
    """
    pages = offsets.filter("page IS NOT NULL")
    starts = pages.filter("page_offset != 0").selectExpr(
        "pull_id", "page_offset AS seam", "1 AS n"
    )
    ends = pages.filter("NOT page.is_short").selectExpr(
        "pull_id", "try_add(page_offset, nullif(page.records, 0))", "-1"
    )
    boundaries = (
        starts.union(ends).groupBy("pull_id", "seam").agg(F.sum("n").alias("n"))
    )
    return count_by(boundaries.filter("n != 0"), "pull_id", name="gaps")


def _read_records_at_offsets(offsets: DataFrame, responses: DataFrame) -> DataFrame:
    response_ids = offsets.filter("page IS NOT NULL").select("page.response_id")
    bodies = responses.join(materialize(response_ids), "response_id", "left_semi")
    records = explode_records(bodies.select("pull_id", "page_offset", "body")).filter(
        "index >= 0"
    )
    return records.selectExpr("pull_id", "page_offset + index AS position", "record.*")
