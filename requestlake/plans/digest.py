"""Build the daily report from silver. Delivery, such as by email, is left to the caller."""

from datetime import date
from html import escape
from operator import attrgetter
from uuid import uuid4

from pyspark.sql import DataFrame, Row

from requestlake.functions.text import long_date
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.reports.activity import daily_digest
from requestlake.storage.layouts import prefilter_changed_on

DIGEST = "digest"

_RANKING_TITLES = {
    "top_types": "Most requested services",
    "top_wards": "Wards with most new requests",
}


def publish_digest(lake: Lake, day: date) -> DataFrame:
    """Write the report for `day` as a table and an HTML page, and return its rows.

    There is one page per day. If a rerun changes it, the previous version is moved to `superseded`.
    """
    report = lake.report(day)
    requests = prefilter_changed_on(lake.silver.table(REQUESTS), day)
    digest = report.replace_table(DIGEST, daily_digest(requests, day))
    html = _render_html(
        digest.withColumn("long_date", long_date("report_date")).collect()
    )
    html_file = report.folder / f"daily_report_{day.isoformat()}.html"
    if html_file.exists() and html_file.read_text() != html:
        html_file.move_to(lake.root / "superseded" / uuid4().hex / html_file.name)
    if not html_file.exists():
        html_file.write_text(html)
    return digest


def _render_html(digest: list[Row]) -> str:
    """Render the collected digest rows (about a dozen) as an HTML page."""
    day = digest[0].report_date
    formatted_date = digest[0].long_date
    lines = [
        '<!DOCTYPE html><html lang="en"><meta charset="utf-8">',
        f"<title>Service requests: {day}</title>",
        f'<h1>Service requests on <time datetime="{day}">{formatted_date}</time></h1>',
    ]
    summary_rows = sorted(
        (row for row in digest if row.rank is None), key=attrgetter("section")
    )
    lines += [
        f"<p>{row.label}: <strong>{row.value_text}</strong></p>" for row in summary_rows
    ]
    for section, heading in _RANKING_TITLES.items():
        ranking = sorted(
            (row for row in digest if row.section == section), key=attrgetter("rank")
        )
        lines += [
            f"<h2>{heading}</h2>",
            "<ol>",
            *map(_render_list_item, ranking),
            "</ol>",
        ]
    return "\n".join([*lines, "</html>", ""])


def _render_list_item(row: Row) -> str:
    label = "(no type given)" if row.label is None else escape(row.label)
    return f'<li>{label} <meter max="100" value="{row.pct_of_max}"></meter> {row.value_text}</li>'
