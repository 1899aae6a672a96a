"""Extract the main text of web pages by removing each site's template.

The first pass hashes the element subtrees of every page, and Spark counts them per host. The second
pass removes the subtrees that recur across a page's host. Counting can't detect boilerplate that
varies by page, such as reader comments, or any on hosts with few pages; those cases are handled by
markup heuristics on the remaining content.

Templates for the largest hosts are broadcast to avoid shuffling their pages. Only pages from the
smaller hosts go through the skew-aware join on host.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lpad,
    octet_length,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from requestlake.llm.article import extract_main_blocks
from requestlake.llm.frames import map_texts, unique_column_name, with_struct_fields
from requestlake.llm.page_tree import parse_page
from requestlake.llm.urls import extract_host
from requestlake.operators.skew import is_hot_key, skew_join
from requestlake.storage.scratch import materialize, workspace

# Limits on host count and total size when broadcasting the templates of the largest hosts.
LARGE_HOSTS = 1_000
BROADCAST_BYTES = 8 * 2**20


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of its host's template.

    It must appear in at least `min_pages` distinct pages and at least `min_share` of the host's
    pages. Articles can quote each other, so article paragraphs use the stricter `article_` values.
    """

    min_pages: int = 4
    min_share: float = 0.01
    article_min_pages: int = 8
    article_min_share: float = 0.7

    def __post_init__(self) -> None:
        if self.min_pages < 2 or self.min_share <= 0:
            raise ValueError("a template needs at least two pages and a positive share")


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Add the main `text` from each full `html`, its `n_chars`, and the `n_template_chars` removed.

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are joined by newlines. Null or malformed markup yields any recoverable text, possibly an empty
    string. A page whose `url` is null or has no host belongs to no site and has no template.
    Duplicate rows get the same result, empty input gives empty output, and other columns are
    preserved unless an output column has the same name.
    """
    host_col = unique_column_name(pages, "host")
    template_col = unique_column_name(pages, "template")
    host_templates = site_templates(pages, thresholds)
    templates = host_templates.select(
        col("host").alias(host_col),
        struct(_pack_digests("recurring"), _pack_digests("ubiquitous")).alias(
            template_col
        ),
    )
    pages_with_host = pages.withColumn(host_col, extract_host("url"))
    is_large_host = is_hot_key([host_col], _largest_hosts(host_templates))
    large_host_pages = pages_with_host.filter(is_large_host).join(
        broadcast(templates.filter(is_large_host)), host_col, "left"
    )
    small_host_pages = skew_join(
        pages_with_host.filter(~is_large_host),
        templates.filter(~is_large_host),
        [host_col],
        "left",
    )
    result_schema = "text string, n_chars long, n_template_chars long"
    extracted = map_texts(_extract_main_texts, result_schema, "html", col(template_col))
    return with_struct_fields(large_host_pages.union(small_host_pages), extracted).drop(
        host_col, template_col
    )


def site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return `host_pages` and the `recurring` subtree digests for each `host` with a template.

    `ubiquitous` lists the digests that also meet the article thresholds. Duplicate pages count
    once. Regardless of page count, a host's list length is bounded by its mean number of subtrees
    per page divided by `min_share`.
    """
    digests = map_texts(_subtree_digests, "page long, subtrees array<long>", "html")
    pages_with_host = pages.select(extract_host("url").alias("host"), "html").filter(
        "host != ''"
    )
    with workspace(pages.sparkSession) as store:
        distinct_pages = store(
            with_struct_fields(pages_with_host, digests)
            .drop("html")
            .dropDuplicates(["host", "page"])
        )
        host_totals = store(
            distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
        )
        occurrences = distinct_pages.select(
            "host", explode("subtrees").alias("subtree")
        )
        subtree_counts = occurrences.groupBy("host", "subtree").agg(
            count("*").alias("pages")
        )
        candidates = store(subtree_counts.filter(col("pages") >= thresholds.min_pages))

        share = col("pages") / col("host_pages")
        is_ubiquitous = (col("pages") >= thresholds.article_min_pages) & (
            share >= thresholds.article_min_share
        )
        recurring = skew_join(candidates, host_totals, ["host"], "inner").filter(
            share >= thresholds.min_share
        )
        return materialize(
            recurring.groupBy("host", "host_pages").agg(
                collect_list("subtree").alias("recurring"),
                collect_list(when(is_ubiquitous, col("subtree"))).alias("ubiquitous"),
            )
        )


def _largest_hosts(templates: DataFrame) -> list[int]:
    """Return the hashes of the hosts with the most pages, up to the broadcast limits."""
    size = octet_length("host") + 8 * (F.size("recurring") + F.size("ubiquitous")).cast(
        "long"
    )
    host_sizes = templates.select(
        xxhash64("host").alias("key"), "host_pages", size.alias("size")
    )
    top_hosts = host_sizes.orderBy(desc("host_pages"), "key").take(LARGE_HOSTS)
    running_totals = accumulate(row["size"] for row in top_hosts)
    return [
        row["key"]
        for row, total in zip(top_hosts, running_totals)
        if total <= BROADCAST_BYTES
    ]


def _subtree_digests(pages: list[bytes]) -> Iterator[tuple]:
    for html in pages:
        elements = parse_page(html.decode(errors="replace")).elements
        yield elements[0].digest, {
            element.digest for element in elements[1:] if element.chars
        }


def _extract_main_texts(
    pages: list[bytes], templates: list[dict | None]
) -> Iterator[tuple]:
    for html, template in zip(pages, templates):
        page = parse_page(html.decode(errors="replace"))
        recurring, ubiquitous = (
            {
                element
                for element in page.elements
                if element.digest.to_bytes(8, signed=True) in digests
            }
            for digests in (template.values() if template else (b"", b""))
        )
        blocks, n_template_chars = extract_main_blocks(page, recurring, ubiquitous)
        text = "\n".join(block.text for block in blocks)
        yield text, len(text), n_template_chars


def _pack_digests(digests_col: str) -> Column:
    """Pack a digest array into one binary value, which is much cheaper to serialize per page."""
    hex_digests = transform(digests_col, lambda digest: lpad(F.hex(digest), 16, "0"))
    return unhex(array_join(hex_digests, "")).alias(digests_col)
