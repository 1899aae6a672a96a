"""Allowing and blocking pages by their URL, with lists of any size and SQL functions alone.

Every URL is expanded into the few keys under which a list could hold it. A blocked Bloom filter
discards nearly all unlisted keys where they are read, and only the possible hits go on to the exact
hash join that removes the false ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from requestlake.llm.blocked_bloom import MAX_BLOCKS, BlockedBloomFilter
from requestlake.llm.urls import (
    canonical_url,
    domain_suffixes,
    extract_host,
    lower_ascii,
    extract_path,
)
from requestlake.operators.skew import skew_join
from requestlake.storage.scratch import materialize, workspace

ALLOW, BLOCK = "allow", "block"


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: DataFrame,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Judge the `url` of every page: by the longest rule that fits, or else by the blocklist.

    `blocklist` has a `url` column, and blocks the pages with the same `canonical_url`. `rules` has
    `host`, `path` and `verdict`. A rule fits its host and all subdomains, where the page's path
    starts with the rule's; a null path fits all. Of equally long rules, one that blocks wins, then
    the greater text. Entries without a host, and rules with another verdict, are ignored.

    The result has `page_id`, `host`, `path`, `rule` (its host and path, or null), `verdict` and
    `listed`, for every row of `pages`. A URL that is null or lacks `://` has an empty host and
    path, and is allowed. Repeated rows fare alike, other columns are ignored, and any of the three
    tables may be empty. `max_blocks` bounds the Bloom filter, and never affects the result.
    """
    with workspace(pages.sparkSession) as store:
        entries = store(_entries(blocklist, rules))
        count, max_labels, path_lengths = entries.select(
            F.count("*"),
            F.max(size(split("key.host", r"\."))),
            collect_set(when(isnotnull("rule"), length("key.rest"))),
        ).first()
        bloom = BlockedBloomFilter.of(entries, "key", count, max_blocks)

        urls = pages.select(
            "url", extract_host("url").alias("host"), extract_path("url").alias("path")
        )
        keys = urls.select(
            "url", explode(_keys(max_labels or 1, path_lengths)).alias("key")
        )
        possible = store(bloom.possible_hits(keys, "key"))
        hits = skew_join(possible, entries.hint("shuffle_hash"), ["key"], "inner")
        precedence = struct(length("rule").alias("length"), "verdict", "rule")
        decisions = materialize(
            hits.groupBy("url")
            .agg(
                F.max(precedence).alias("best"), bool_or(isnull("rule")).alias("listed")
            )
            .select("url", "best.rule", "best.verdict", "listed")
        )
    return skew_join(pages.select("page_id", "url"), decisions, ["url"], "left").select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        coalesce("verdict", lit(ALLOW)).alias("verdict"),
        coalesce("listed", lit(False)).alias("listed"),
    )


def _entries(blocklist: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per `key` with its `verdict`, and the text of its `rule` unless it is a URL."""
    listed = blocklist.select(
        _blocklist_key().alias("key"), lit(BLOCK).alias("verdict")
    )
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    ruled = rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        _key(host, path).alias("key"), "verdict", concat(host, path).alias("rule")
    )
    entries = ruled.unionByName(
        listed.filter("key.rest IS NOT NULL"), allowMissingColumns=True
    )
    return entries.groupBy("key", "rule").agg(
        when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _keys(max_labels: int, path_lengths: list[int]) -> Column:
    """The canonical URL, and each domain with each start of the path that a rule could have."""
    path = col("path")
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= length(path)
    )
    by_domain = transform(
        domain_suffixes(col("host"), max_labels),
        lambda domain: transform(lengths, lambda n: _key(domain, left(path, n))),
    )
    return when(col("host") != "", concat(array(_blocklist_key()), flatten(by_domain)))


def _blocklist_key() -> Column:
    """No rule has an empty host, so a listed URL can't be mistaken for one."""
    return _key(lit(""), canonical_url("url"))


def _key(host: Column, rest: Column) -> Column:
    return struct(host.alias("host"), rest.alias("rest"))
