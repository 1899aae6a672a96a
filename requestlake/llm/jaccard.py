"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Prefix filtering relies on similar sets sharing at least two shingles in their prefixes (their
rarest shingles). A size-aware join generates the candidate pairs. Small prefixes enumerate their
2-subsets and use them as join keys. Large prefixes would have too many subsets, so they scan the
inverted lists of their shingles for sets that match at least twice. The boundary between small and
large minimises the estimated cost. Every candidate pair is then verified on the full sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from requestlake.llm.components import connected_components, relabel
from requestlake.llm.frames import document_key, join_by_document
from requestlake.llm.shingles import PARITY_WORDS, ranked_sets
from requestlake.operators.skew import skew_join
from requestlake.storage.scratch import Store, materialize, workspace

# Relative cost: a subset adds a row to several shuffles, a list entry only one join comparison.
_SUBSET_COST = 32

# Estimated length of a subset's inverted list as a fraction of its rarer shingle's list.
# Shingles from the same passage tend to co-occur.
_SUBSET_LIST_SHARE = 0.25

# All subsets of a small prefix must fit in one row. Longer prefixes are always scanned.
_MAX_BOUNDARY = 512

# Longer inverted lists are salted into several lanes, at most one per shuffle partition.
_LANE_ENTRIES = 256


@dataclass(frozen=True)
class Similarity:
    """Match settings: documents match if their shingles' Jaccard similarity reaches `threshold`.

    A shingle is a 64-bit hash of `shingle_words` consecutive words, split on ASCII whitespace with
    A-Z lowercased. A shorter text forms a single shingle. A text that is null or has no words has
    no shingles and never matches. `boundary` overrides the cost-based choice of the maximum length
    of a small prefix; it never affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    boundary: int | None = None

    def __post_init__(self) -> None:
        if not 0.5 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0.5 and at most 1, shingle_words positive"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Check if `overlap` meets the threshold for two sets whose sizes sum to `total_size`."""
        return (
            overlap * self.ratio.denominator
            >= (total_size - overlap) * self.ratio.numerator
        )


def jaccard_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles` and `component_id` for each row.

    `component_id` is the smallest id in the row's connected component. Identical sets are
    deduplicated before the join. Each set is first compared with the hubs of its inverted lists,
    which connects a cluster of near-duplicates in linear time. A second pass pairs only sets that
    aren't yet connected, so no edge that would merge two components is missed.

    Matching uses only the text, even when ids are duplicated or null. `component_id` is null only
    if every id in the component is null.
    """
    return _compute_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows with the smallest id in each `jaccard_groups` component, with all columns."""
    duplicates = _compute_groups(docs, similarity).filter("NOT doc_id <=> component_id")
    drop_keys = materialize(
        duplicates.select(document_key(col("variant")).alias("key")).distinct()
    )
    return join_by_document(docs, drop_keys, "left_anti")


def jaccard_links(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, and the mapping from documents to sets.

    A set is identified by its smallest `doc_id`. The first DataFrame has `doc_a`, `doc_b` and
    `jaccard`. The second has one row per input row, with `doc_id` and its set's `representative`.
    The number of pairs is quadratic in cluster size, so prefer `jaccard_groups` where possible.
    """
    with workspace(docs.sparkSession) as store:
        join = _JaccardJoin(docs, similarity, store)
        edges = join.verified(
            join.candidates(join.sets.withColumn("label", col("node")))
        )
        for side in "ab":
            doc_ids = join.sets.selectExpr(
                f"node AS {side}", f"first_doc AS doc_{side}"
            )
            edges = skew_join(store(edges), doc_ids, [side], "inner")
        pair_exprs = ["least(doc_a, doc_b) AS doc_a", "greatest(doc_a, doc_b) AS doc_b"]
        members = join.documents(join.sets.select("digest", "first_doc"))
        return (
            materialize(edges.selectExpr(*pair_exprs, "jaccard")),
            materialize(members.selectExpr("doc_id", "first_doc AS representative")),
        )


def choose_prefix_boundary(sets: DataFrame) -> int:
    """Return the prefix length cutoff that maximises the savings of enumeration over list scans.

    `sets` has the `frequencies` of each prefix's shingles, which bound their inverted list lengths.
    """
    length = size("frequencies")

    def estimate_saving(frequency: Column, position: Column) -> Column:
        n_subsets = length - 1 - position
        return frequency - n_subsets * (_SUBSET_COST + _SUBSET_LIST_SHARE * frequency)

    saving = aggregate(
        transform("frequencies", estimate_saving), lit(0.0), lambda acc, x: acc + x
    )
    histogram = (
        sets.filter(length <= _MAX_BOUNDARY)
        .groupBy(length)
        .agg(F.sum(saving))
        .collect()
    )
    lengths, savings = zip((0, 0), *sorted(histogram))
    cumulative_savings = list(accumulate(savings))
    return lengths[cumulative_savings.index(max(cumulative_savings))]


def _compute_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    with workspace(docs.sparkSession) as store:
        join = _JaccardJoin(docs, similarity, store)
        singletons = join.sets.withColumn("label", col("node"))
        hub_labels = connected_components(join.verified(join.hub_pairs()), store)
        cross_edges = join.verified(
            join.candidates(store(relabel(singletons, "label", hub_labels)))
        )
        labels = connected_components(
            cross_edges.select("a", "b").union(hub_labels), store
        )

        sets = store(
            relabel(singletons.select("digest", "first_doc", "label"), "label", labels)
        )
        min_doc_ids = store(
            sets.groupBy("label").agg(F.min("first_doc").alias("first_doc"))
        )
        representatives = skew_join(
            sets.select("digest", "label"), min_doc_ids, ["label"], "inner"
        )
        members = join.documents(store(representatives.drop("label")))
        return materialize(members.withColumnRenamed("first_doc", "component_id"))


class _JaccardJoin:
    """Stages of the similarity join. `sets` has one row per distinct set that may have a match."""

    def __init__(self, docs: DataFrame, similarity: Similarity, store: Store) -> None:
        self.similarity, self.store = similarity, store
        self.rows = store(ranked_sets(docs, similarity.shingle_words, similarity.ratio))
        self.described = self.rows.filter("node IS NOT NULL")
        self.sets = store(self._distinct_prefixes())
        override = similarity.boundary
        self.boundary = (
            choose_prefix_boundary(self.sets) if override is None else override
        )

    def documents(self, representatives: DataFrame) -> DataFrame:
        """Look up each input row's `first_doc` by digest. Rows with no digest use their own id."""
        rows = self.rows.selectExpr("doc_id", "variant", "size AS n_shingles", "digest")
        matched = skew_join(
            rows.filter("digest IS NOT NULL"), representatives, ["digest"], "inner"
        )
        unmatched = rows.filter("digest IS NULL").withColumn("first_doc", col("doc_id"))
        return unmatched.unionByName(matched).drop("digest")

    def hub_pairs(self) -> DataFrame:
        """Pair each set `a` with up to two hubs `b`, more central sets heading its inverted lists.

        Among hubs that pass the overlap filter, pick the most central and the one with most votes.
        """
        postings = self._entries(self.sets).select("key", "node", "leads", "votes")
        key_stats = postings.groupBy("key").agg(
            F.min(when(col("leads"), col("node"))).alias("hub"),
            F.max("node").alias("last"),
        )
        hubs = self.store(key_stats.filter("hub < last").drop("last"))
        matches = skew_join(postings, hubs, ["key"], "inner").filter("hub < node")
        votes = (
            matches.groupBy("node", "hub")
            .agg(F.sum("votes").alias("votes"))
            .filter("votes >= 2")
        )

        signature = struct("size", "n_shared", "parities")
        hub_signatures = self.sets.select(
            col("node").alias("hub"), signature.alias("b")
        )
        pairs = skew_join(self.store(votes), hub_signatures, ["hub"], "inner").join(
            self.sets.select("node", signature.alias("a")), "node"
        )
        best_hubs = array(F.min("hub"), min_by("hub", struct(-col("votes"), "hub")))
        hubs_by_node = (
            pairs.filter(self._may_link()).groupBy("node").agg(best_hubs.alias("hubs"))
        )
        return hubs_by_node.selectExpr(
            "node AS a", "explode(array_distinct(hubs)) AS b"
        )

    def candidates(self, sets: DataFrame) -> DataFrame:
        """Generate all candidate pairs (`a`, `b`) of `sets` with different `label` values."""
        entries = self._entries(sets)
        n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_stats = entries.groupBy("key").agg(
            F.min("label").alias("least"),
            F.max("label").alias("greatest"),
            bool_or("leads").alias("led"),
            F.min("size").alias("smallest"),
            least(ceil(count("*") / _LANE_ENTRIES), lit(n_partitions)).alias("lanes"),
        )
        active_keys = self.store(
            key_stats.filter("led AND least < greatest").drop("led", "greatest")
        )
        can_match = self.similarity.reached(col("room"), col("size") + col("smallest"))
        postings = self.store(
            skew_join(entries, active_keys, ["key"], "inner").filter(can_match)
        )

        # Exclude each list's minimum label, usually its largest group, from the probe side.
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        probe_side = postings.filter("label > least").withColumn("lane", all_salts)
        index_side = postings.withColumn("lane", pmod(xxhash64("node"), "lanes"))
        matches = probe_side.alias("a").join(index_side.alias("b"), ["key", "lane"])
        filtered = matches.filter("a.label > b.label AND (a.leads OR b.leads)").filter(
            self._may_link("a.room", "b.room")
        )
        pairs = filtered.selectExpr("a.node AS a", "b.node AS b", "a.votes")
        return (
            pairs.groupBy("a", "b")
            .agg(F.sum("votes").alias("votes"))
            .filter("votes >= 2")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (`a`, `b`) that meet the threshold, with their `jaccard` similarity."""
        nodes = self.store(pairs).select(
            "a", "b", explode(array("a", "b")).alias("node")
        )
        sets = skew_join(
            nodes, self.described.select("node", "size", "shared"), ["node"], "inner"
        )
        shingles = collect_list("shared")
        overlap = (
            size(array_intersect(shingles[0], shingles[1]))
            .cast("long")
            .alias("overlap")
        )
        pair_stats = sets.groupBy("a", "b").agg(overlap, F.sum("size").alias("sizes"))
        matches = pair_stats.filter(
            self.similarity.reached(col("overlap"), col("sizes"))
        )
        return matches.selectExpr("a", "b", "overlap / (sizes - overlap) AS jaccard")

    def _may_link(self, *limits: str) -> Column:
        """Check if `a` and `b` can match, bounding their overlap by their bitmaps and `limits`."""
        hamming = sum(
            expr(f"bit_count(a.parities[{i}] ^ b.parities[{i}])")
            for i in range(PARITY_WORDS)
        )
        bitmap_bound = shiftright(col("a.n_shared") + col("b.n_shared") - hamming, 1)
        max_overlap = least(bitmap_bound, "a.n_shared", "b.n_shared", *limits)
        return self.similarity.reached(max_overlap, col("a.size") + col("b.size"))

    def _distinct_prefixes(self) -> DataFrame:
        """Deduplicate sets and take prefixes, omitting the last (minimum overlap - 2) shingles."""
        num, denom = self.similarity.ratio.as_integer_ratio()
        prefix_length = (
            f"int(size(shared) - (size * {num} + {denom - 1}) DIV {denom} + 2)"
        )
        set_summary = struct(
            "node",
            "size",
            "parities",
            size("shared").cast("long").alias("n_shared"),
            expr(f"slice(shared, 1, {prefix_length}) AS prefix"),
            expr(f"slice(frequencies, 1, {prefix_length}) AS frequencies"),
        )
        by_digest = self.rows.filter("digest IS NOT NULL").groupBy("digest")
        representative = min_by(set_summary, "node").alias("first")
        return by_digest.agg(F.min("doc_id").alias("first_doc"), representative).select(
            "digest", "first_doc", "first.*"
        )

    def _entries(self, sets: DataFrame) -> DataFrame:
        """Build inverted index postings whose `key` is a shingle or a 2-subset of shingles.

        Two sets are paired on a key only if `leads` is true for at least one: a large set for a
        shingle key, or a small set for a subset key. `votes` is the number of common shingles that
        a key match implies. If these are among the pair's first two common shingles, each
        posting's `room` is an upper bound on the overlap.
        """
        is_small = f"size(prefix) <= {self.boundary}"
        shingle_entries = f"""transform(prefix, (shingle, i) -> struct(
            shingle AS key, 1 AS votes, NOT {is_small} AS leads,
            n_shared - greatest(i - 1, 0) AS room))"""
        subset_entries = f"""flatten(transform(if({is_small}, prefix, array()), (second, i) ->
            transform(slice(prefix, 1, i), first -> struct(
                xxhash64(first, second) AS key, 2 AS votes, true AS leads,
                n_shared - (i - 1) AS room))))"""
        entries = sets.selectExpr(
            "*", f"inline(concat({shingle_entries}, {subset_entries}))"
        )
        return entries.drop("digest", "first_doc", "prefix", "frequencies")
