"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from requestlake.operators.skew import skew_join
from requestlake.storage.scratch import Store


def connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to a `label`, the smallest node in its component.

    The smallest node itself is omitted. Each iteration hooks every node to its smallest neighbour
    and contracts the resulting trees. Two iterations at least halve a component, and a star graph
    of any size takes one.
    """
    remaining_df = store(_normalize_edges(edges_df))
    labels_df = remaining_df.selectExpr("a AS node", "b AS label").limit(0)
    while not remaining_df.isEmpty():
        parents_df = remaining_df.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("label")
        )
        roots_df = _compress_paths(store(parents_df), store)
        labels_df = store(relabel(labels_df, "label", roots_df).union(roots_df))
        remaining_df = store(
            _normalize_edges(
                relabel(relabel(remaining_df, "b", roots_df), "a", roots_df)
            )
        )
    return labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label, if it has one."""
    lookup_df = labels_df.select(
        col("node").alias(column), col("label").alias("_label")
    )
    joined_df = skew_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _compress_paths(parents_df: DataFrame, store: Store) -> DataFrame:
    """Resolve each node to its root by pointer jumping, halving the distance per iteration."""
    while True:
        grandparents_df = parents_df.selectExpr("node AS label", "label AS onward")
        joined_df = skew_join(parents_df, grandparents_df, ["label"], "left")
        if joined_df.filter("onward IS NOT NULL").isEmpty():
            return parents_df
        parents_df = store(
            joined_df.selectExpr("node", "coalesce(onward, label) AS label")
        )
