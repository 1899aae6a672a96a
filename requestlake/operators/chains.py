"""Root resolution for chains of parent links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from requestlake.operators.skew import skew_join
from requestlake.storage.scratch import materialize, workspace


def resolve_chain_roots(nodes: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Find the root of every node with a non-null parent. `nodes` must have one row per key.

    The result has the key, its `root`, the `depth` in edges, and an `outcome`: `resolved` if the
    root has no parent, `dangling` if it references a missing parent, and `cycle`, with null root
    and depth, if the chain leads into a cycle.

    Uses pointer jumping: each iteration replaces a node's pointer with its ancestor's, doubling
    the distance covered, so a million-edge chain takes twenty iterations. Every iteration resolves
    part of each acyclic chain, so once one makes no progress, all pending nodes lead into cycles.
    """
    with workspace(nodes.sparkSession) as checkpoint:
        edges = checkpoint(
            nodes.select(col(key).alias("node"), col(parent_col).alias("parent"))
        )
        finished_df, pending_df = _split_by_outcome(checkpoint(_init_traces(edges)))
        previous_pending_count = None
        while (pending_count := pending_df.count()) not in (0, previous_pending_count):
            previous_pending_count = pending_count
            advanced_df = checkpoint(
                _jump_pointers(pending_df, finished_df.union(pending_df))
            )
            newly_finished_df, pending_df = _split_by_outcome(advanced_df)
            finished_df = finished_df.union(newly_finished_df)
        traces = finished_df.union(pending_df).selectExpr(
            f"node AS {key}",
            "if(outcome IS NULL, NULL, root) AS root",
            "int(if(outcome IS NULL, NULL, depth)) AS depth",
            "coalesce(outcome, 'cycle') AS outcome",
        )
        return materialize(traces)


def _init_traces(edges: DataFrame) -> DataFrame:
    parents = edges.select(
        col("node").alias("parent"), isnull("parent").alias("is_root")
    )
    joined_df = skew_join(
        edges.filter("parent IS NOT NULL"), parents, ["parent"], "left"
    )
    return joined_df.selectExpr(
        "node",
        "if(is_root IS NULL, node, parent) AS root",
        "if(is_root IS NULL, 0L, 1L) AS depth",
        "CASE WHEN is_root IS NULL THEN 'dangling' WHEN is_root THEN 'resolved' END AS outcome",
    )


def _jump_pointers(pending_df: DataFrame, traces: DataFrame) -> DataFrame:
    ancestors = traces.selectExpr(
        "node AS root", "struct(root, depth, outcome) AS onward"
    )
    advanced_df = skew_join(pending_df, ancestors, ["root"], "inner").selectExpr(
        "node", "onward.root", "depth + onward.depth AS depth", "onward.outcome"
    )
    # Without rebalancing, each iteration could write as many files as all previous ones combined.
    return advanced_df.hint("rebalance")


def _split_by_outcome(traces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split nodes into finished and pending. Only pending nodes advance in the next iteration."""
    return traces.filter("outcome IS NOT NULL"), traces.filter("outcome IS NULL")
