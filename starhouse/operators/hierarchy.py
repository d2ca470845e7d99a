"""Flatten a parent-child hierarchy of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from starhouse.operators.joins import filled, lookup
from starhouse.sources.scratch import IterationStore, checkpoint, write_with_metrics


def roll_up(nodes: DataFrame, node: str, parent: str, amount: str) -> DataFrame:
    """Return each node and its amount, with its ``root``, ``depth`` and ``subtree_total``.

    A node whose parent is null, itself or unknown is a root. All three results are null for nodes in or below a cycle.

    Uses pointer jumping: each node points to the ancestor ``stride`` levels up and holds the total of the nodes fewer
    than ``stride`` levels below it. Each iteration doubles the stride, so a chain of a million nodes takes twenty
    iterations. The state stays at one row per node; ancestor-descendant pairs are never materialized.
    """
    nodes = checkpoint(
        nodes.selectExpr(
            f"{node} AS node", f"nullif({parent}, {node}) AS parent", f"{amount} AS own"
        )
    )
    pointers = lookup(
        nodes, nodes.selectExpr("node AS parent", "node AS ancestor"), ["parent"]
    ).selectExpr(
        "node",
        "own",
        "ancestor",
        "if(ancestor IS NULL, node, NULL) AS root",
        "if(ancestor IS NULL, 0, NULL) AS depth",
        # Use a wide decimal to avoid overflow: totals in a cycle double every iteration until they are discarded.
        "CAST(own AS DECIMAL(38, 0)) AS total",
    )
    stride = 1
    resolved_count = 0
    store = IterationStore()
    while True:
        state, metrics = write_with_metrics(
            store.save, pointers, rooted=count("root"), climbing=count("ancestor")
        )
        if not metrics["climbing"] or metrics["rooted"] == resolved_count:
            break
        pointers = _pointer_jump(state, stride)
        stride = stride * 2
        resolved_count = metrics["rooted"]
    subtree_total = when(col("root").isNotNull(), col("total").cast("bigint"))
    return state.select(
        col("node").alias(node),
        col("own").alias(amount),
        "root",
        "depth",
        subtree_total.alias("subtree_total"),
    )


def _pointer_jump(state: DataFrame, stride: int) -> DataFrame:
    unresolved = filled(state, ["ancestor"])
    ancestors = state.selectExpr(
        "node AS ancestor", "struct(ancestor, root, depth) AS above"
    )
    advanced = lookup(unresolved, ancestors, ["ancestor"]).selectExpr(
        "node",
        "own",
        "above.ancestor",
        "above.root",
        f"above.depth + {stride} AS depth",
        "total",
    )
    descendant_totals = unresolved.groupBy(col("ancestor").alias("node")).agg(
        F.sum("total").alias("from_below")
    )
    joined = lookup(
        state.where("ancestor IS NULL").unionByName(advanced),
        descendant_totals,
        ["node"],
    )
    return joined.withColumn("total", expr("total + coalesce(from_below, 0)")).drop(
        "from_below"
    )
