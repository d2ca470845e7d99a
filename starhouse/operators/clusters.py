"""Cluster members that are linked, directly or transitively, by shared values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from starhouse.operators.joins import filled, lookup
from starhouse.sources.scratch import IterationStore, checkpoint, write_with_metrics


def cluster_by_shared_value(
    rows: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Return each non-null member with its cluster's ``lowest`` member and ``cluster_size``.

    Members that share a value are linked to the minimum member instead of pairwise, so the number of edges grows
    linearly with the number of members.
    """
    pairs = checkpoint(
        filled(rows, [member_col])
        .select(col(member_col).alias("high"), value_col)
        .distinct()
    )
    min_members = pairs.groupBy(value_col).agg(F.min("high").alias("low"))
    edges = (
        lookup(filled(pairs, [value_col]), min_members, [value_col])
        .where("high > low")
        .select("high", "low")
    )
    roots = find_connected_components(edges)
    sizes = roots.groupBy(col("low").alias("lowest")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    labeled = lookup(pairs.select("high").distinct(), roots, ["high"]).withColumn(
        "lowest", coalesce("low", "high")
    )
    return lookup(labeled, sizes, ["lowest"]).select(
        col("high").alias(member_col),
        "lowest",
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``high > low`` edges until every node points directly to the minimum node of its component.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and the iteration count is polylogarithmic even on chains.
    """
    edges = checkpoint(edges.distinct())
    store = IterationStore()
    while True:
        min_neighbors = (
            edges.groupBy("high")
            .agg(F.min("low").alias("onward"))
            .withColumnRenamed("high", "low")
        )
        large_star = lookup(edges, min_neighbors, ["low"]).selectExpr(
            "high", "coalesce(onward, low) AS low", "onward IS NOT NULL AS moved"
        )
        min_edges = large_star.groupBy("high").agg(
            F.min("low").alias("low"), F.max("moved").alias("moved")
        )
        redirected = (
            lookup(large_star, min_edges.selectExpr("high", "low AS lowest"), ["high"])
            .where("low > lowest")
            .selectExpr("low AS high", "lowest AS low", "true AS moved")
        )
        small_star = (
            min_edges.unionByName(redirected)
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = write_with_metrics(
            store.save, small_star, moved=count_if("moved")
        )
        edges = edges.drop("moved")
        if not metrics["moved"]:
            return edges
