"""Connected components by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.operators.joins import lookup_join
from recallmill.sources.scratch import materialize


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; a component's root is its smallest node.

    ``input_edges`` has two non-null node columns of the same orderable type. Each iteration roughly
    halves path lengths and never increases the edge count. No component is ever collected into a
    single task.
    """
    src, dst = input_edges.columns
    edges = materialize(
        input_edges.select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
        .where(F.col("high") != F.col("low"))
        .distinct()
    )
    while True:
        edges = materialize(_contract(edges.select("high", "low")))
        if edges.where("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _contract(edges: DataFrame) -> DataFrame:
    """Rewire each edge one step towards smaller nodes, preserving the connected components.

    A node's parent is the minimum of its smaller neighbours. The edge to the parent is redirected
    to the grandparent (pointer jumping); any other edge is replaced by an edge between the parents
    of its endpoints (hooking).
    """
    parents = edges.groupBy("high").agg(F.min("low"))
    with_parents = lookup_join(edges, parents.toDF("high", "high_parent"), ["high"])
    with_parents = lookup_join(with_parents, parents.toDF("low", "low_parent"), ["low"])
    is_parent_edge = F.col("low") == F.col("high_parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
    dst = F.coalesce("low_parent", "low")
    return (
        with_parents.where(src != dst)
        .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .agg(
            F.bool_or(~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved")
        )
    )


def with_components(
    nodes: DataFrame, node_col: str, weight_col: str, edges: DataFrame
) -> DataFrame:
    """Return each node with its component's smallest node, size and sum of ``weight_col``.

    The added columns are ``root``, ``members`` and ``total``. An isolated node forms its own
    component.
    """
    roots = component_roots(edges).withColumnRenamed("node", node_col)
    members = materialize(
        nodes.join(roots, node_col, "left").select(
            node_col, weight_col, F.coalesce("root", node_col).alias("root")
        )
    )
    component_stats = (
        members.groupBy("root")
        .agg(F.count("*").alias("members"), F.sum(weight_col).alias("total"))
        .where(F.col("members") > 1)
    )
    return lookup_join(members, component_stats, ["root"]).select(
        node_col,
        "root",
        F.coalesce("members", F.lit(1)).alias("members"),
        F.coalesce("total", weight_col).alias("total"),
    )
