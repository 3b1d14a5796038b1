"""Graph algorithms built from joins and aggregations. Each takes a logarithmic number of iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import coalesce_zero
from deskwatch.operators.joins import repartition_for_skew_join
from deskwatch.operators.salting import salted_join
from deskwatch.sources.scratch import LoopState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the minimum node in its component.

    Edges are rewired until every component is a star around its minimum node, as in Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows.
    """
    high = F.greatest("a", "b").alias("node")
    low = F.least("a", "b").alias("other")
    star_edges = edges.filter(F.col("a") != F.col("b")).select(high, low)
    loop = LoopState()
    while True:
        large_star_edges = _large_star(star_edges)
        star_edges, _ = loop.advance(
            _small_star(large_star_edges, star_edges.groupBy("node").count())
        )
        if _is_star_forest(star_edges):
            roots = star_edges.select(F.col("other").alias("node"), "other").distinct()
            return star_edges.unionByName(roots).withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("least")
    )
    joined_df = salted_join(edges, min_neighbours, ["other"], "node", "left")
    return joined_df.select("node", F.coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame, counts: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum, given per-node edge ``counts``."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    edges = salted_join(
        edges.distinct(), min_neighbours, ["node"], "other", counts=counts
    )
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return edges.select(
        source_node.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has no other neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    not_converged = (F.count("*") > 1) & F.bool_or(F.col("other") < F.col("node"))
    return (
        edges_by_node.agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def sum_over_descendants(nodes: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Sum ``amount_cols`` over each ``node`` and all of its descendants, linked by ``parent``.

    A node with a null or unknown parent is a root, and cycles are allowed. Sums propagate upwards
    by pointer doubling, so each iteration holds one row per node rather than one per
    ancestor-descendant pair. Propagation never terminates on a cycle, so nodes on a cycle get the
    total of their component instead.
    """
    nodes = materialize(nodes)
    parent_lookup = nodes.select(
        F.col("node").alias("parent"), F.col("node").alias("ancestor")
    )
    state = nodes.join(parent_lookup, "parent", "left").select(
        "node", "ancestor", F.col("node").alias("least_seen"), *amount_cols
    )
    loop, prev_num_reached = LoopState(), None
    while True:
        state, _ = loop.advance(_pointer_doubling_step(state, amount_cols))
        num_active, num_reached, num_relabelled = state.agg(
            F.count("ancestor"), F.count_if("reached"), F.count_if("relabelled")
        ).first()
        if not num_active:
            return state.select("node", *amount_cols)
        # Once doubling the distance no longer reduces the number of reached nodes, only cycles remain.
        if num_reached == prev_num_reached and not num_relabelled:
            return _resolve_cycles(nodes, state, amount_cols)
        prev_num_reached = num_reached


def _pointer_doubling_step(state: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Double n, where each node holds its n-th ancestor and sums over nodes under n hops below it."""
    incoming_sums = (
        state.dropna(subset="ancestor")
        .groupBy(F.col("ancestor").alias("node"))
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in amount_cols)).alias("inflow")
        )
    )
    ancestor_lookup = state.select(
        F.col("node").alias("via"), F.struct("ancestor", "least_seen").alias("up")
    )
    # Nodes with no ancestor join to themselves to avoid skew from null join keys.
    joined_df = (
        state.join(incoming_sums, "node", "left")
        .withColumn("via", F.coalesce("ancestor", "node"))
        .join(ancestor_lookup, "via")
    )
    is_reached = F.col("inflow").isNotNull()
    return joined_df.select(
        "node",
        "up.ancestor",
        F.least("least_seen", "up.least_seen").alias("least_seen"),
        *(
            (F.col(name) + coalesce_zero(F.col("inflow")[name])).alias(name)
            for name in amount_cols
        ),
        is_reached.alias("reached"),
        (is_reached & (F.col("up.least_seen") < F.col("least_seen"))).alias(
            "relabelled"
        ),
    )


def _resolve_cycles(
    nodes: DataFrame, state: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    cycle_nodes = state.filter("reached").select(
        "node", F.col("least_seen").alias("circle")
    )
    component_totals = (
        nodes.join(state.select("node", "ancestor"), "node")
        .join(cycle_nodes.withColumnRenamed("node", "ancestor"), "ancestor")
        .groupBy("circle")
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
    )
    cycle_totals = cycle_nodes.join(
        repartition_for_skew_join(component_totals), "circle"
    ).drop("circle")
    return (
        state.filter(~F.col("reached"))
        .select("node", *amount_cols)
        .unionByName(cycle_totals)
    )
