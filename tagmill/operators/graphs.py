"""Hierarchies and connected components of any depth, in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and survives executor loss.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmill.operators.distribution import lookup
from tagmill.sources.workspace import materialize, materialize_counting


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``node``'s ``status``, ``root`` and ``depth`` by following ``parent`` edges.

    The status is ``rooted``, ``orphaned`` (an ancestor has no row) or ``looping``, and only rooted
    nodes have a root and depth. Uses pointer jumping: each iteration doubles the distance covered.
    """
    is_root = F.col("parent").isNull()
    is_pending = F.col("status").isNull()
    state = edges.select(
        "node",
        F.when(is_root, "rooted").alias("status"),
        F.coalesce("parent", "node").alias("top"),
        F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
    )
    prev_pending_count, pending_count = None, -1
    # If an iteration resolves nothing, pending nodes only point to each other, so lead to a cycle.
    while pending_count not in (0, prev_pending_count):
        updated = _join_referenced_node(state.filter(is_pending), "top", state).select(
            "node",
            F.when(F.col("up").isNull(), "orphaned")
            .otherwise(F.col("up.status"))
            .alias("status"),
            "up.top",
            (F.col("depth") + F.col("up.depth")).alias("depth"),
        )
        prev_pending_count = pending_count
        state, pending_count = materialize_counting(
            updated.union(state.filter(~is_pending)), is_pending
        )

    is_rooted = F.col("status") == "rooted"
    return state.select(
        "node",
        F.coalesce("status", F.lit("looping")).alias("status"),
        F.when(is_rooted, F.col("top")).alias("root"),
        F.when(is_rooted, F.col("depth")).alias("depth"),
    )


def roll_up(
    edges: DataFrame,
    df: DataFrame,
    aggregates: Mapping[str, Callable[[str], Column]],
    apart: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the rows of each ``node`` and its descendants, grouped by the ``apart`` columns.

    Every node of a subtree is counted once, even if the ``parent`` edges form a cycle. The
    transitive closure is never built: partial aggregates propagate up by 1, 2, 4, ... edges, and as
    every distance is a unique sum of such steps, they reach each ancestor exactly once.
    """
    edges = edges.filter(F.col("parent").isNotNull())
    jump_tables, cycle_heads = _build_jump_tables(edges)
    cut_edges = edges.join(cycle_heads, "node", "left_semi")
    if not cycle_heads.isEmpty():
        jump_tables, _ = _build_jump_tables(
            edges.join(cycle_heads, "node", "left_anti")
        )

    # A marker on the parent end of a cut edge propagates to exactly the nodes of that cycle.
    markers = cut_edges.select(
        F.col("parent").alias("node"), F.col("node").alias("_head")
    )
    totals = df.unionByName(markers, allowMissingColumns=True)
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]
    for jump_table in jump_tables:
        targets = F.array_compact(F.array("node", "parent"))
        propagated = lookup(totals, jump_table, ["node"]).withColumn(
            "node", F.explode(targets)
        )
        totals = propagated.groupBy("node", "_head", *apart).agg(*agg_exprs)
    totals = materialize(totals)

    # Every node in a cycle has the whole cycle as descendants, so it shares the head's totals.
    cycle_nodes = totals.filter(F.col("_head").isNotNull()).select("node", "_head")
    totals = totals.filter(F.col("_head").isNull()).drop("_head")
    cycle_totals = lookup(
        cycle_nodes, totals.withColumnRenamed("node", "_head"), ["_head"], "inner"
    )
    return lookup(totals, cycle_nodes, ["node"], "left_anti").unionByName(
        cycle_totals.drop("_head")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of an edge list with ``least``, the minimum node in its component.

    The minimum node itself has no output row. This is the alternating star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    endpoints = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("least")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("least")).distinct())
    changed_count = None
    while changed_count != 0:
        # Large-star: redirect each edge to the minimum neighbour of its smaller endpoint.
        next_hops = edges.groupBy(F.col("node").alias("via")).agg(
            F.min("least").alias("onward")
        )
        edges = lookup(
            edges.withColumnRenamed("least", "via"), next_hops, ["via"]
        ).select(
            "node",
            F.coalesce("onward", "via").alias("least"),
            F.col("onward").isNotNull().alias("moved"),
        )
        # Small-star: connect each node's smaller neighbours to its minimum neighbour.
        min_neighbours = edges.groupBy("node").agg(F.min("least").alias("lowest"))
        needs_redirect = F.col("least") != F.col("lowest")
        edges = lookup(edges, min_neighbours, ["node"]).select(
            F.when(needs_redirect, F.col("least"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("lowest").alias("least"),
            (F.col("moved") | needs_redirect).alias("moved"),
        )
        edges = edges.groupBy("node", "least").agg(F.max("moved").alias("moved"))
        edges, changed_count = materialize_counting(edges, F.col("moved"))
    return edges.select("node", "least")


def _build_jump_tables(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return tables of each node's ancestor 1, 2, 4, ... levels up, and each cycle's minimum node.

    The tables are complete only if the graph is acyclic.
    """
    jump_table = edges.select("node", "parent", F.col("parent").alias("lowest"))
    tables, changed_count = [], None
    while changed_count != 0:
        tables.append(jump_table.select("node", "parent"))
        doubled = _join_referenced_node(jump_table, "parent", jump_table).select(
            "node",
            "up.parent",
            F.least("lowest", "up.lowest").alias("lowest"),
            (F.col("up").isNull() | (F.col("up.lowest") < F.col("lowest"))).alias(
                "changed"
            ),
        )
        doubled, changed_count = materialize_counting(doubled, F.col("changed"))
        jump_table = doubled.filter(F.col("parent").isNotNull())
    return tables, jump_table.filter(F.col("node") == F.col("lowest")).select("node")


def _join_referenced_node(
    df: DataFrame, pointer_col: str, nodes: DataFrame
) -> DataFrame:
    """Add the row of the node referenced by ``pointer_col`` as the struct column ``up``."""
    targets = nodes.select(
        F.col("node").alias(pointer_col), F.struct(*nodes.columns).alias("up")
    )
    return lookup(df, targets, [pointer_col])
