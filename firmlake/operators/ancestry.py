"""Traverse parent-child hierarchies of arbitrary depth.

``edges`` has one row per ``node`` with a nullable ``parent``. The ``graph_keys`` columns identify
separate graphs. ``edges`` is scanned more than once, so it should be materialized.

No graph is ever collected into a single task. Traversal takes a logarithmic number of joins, salted
because most paths end at a few root nodes. Each iteration is materialized to shared storage, which
keeps query plans short and limits recomputation after executor loss to the current iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from firmlake.operators.skew import measure_key_skew, salted_join
from firmlake.operators.union import union_all
from firmlake.scratch import materialize


def with_roots(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Add each node's ``root`` and the number of ``hops`` to it.

    Both are null if the path reaches a missing parent or a cycle. Pointer jumping doubles the
    distance covered in each iteration. If one resolves no nodes, the rest lead into cycles.
    """
    is_root = col("parent").isNull()
    pointers = edges.select(
        *graph_keys,
        "node",
        coalesce("parent", "node").alias("root"),
        (~is_root).cast("long").alias("hops"),
        is_root.alias("settled"),
    )
    join_keys = [*graph_keys, "root"]
    resolved, prev_unresolved_count = [], None
    while True:
        pointers = materialize(pointers)
        resolved.append(pointers.filter("settled"))
        unresolved = pointers.filter("NOT settled")
        skew_stats = measure_key_skew(unresolved, join_keys)
        if skew_stats.rows in (0, prev_unresolved_count):
            break
        prev_unresolved_count = skew_stats.rows
        next_pointers = union_all([*resolved, unresolved]).selectExpr(
            *graph_keys, "struct(root, hops, settled) AS onward", "node AS root"
        )
        pointers = salted_join(
            unresolved, next_pointers, join_keys, load=skew_stats
        ).selectExpr(
            *graph_keys,
            "node",
            "onward.root",
            "hops + onward.hops AS hops",
            "onward.settled",
        )
    roots = union_all(resolved).select(
        *graph_keys, "node", "root", col("hops").cast("int")
    )
    return edges.join(roots, [*graph_keys, "node"], "left")


def find_ancestors(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Return the transitive closure as (graph keys, node, ancestor, distance), without self-pairs.

    A parent missing from the graph ends the path, and cycles are traversed once. Each iteration
    doubles the distance covered by joining the farthest known ancestors to their own ancestors.
    """
    nodes = edges.select(*graph_keys, col("node").alias("parent"))
    paths = materialize(
        salted_join(
            edges.filter("node != parent"), nodes, [*graph_keys, "parent"], "left_semi"
        ).select(
            *graph_keys,
            "node",
            col("parent").alias("ancestor"),
            lit(1).alias("distance"),
        )
    )
    join_keys = [*graph_keys, "via"]
    max_distance = 1
    while True:
        frontier = paths.filter(col("distance") == max_distance).select(
            *graph_keys, "node", col("ancestor").alias("via")
        )
        skew_stats = measure_key_skew(frontier, join_keys)
        if not skew_stats.rows:
            return paths
        extended_paths = (
            salted_join(
                frontier,
                paths.withColumnRenamed("node", "via"),
                join_keys,
                load=skew_stats,
            )
            .filter("node != ancestor")
            .select(
                *graph_keys,
                "node",
                "ancestor",
                (col("distance") + max_distance).alias("distance"),
            )
        )
        paths = materialize(
            paths.unionByName(extended_paths)
            .groupBy(*graph_keys, "node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
