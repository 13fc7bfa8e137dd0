"""Iterative graph traversal and connected components, with no limit on path length.

Each iteration is staged to Parquet. A checkpoint would retain Spark's size estimate, which every
join squares, until arithmetic on that estimate takes longer than the iterations themselves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.operators.joins import balanced_join
from propmart.operators.reshape import union_all
from propmart.sources.scratch import stage


def follow_chains(edges: DataFrame) -> DataFrame:
    """Follow ``successor`` edges from each ``node`` to its terminal node.

    ``edges`` has one row per node with a successor. The result has that ``node``, its terminal
    node ``end`` and the path length ``steps``, both null if the path enters a cycle.

    Uses pointer jumping: each iteration joins every active path to the path starting at its
    current end, doubling its length. A chain of n edges takes about log2(n) iterations.
    """
    active_paths = stage(
        edges.selectExpr("node", "successor AS end", "1L AS steps", "true AS open")
    )
    resolved_paths: list[DataFrame] = []
    while True:
        next_paths = union_all([active_paths, *resolved_paths]).selectExpr(
            "node AS end", "struct(*) AS onward"
        )
        extended_paths = stage(
            balanced_join(active_paths, next_paths, ["end"], "left").selectExpr(
                "node",
                "coalesce(onward.end, end) AS end",
                "steps + coalesce(onward.steps, 0) AS steps",
                "coalesce(onward.open, false) AS open",
            )
        )
        active_paths = extended_paths.filter("open")
        resolved_paths.append(extended_paths.filter("NOT open"))
        # Any path that will terminate has a downstream path that resolves in this iteration. If
        # none resolved, all active paths lead into cycles.
        if not all(extended_paths.selectExpr("any(open)", "any(NOT open)").first()):
            break
    return union_all([active_paths, *resolved_paths]).selectExpr(
        "node", "if(open, NULL, end) AS end", "if(open, NULL, steps) AS steps"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the ``(a, b)`` edges, ignoring self-loops.

    A component's ID is its smallest node. Every node is linked to its smallest neighbour, the
    resulting trees are contracted to their roots, and the process repeats on the much smaller
    graph of roots. No task ever holds a full component or adjacency list.
    """
    edges = _canonicalize_edges(edges)
    components = edges.selectExpr("a AS node", "b AS component").limit(0)
    while not edges.isEmpty():
        parent_edges = edges.groupBy(F.col("a").alias("node")).agg(
            F.expr("min(b) AS successor")
        )
        roots = follow_chains(parent_edges).selectExpr("node", "end AS component")
        components = _replace_with_roots(components, "component", roots).unionByName(
            roots
        )
        edges = _canonicalize_edges(
            _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
        )
    components = stage(components)
    return components.unionByName(
        components.selectExpr("component AS node", "component").distinct()
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return stage(directed_edges.distinct())


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    root_lookup = roots.selectExpr(f"node AS {column}", "component AS _root")
    joined_df = balanced_join(df, root_lookup, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_root", column)).select(*df.columns)
