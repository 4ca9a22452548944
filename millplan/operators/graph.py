"""Graph algorithms over an edge list of distinct ``source`` and ``target`` pairs.

Each algorithm runs to convergence with no depth limit and materializes every iteration, so that neither the
query plan nor the cost of recovering from a lost executor grows with the number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.operators.joins import hint_shuffle_join, union_by_name
from millplan.storage.scratch import IterationResults, materialize

EDGE_COLUMNS = ("source", "target")


def longest_path_levels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its longest-path depth as ``level``, or null if it is in or downstream of a cycle.

    Each iteration removes the edges whose source has no remaining incoming edges. A node's level is the last
    iteration in which it still has an incoming edge. Edges that are never removed are reachable from a cycle.
    """
    iterations = IterationResults()
    initial_edges = remaining = iterations.add(
        edges.select(*EDGE_COLUMNS, F.lit(1).alias("level"))
    )
    edge_count, level = remaining.count(), 1
    while edge_count:
        level += 1
        non_root_edges = remaining.join(
            hint_shuffle_join(remaining.select(F.col("target").alias("source"))),
            "source",
            "left_semi",
        )
        remaining = iterations.add(non_root_edges.withColumn("level", F.lit(level)))
        prev_count = edge_count
        edge_count = remaining.count()
        if edge_count == prev_count:
            break

    sources = initial_edges.select(
        F.col("source").alias("node"), F.lit(0).alias("level")
    )
    nodes = union_by_name(
        sources, iterations.read().select(F.col("target").alias("node"), "level")
    ).groupBy("node")
    return nodes.agg(F.when(F.max("level") < level, F.max("level")).alias("level"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each ``source`` and every other ``target`` reachable from it, with the shortest path length as ``steps``.

    Runs a breadth-first search from all sources at once, expanding only the current frontier in each iteration.
    """
    visited, steps = IterationResults(), 1
    frontier = visited.add(edges.select(*EDGE_COLUMNS, F.lit(steps).alias("steps")))
    next_hops = frontier.select(F.col("source").alias("via"), "target")
    while not frontier.isEmpty():
        steps += 1
        reached = (
            frontier.select("source", F.col("target").alias("via"))
            .join(next_hops, "via")
            .select(*EDGE_COLUMNS)
        )
        pairs = reached.filter(F.col("source") != F.col("target")).distinct()
        frontier = visited.add(
            pairs.join(visited.read(), list(EDGE_COLUMNS), "left_anti").withColumn(
                "steps", F.lit(steps)
            )
        )
    return visited.read()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a materialized edge list with its ``component``, identified by one of its nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbor
    with the minimum hash, which shrinks even a long path by a constant fraction per iteration. The hash
    is fixed across iterations, so a large contracted node keeps absorbing its neighbors.
    The neighbors of a high-degree node are only aggregated, never collected into a list.
    """
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(endpoint), F.col(endpoint).alias("id"))
            for endpoint in EDGE_COLUMNS
        )
    )
    mappings = []
    while not mappings or not edges.isEmpty():
        endpoints = edges.selectExpr(
            "explode(array(source, target)) AS node", *EDGE_COLUMNS
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(F.min(min_endpoint)["id"].alias("component"))
        )
        mappings.append(mapping)
        relabeled = edges.join(mapping.toDF("source", "one"), "source").join(
            mapping.toDF("target", "other"), "target"
        )
        contracted_edges = relabeled.filter("one != other").select(
            F.least("one", "other"), F.greatest("one", "other")
        )
        edges = materialize(contracted_edges.toDF(*EDGE_COLUMNS).distinct())

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
