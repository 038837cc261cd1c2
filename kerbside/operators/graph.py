"""Connected components and shortest paths on spatial graphs.

Both algorithms partition the graph into districts (a map tile, or a size-bounded split of a dense
tile) and solve each within a task. They shuffle only to reconcile boundary nodes, so they converge
in a few iterations, whereas hop-by-hop propagation needs one per edge of the longest path. Every
iteration is materialized, which keeps query plans short and lets a job survive executor loss.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.spatial import LOCATION_COLUMNS, assign_districts, tile
from kerbside.session import materialize_with_count, portable

TILE_M = 8_000.0
MAX_DISTRICT_EDGES = 200_000
_TILE_GROWTH_FACTOR = 16
_ENDPOINT_COLUMNS = ["node", "neighbour"]


def connected_components(
    edges: DataFrame, tile_m: float = TILE_M, max_edges: int = MAX_DISTRICT_EDGES
) -> DataFrame:
    """Label each node in `edges` (node, neighbour, lon, lat) with its component's minimum node ID.

    Each iteration contracts every district's components to their roots. Roots that share a node
    form the edges of the next iteration, which uses larger tiles and processes only the components
    that crossed a district boundary.
    """
    edges = edges.select(
        *_ENDPOINT_COLUMNS, tile("lon", "lat", tile_m).alias("tile"), *LOCATION_COLUMNS
    )
    schema = edges.drop(*LOCATION_COLUMNS).withColumnRenamed("neighbour", "root").schema
    edges = assign_districts(edges, [*LOCATION_COLUMNS, *_ENDPOINT_COLUMNS], max_edges)
    needs_merge = F.col("root") != F.col("component")
    levels = []
    while True:
        roots = edges.groupBy("district").applyInPandas(_find_district_roots, schema)
        roots = roots.withColumn(
            "component", F.min("root").over(Window.partitionBy("node"))
        )
        roots, num_pending = materialize_with_count(roots, needs_merge)
        levels.append(roots.select("node", "component").distinct())
        if not num_pending:
            break
        parent_tile = F.transform(
            "tile", lambda index: F.floor(index / _TILE_GROWTH_FACTOR)
        )
        edges = (
            roots.where(needs_merge).select("root", "component", parent_tile).distinct()
        )
        edges = assign_districts(
            edges.toDF(*_ENDPOINT_COLUMNS, "tile"), _ENDPOINT_COLUMNS, max_edges
        )
    labels = levels.pop()
    for level in reversed(levels):
        merged = level.join(labels.toDF("component", "final"), "component", "left")
        labels = merged.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


@portable
def _find_district_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find over one district's streamed edges, keeping only the nodes in memory."""
    parent: dict = {}

    def find(node):
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = parent[parent_node]
            node = parent[node]
        return node

    for batch in batches:
        district_tile = batch["tile"].iloc[0]
        for endpoints in zip(batch["node"].tolist(), batch["neighbour"].tolist()):
            min_root, max_root = sorted(map(find, endpoints))
            parent[max_root] = min_root
    nodes = list(parent)
    yield pd.DataFrame(
        {"node": nodes, "root": map(find, nodes), "tile": [district_tile] * len(nodes)}
    )


def distances_to_sources(
    edges: DataFrame,
    sources: DataFrame,
    tile_m: float = TILE_M,
    max_edges: int = MAX_DISTRICT_EDGES,
) -> DataFrame:
    """Return each node's shortest-path distance to the nearest source, as (node, distance_m).

    `edges` is undirected, with columns (node, neighbour, length_m, lon, lat). Unreachable nodes get
    a null distance. Later iterations recompute only the districts in which a distance improved.
    """
    edges = edges.select(
        *_ENDPOINT_COLUMNS,
        "length_m",
        tile("lon", "lat", tile_m).alias("tile"),
        *LOCATION_COLUMNS,
    )
    edges = assign_districts(
        edges, [*LOCATION_COLUMNS, *_ENDPOINT_COLUMNS], max_edges
    ).select("district", *_ENDPOINT_COLUMNS, "length_m")
    seeds = (
        edges.select("district", F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"))
        .distinct()
        .join(sources.select("node"), "node", "left_semi")
        .select("district", "node", F.lit(0.0).alias("distance_m"))
    )
    active_edges = edges
    inactive_nodes = seeds.limit(0)
    is_improved = F.col("best_m") < F.col("distance_m")
    while True:
        grouped_seeds = seeds.toDF("start_district", "start", "start_m").groupBy(
            "start_district"
        )
        relaxed_nodes = (
            active_edges.groupBy("district")
            .cogroup(grouped_seeds)
            .applyInPandas(_relax_distances, seeds.schema)
        )
        min_distance = F.min("distance_m").over(Window.partitionBy("node"))
        nodes = relaxed_nodes.unionByName(inactive_nodes).withColumn(
            "best_m", min_distance
        )
        nodes, num_pending = materialize_with_count(nodes, is_improved)
        if not num_pending:
            final_distance = F.nullif(F.min("distance_m"), F.lit(math.inf))
            return nodes.groupBy("node").agg(final_distance.alias("distance_m"))
        active_districts = nodes.where(is_improved).select("district").distinct()
        nodes = nodes.drop("distance_m").withColumnRenamed("best_m", "distance_m")
        active_edges = edges.join(active_districts, "district", "left_semi")
        seeds = nodes.join(active_districts, "district", "left_semi")
        inactive_nodes = nodes.join(active_districts, "district", "left_anti")


@portable
def _relax_distances(edges: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Compute one district's node distances from the known ones; unreachable nodes get infinity."""
    adjacency = defaultdict(list)
    for node, neighbour, length in zip(
        edges["node"], edges["neighbour"], edges["length_m"]
    ):
        adjacency[node].append((neighbour, length))
        adjacency[neighbour].append((node, length))
    paths = iter_shortest_paths(
        adjacency, dict(zip(starts["start"], starts["start_m"]))
    )
    costs = dict.fromkeys(adjacency, math.inf) | {node: cost for node, cost, _ in paths}
    district = edges["district"].iloc[0]
    return pd.DataFrame(
        {"district": district, "node": costs.keys(), "distance_m": costs.values()}
    )


def iter_shortest_paths(adjacency: dict, starts: dict) -> Iterator[tuple]:
    """Run Dijkstra's algorithm in memory, yielding (node, cost, predecessor) by ascending cost."""
    queue = [(cost, node, node) for node, cost in starts.items()]
    heapq.heapify(queue)
    visited = set()
    while queue:
        cost, node, predecessor = heapq.heappop(queue)
        if node not in visited:
            visited.add(node)
            yield node, cost, predecessor
            for neighbour, length in adjacency.get(node, ()):
                if neighbour not in visited:
                    heapq.heappush(queue, (cost + length, neighbour, node))
