"""Slow and obvious versions of the graph algorithms, on lists of ``(src, dst, weight)``."""

import heapq
from collections import defaultdict
from math import inf


def nodes(edges) -> set[str]:
    return {node for src, dst, _ in edges for node in (src, dst)}


def min_edge_weights(edges) -> dict[tuple[str, str], int]:
    weights = {}
    for src, dst, weight in edges:
        weights[src, dst] = min(weight, weights.get((src, dst), inf))
    return weights


def walk_cost(weights, walk) -> int | None:
    """Return a walk's total cost using weights from ``min_edge_weights``, or None if an edge is missing."""
    edge_costs = [weights.get(edge) for edge in zip(walk, walk[1:])]
    return None if None in edge_costs else sum(edge_costs)


def shortest_walks(
    edges, source, max_hops=None
) -> dict[str, tuple[int, int, list[str]]]:
    """Return the minimum ``(distance, hops, path)`` per reached node, relaxing all edges ``max_hops`` times."""
    best = {source: (0, 0, [source])} if source in nodes(edges) else {}
    for _ in range(len(nodes(edges)) - 1 if max_hops is None else max_hops):
        previous = dict(best)
        for src, dst, weight in edges:
            if src in previous:
                distance, hops, path = previous[src]
                candidate = (distance + weight, hops + 1, [*path, dst])
                best[dst] = min(candidate, best.get(dst, candidate))
    return best


def route_table(edges, source, max_hops=None) -> dict[str, tuple]:
    return dict.fromkeys(nodes(edges), (None, None, None)) | shortest_walks(
        edges, source, max_hops
    )


def all_distances(edges, sources=None) -> dict[str, dict[str, int]]:
    """Run Dijkstra's algorithm from each source present in the graph (all nodes by default)."""
    adjacency = defaultdict(list)
    for src, dst, weight in edges:
        adjacency[src].append((dst, weight))
    result = {}
    for source in nodes(edges) if sources is None else nodes(edges) & set(sources):
        distances, queue = {}, [(0, source)]
        while queue:
            distance, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = distance
                for dst, weight in adjacency[node]:
                    heapq.heappush(queue, (distance + weight, dst))
        result[source] = distances
    return result


def all_hop_counts(edges) -> dict[str, dict[str, int]]:
    return all_distances([(src, dst, 1) for src, dst, _ in edges])


def all_shortest_paths(edges, source) -> dict[str, list[list[str]]]:
    """Return all shortest paths to each reachable node. Weights must be positive."""
    distance = all_distances(edges, [source])[source]
    weights = min_edge_weights(edges)
    paths = {node: [] for node in distance} | {source: [[source]]}
    for (src, dst), weight in sorted(
        weights.items(), key=lambda item: distance.get(item[0][1], inf)
    ):
        if src in distance and distance[src] + weight == distance[dst]:
            paths[dst] += [[*path, dst] for path in paths[src]]
    return paths


def min_walk_costs(edges, sources) -> dict[str, float]:
    """Return the minimum walk cost from any source to each reachable node, or ``-inf`` where unbounded."""
    costs = dict.fromkeys(nodes(edges) & set(sources), 0)
    n_nodes = len(nodes(edges))
    for iteration in range(2 * n_nodes):
        for src, dst, weight in edges:
            if src in costs and costs[src] + weight < costs.get(dst, inf):
                costs[dst] = costs[src] + weight if iteration < n_nodes else -inf
    return costs


def has_negative_cycle(weights) -> bool:
    """Detect a negative cycle with Bellman-Ford, using weights from ``min_edge_weights``."""
    costs = {node: 0 for edge in weights for node in edge}
    for _ in range(len(costs) + 1):
        previous = dict(costs)
        for (src, dst), weight in weights.items():
            costs[dst] = min(costs[dst], costs[src] + weight)
        if costs == previous:
            return False
    return True
