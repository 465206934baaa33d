"""Vectorised Bellman-Ford for one small graph, run inside Spark tasks on one job's edges.

Both functions take a job's ``(job_id, start_node, src, dst, weight)`` rows and consider walks
of at most V-1 edges, where V is the number of nodes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Infinity sentinel: well above any sum of 32-bit weights in a small graph, and well below int64 overflow.
_UNREACHED = 2**61


class _IndexedGraph:
    """A job's edges, with nodes encoded as indices into the sorted ``ids``."""

    def __init__(self, job: pa.Table) -> None:
        endpoints = np.array(
            job["src"].to_pylist() + job["dst"].to_pylist(), dtype=object
        )
        self.ids, codes = np.unique(endpoints, return_inverse=True)
        src, dst = np.split(codes, 2)
        order = np.lexsort((dst, src))
        self._dst = dst[order]
        self._weight = job["weight"].to_numpy()[order]
        self._degree = np.bincount(src, minlength=len(self.ids))
        self._end = np.cumsum(self._degree)

    def improving_offers(
        self, distance: np.ndarray, frontier: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``(index into frontier, target cell, distance)`` for each out-edge that lowers a distance.

        ``distance`` is a flattened origin-by-node matrix, and ``frontier`` holds indices of its cells.
        """
        nodes = frontier % len(self.ids)
        degree = self._degree[nodes]
        frontier_indices = np.repeat(np.arange(len(frontier)), degree)
        edges = (
            np.arange(len(frontier_indices))
            + (self._end[nodes] - np.cumsum(degree))[frontier_indices]
        )
        cells = (frontier - nodes)[frontier_indices] + self._dst[edges]
        candidates = distance[frontier][frontier_indices] + self._weight[edges]
        is_shorter = candidates < distance[cells]
        return frontier_indices[is_shorter], cells[is_shorter], candidates[is_shorter]

    def names(self, nodes: np.ndarray) -> pa.Array:
        return pa.array(self.ids, pa.string()).take(nodes)


def walks_from_start(job: pa.Table) -> pa.Table:
    """Return ``(job_id, node, distance, path)`` for each node except the start, with nulls if unreachable."""
    graph = _IndexedGraph(job)
    is_start = graph.ids == np.array(job["start_node"][0].as_py(), dtype=object)
    distance = np.where(is_start, 0, _UNREACHED)
    frontier = np.flatnonzero(is_start)
    # Each step stores its frontier in path order, along with each node's parent index in the previous step.
    steps = [(frontier, frontier)]
    path_lengths = is_start.astype(int)
    positions = np.zeros(len(distance), int)
    while len(frontier) and len(steps) < len(distance):
        frontier_indices, nodes, candidates = graph.improving_offers(distance, frontier)
        np.minimum.at(distance, nodes, candidates)
        best = np.flatnonzero(candidates == distance[nodes])
        selected = best[np.sort(np.unique(nodes[best], return_index=True)[1])]
        frontier = nodes[selected]
        steps.append((frontier, frontier_indices[selected]))
        path_lengths[frontier], positions[frontier] = len(steps), np.arange(
            len(frontier)
        )

    offsets = np.append(0, np.cumsum(path_lengths))
    path_nodes = np.empty(offsets[-1], int)
    for hops, (nodes, parent_positions) in reversed(list(enumerate(steps))):
        active = np.flatnonzero(path_lengths > hops)
        path_nodes[offsets[active] + hops], positions[active] = (
            nodes[positions[active]],
            parent_positions[positions[active]],
        )

    is_unreachable = distance == _UNREACHED
    columns = {
        "job_id": pa.repeat(job["job_id"][0], len(distance)),
        "node": graph.names(np.arange(len(distance))),
        "distance": pa.array(distance, mask=is_unreachable),
        "path": pa.ListArray.from_arrays(
            offsets, graph.names(path_nodes), mask=pa.array(is_unreachable)
        ),
    }
    return pa.table(columns).filter(~is_start)


def walks_between_all(job: pa.Table) -> pa.Table:
    """Return ``(job_id, src, dst, distance)`` from each origin in ``block`` of ``n_blocks`` to all other reachable nodes."""
    graph = _IndexedGraph(job)
    n_nodes = len(graph.ids)
    origins = np.arange(job["block"][0].as_py(), n_nodes, job["n_blocks"][0].as_py())
    distance = np.full(len(origins) * n_nodes, _UNREACHED)
    frontier = origin_cells = np.arange(len(origins)) * n_nodes + origins
    distance[origin_cells] = 0
    for _ in range(n_nodes - 1):
        _, cells, candidates = graph.improving_offers(distance, frontier)
        if not len(cells):
            break
        np.minimum.at(distance, cells, candidates)
        frontier = np.unique(cells[candidates == distance[cells]])

    distance[origin_cells] = _UNREACHED
    cells = np.flatnonzero(distance != _UNREACHED)
    return pa.table(
        {
            "job_id": pa.repeat(job["job_id"][0], len(cells)),
            "src": graph.names(origins[cells // n_nodes]),
            "dst": graph.names(cells % n_nodes),
            "distance": distance[cells],
        }
    )
