"""Spark task functions that reconstruct shortest paths for one node block from known distances and hop counts.

All paths at a hop level have the same length, so they are stored contiguously in a flat array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routegraph.functions.label_rules import NONE, PropagationRule
from routegraph.functions.node_blocks import (
    EDGES,
    INBOUND,
    LABELS,
    NAMES,
    NodeBlockTasks,
    unpack_label_rows,
    iter_nonempty_slices,
)
from routegraph.functions.packing import Message, MessagePart, pack, unpack

ROUTES, TREE = range(EDGES - 2, EDGES)


def _get_path_node_indices(rows: np.ndarray, path_length: int) -> np.ndarray:
    return rows[:, None] * path_length + np.arange(path_length)


def _argmin_path_per_slot(
    slots: np.ndarray, path_nodes: pa.Array, path_length: int
) -> np.ndarray:
    """Return the row index of each slot's lexicographically smallest candidate path, ordered by slot."""
    keys = {"slot": slots} | {
        str(i): path_nodes.take(np.arange(i, len(path_nodes), path_length))
        for i in range(1, path_length)
    }
    order = (
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
        .to_numpy()
        .astype(np.int64)
    )
    return order[np.diff(slots[order], prepend=-1) > 0]


def last_edges(
    blocks: NodeBlockTasks, rule: PropagationRule, block: int, parts: list[MessagePart]
) -> tuple[list[MessagePart], list[Message]]:
    """Select the final edges of shortest paths using the labels in their targets' replies, and list unreachable nodes."""
    parts_by_tag = dict(parts)
    labels, (names,) = unpack_label_rows(parts_by_tag[LABELS]), unpack(
        parts_by_tag[NAMES]
    )
    sources, target_deltas, weights, bounds, hub_slots = unpack(parts_by_tag[EDGES])
    target_labels = np.vstack(
        [*(unpack(data)[0] for tag, data in parts if tag >= 0), labels[hub_slots]]
    )
    targets = np.cumsum(target_deltas)
    candidates = rule.along(labels.take(sources, axis=0), weights)
    tight_edges = np.flatnonzero(
        (candidates == target_labels.take(targets, axis=0)).all(axis=1)
        & (candidates[:, 0] != NONE)
    )
    tree = pack(
        sources[tight_edges],
        np.diff(targets[tight_edges], prepend=0),
        bounds,
        hub_slots,
        *labels.T,
    )
    first_slot = len(blocks.hubs) if block else 0
    unreachable = pack(
        names.take(first_slot + np.flatnonzero(labels[first_slot:, 0] == NONE))
    )
    return [
        (TREE, tree),
        (INBOUND, parts_by_tag[INBOUND]),
        (NAMES, parts_by_tag[NAMES]),
        (ROUTES, unreachable),
    ], []


def _arrivals(
    n_blocks: int, parts: list[MessagePart]
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    inbound, bounds, _ = unpack(dict(parts)[INBOUND])
    for tag, data in parts:
        if tag >= 0:
            positions, path_nodes = unpack(data)
            yield (
                inbound[bounds[tag] + positions] if tag < n_blocks else positions
            ), path_nodes


def extend(
    blocks: NodeBlockTasks, hops: int, block: int, parts: list[MessagePart]
) -> tuple[list[MessagePart], list[Message]]:
    """Build the routes with ``hops`` edges from incoming path prefixes and send them to the next level."""
    parts_by_tag = dict(parts)
    if hops and max(parts_by_tag) < 0:
        return [], []
    (names,), (sources, target_deltas, bounds, hub_slots, distances, levels) = unpack(
        parts_by_tag[NAMES]
    ), unpack(parts_by_tag[TREE])
    slots = np.flatnonzero(levels == hops)
    path_nodes = names.take(slots)
    if hops:
        reached_slots, paths = zip(*_arrivals(blocks.n_blocks, parts))
        candidates = pa.concat_arrays(paths)
        prefix_indices = _get_path_node_indices(
            _argmin_path_per_slot(np.concatenate(reached_slots), candidates, hops), hops
        )
        path_indices = np.column_stack(
            [prefix_indices, len(candidates) + np.arange(len(slots))]
        )
        path_nodes = pa.concat_arrays([candidates, path_nodes]).take(
            path_indices.ravel()
        )

    def get_paths_to(end_slots: np.ndarray) -> pa.Array:
        return path_nodes.take(
            _get_path_node_indices(np.searchsorted(slots, end_slots), hops + 1).ravel()
        )

    active_edges = np.flatnonzero(levels[sources] == hops)
    messages = []
    sources = sources[active_edges]
    targets = np.cumsum(target_deltas)[active_edges]
    for target_block, span in iter_nonempty_slices(np.searchsorted(targets, bounds)):
        positions = targets[span] - bounds[target_block]
        paths = get_paths_to(sources[span])
        if target_block < blocks.n_blocks:
            messages.append((target_block, block, pack(positions, paths)))
        else:
            best_rows = _argmin_path_per_slot(positions, paths, hops + 1)
            hub_payload = pack(
                hub_slots[positions[best_rows]], get_paths_to(sources[span][best_rows])
            )
            messages += [
                (recipient, blocks.n_blocks + block, hub_payload)
                for recipient in range(blocks.n_blocks)
            ]
    output_slots = slots[slots >= (len(blocks.hubs) if block else 0)]
    return [
        (
            ROUTES,
            pack(
                names.take(output_slots),
                distances[output_slots],
                get_paths_to(output_slots),
            ),
        )
    ], messages


def route_rows(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Unpack routes into ``(node, distance, hops, path)`` rows."""
    for nodes, *routes in (
        unpack(data.as_py()) for batch in batches for data in batch["data"]
    ):
        if not len(nodes):
            continue
        columns = [pa.nulls(len(nodes), data_type) for data_type in schema.types[1:]]
        if routes:
            distances, path_nodes = routes
            offsets = np.arange(
                0, len(path_nodes) + 1, len(path_nodes) // len(nodes), dtype=np.int32
            )
            columns = [
                distances,
                np.diff(offsets) - 1,
                pa.ListArray.from_arrays(offsets, path_nodes, schema.types[-1]),
            ]
        yield pa.record_batch([nodes, *columns], schema=schema)
