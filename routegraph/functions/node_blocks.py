"""Spark tasks that process one block (graph partition) of nodes and their outgoing edges.

A node's *slot* is its index in the block that owns it; hubs are replicated in the first slots of every block.
A block orders its edge *targets* by owner, with hubs last. It sends the target ids to their owners once and
refers to them by position afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routegraph.functions.label_rules import (
    NONE,
    MinDistanceRule,
    PropagationRule,
    least,
)
from routegraph.functions.packing import (
    Message,
    MessagePart,
    messages_to_table,
    pack,
    unpack,
)

# Negative tags identify a block's local state. Any other part is tagged with the block that sent it.
EDGES, INBOUND, LABELS, NAMES, SEEDS, TARGETS = range(-6, 0)


def _reduce_by_sorted_key(
    keys: np.ndarray, values: np.ndarray, merge: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce to one row per key by pairwise merging. ``keys`` must be sorted; ``values`` is modified in place."""
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    rank = np.arange(len(keys)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(keys))
    )
    pending, stride = np.flatnonzero(rank), 1
    while len(pending):
        should_merge = (rank[pending] & stride) > 0
        to_merge = pending[should_merge]
        values[to_merge - stride] = merge(values[to_merge - stride], values[to_merge])
        pending = pending[~should_merge]
        stride = 2 * stride
    return keys[run_starts], values.take(run_starts, axis=0)


def iter_nonempty_slices(bounds: np.ndarray) -> Iterator[tuple[int, slice]]:
    return (
        (int(i), slice(bounds[i], bounds[i + 1]))
        for i in np.flatnonzero(np.diff(bounds))
    )


def _numbers(rows: pa.Table, columns: Sequence[str], fill_value: float) -> np.ndarray:
    matrix = np.full((len(rows), len(columns)), fill_value)
    for i, name in enumerate(columns):
        matrix[:, i] = rows[name].fill_null(fill_value).to_numpy()
    return matrix


def _dictionary_encode(*arrays: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index among them."""
    encoded = pa.concat_arrays(arrays).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def unpack_label_rows(data: bytes) -> np.ndarray:
    """Unpack labels into one row per node, whether they were packed as a matrix or as separate columns."""
    return np.column_stack(unpack(data))


def _iter_column_candidates(
    rule: MinDistanceRule,
    edges: Sequence[np.ndarray],
    labels: np.ndarray,
    is_changed: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each column, yield the sorted targets reached from changed labels and the minimum candidate for each."""
    sources, deltas, weights = edges
    targets, is_active = np.cumsum(deltas), is_changed.any(axis=0).take(sources)
    usable_edges = (
        np.flatnonzero(is_active & (weight != NONE)) for weight in weights.T
    )
    by_weight = [
        (sources[indices], targets[indices], weight[indices])
        for indices, weight in zip(usable_edges, weights.T)
    ]
    for column, has_changed, (sources, targets, weight) in zip(
        labels, is_changed, cycle(by_weight)
    ):
        active = np.flatnonzero(has_changed.take(sources))
        reached = targets[active]
        candidates = rule.along(column.take(sources[active]), weight[active])
        is_first = np.diff(reached, prepend=-1) > 0
        best = candidates[is_first]
        duplicates = np.flatnonzero(~is_first)
        np.minimum.at(
            best, duplicates - np.arange(1, len(duplicates) + 1), candidates[duplicates]
        )
        yield reached[is_first], best


@dataclass(frozen=True)
class NodeBlockTasks:
    """Task functions for a graph partitioned into ``n_blocks`` blocks."""

    n_blocks: int
    hubs: Sequence

    def number_edges(
        self, rows: pa.Table, columns: Sequence[str], keep_parallel: bool
    ) -> pa.Table:
        """Encode a block's ``(block, src, dst, home, ...)`` rows as messages: edges to itself, target ids to owners."""
        block = rows["block"][0].as_py()
        rows = rows.filter(pc.is_valid(rows["src"]))
        node_ids, sources = _dictionary_encode(
            pa.array(self.hubs, rows["src"].type), *rows["src"].chunks
        )
        target_ids, targets = _dictionary_encode(
            pa.array([], rows["dst"].type), *rows["dst"].chunks
        )
        owners, positions = np.empty((2, len(target_ids)), np.int64)
        owners[targets] = rows["home"].to_numpy()
        by_owner = np.argsort(owners, kind="stable")
        positions[by_owner] = np.arange(len(target_ids))
        bounds = np.searchsorted(owners[by_owner], np.arange(self.n_blocks + 2))

        edge_keys = positions[targets] << 32 | sources[len(self.hubs) :]
        by_key = np.argsort(edge_keys)
        edge_keys = edge_keys[by_key]
        weights = _numbers(rows, columns, NONE)[by_key]
        if not keep_parallel:
            edge_keys, weights = _reduce_by_sorted_key(edge_keys, weights, least)
        hub_slots = pc.index_in(
            target_ids.take(by_owner[bounds[-2] :]), node_ids[: len(self.hubs)]
        ).to_numpy()
        edges = pack(
            edge_keys & 0xFFFFFFFF,
            np.diff(edge_keys >> 32, prepend=0),
            weights,
            bounds,
            hub_slots,
        )
        local_messages = [
            (block, EDGES, edges),
            (block, NAMES, pack(node_ids)),
            (block, TARGETS, pack(target_ids.take(by_owner))),
        ]
        return messages_to_table(
            local_messages
            + [
                (owner, block, pack(target_ids.take(by_owner[span])))
                for owner, span in iter_nonempty_slices(bounds[:-1])
            ]
        )

    def number_nodes(
        self, block: int, parts: list[MessagePart]
    ) -> tuple[list[MessagePart], list[Message]]:
        """Assign slots to target-only nodes and map each sender's target positions to local slots."""
        by_tag = dict(parts)
        ids_by_sender = {
            sender: unpack(data)[0] for sender, data in parts if sender >= 0
        }
        (source_ids,) = unpack(by_tag[NAMES])
        node_ids, slots = _dictionary_encode(source_ids, *ids_by_sender.values())
        bounds = np.cumsum(
            [
                0,
                *(
                    len(ids_by_sender.get(sender, ()))
                    for sender in range(self.n_blocks)
                ),
            ]
        )
        inbound = pack(slots[len(source_ids) :], bounds, np.array([len(node_ids)]))
        return [
            (EDGES, by_tag[EDGES]),
            (INBOUND, inbound),
            (NAMES, pack(node_ids)),
            (TARGETS, by_tag[TARGETS]),
        ], []

    def pack_seeds(
        self, rule: PropagationRule, rows: pa.Table, columns: Sequence[str]
    ) -> pa.Table:
        """Pack a block's ``(block, node, ...)`` seed rows into a single message."""
        seeds = pack(
            pa.concat_arrays(rows["node"].chunks), _numbers(rows, columns, rule.nothing)
        )
        return messages_to_table([(rows["block"][0].as_py(), SEEDS, seeds)])

    def _arrivals(
        self,
        rule: PropagationRule,
        parts: list[MessagePart],
        inbound: np.ndarray,
        bounds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Decode incoming seeds and messages into ``(slots, candidates)`` batches, each with distinct slots."""
        for tag, data in parts:
            if tag == SEEDS:
                seed_ids, seeds = unpack(data)
                slots = (
                    pc.index_in(seed_ids, unpack(dict(parts)[NAMES])[0])
                    .fill_null(-1)
                    .to_numpy()
                )
                matched = np.argsort(slots)[np.count_nonzero(slots < 0) :]
                yield _reduce_by_sorted_key(
                    slots[matched], rule.seeded(seeds[matched]), rule.merge
                )
            elif tag >= self.n_blocks:
                yield unpack(data)
            elif tag >= 0:
                deltas, candidates = unpack(data)
                yield inbound[bounds[tag] + np.cumsum(deltas)], candidates

    def _letters(
        self,
        rule: PropagationRule,
        block: int,
        edges: bytes,
        updates: np.ndarray,
        is_changed: np.ndarray,
    ) -> Iterator[Message]:
        """Yield messages with the candidates along the outgoing edges of changed nodes, pre-aggregated by target."""
        sources, deltas, weights, bounds, hub_slots = unpack(edges)
        active = np.flatnonzero(is_changed[sources])
        sources = sources[active]
        targets = np.cumsum(deltas)[active]
        weights = weights.take(active, axis=0)
        for owner, span in iter_nonempty_slices(np.searchsorted(targets, bounds)):
            candidates = rule.along(updates.take(sources[span], axis=0), weights[span])
            reached, candidates = _reduce_by_sorted_key(
                targets[span] - bounds[owner], candidates, rule.merge
            )
            if owner < self.n_blocks:
                yield owner, block, pack(np.diff(reached, prepend=0), candidates)
            else:
                hub_payload = pack(hub_slots[reached], candidates)
                yield from (
                    (recipient, self.n_blocks + block, hub_payload)
                    for recipient in range(self.n_blocks)
                )

    def step(
        self, rule: PropagationRule, step: int, block: int, parts: list[MessagePart]
    ) -> tuple[list[MessagePart], list[Message]]:
        """Run one superstep: merge incoming candidates into the labels and propagate the changes."""
        by_tag = dict(parts)
        if step and max(by_tag) < 0:
            return [(LABELS, by_tag[LABELS])], []
        inbound, bounds, (n_nodes,) = unpack(by_tag[INBOUND])
        labels = unpack(by_tag[LABELS])[0] if step else rule.no_labels(n_nodes)
        updates = rule.no_offers(n_nodes)
        is_changed = np.zeros(n_nodes, bool)
        for slots, candidates in self._arrivals(rule, parts, inbound, bounds):
            updates[slots], is_changed[slots] = (
                rule.merge(updates.take(slots, axis=0), candidates),
                True,
            )
        slots = np.flatnonzero(is_changed)
        labels[slots], outgoing = rule.absorb(
            labels.take(slots, axis=0), updates.take(slots, axis=0), step
        )
        updates[slots], is_changed[slots] = outgoing, (outgoing != rule.nothing).any(
            axis=1
        )
        return [(LABELS, pack(labels))], list(
            self._letters(rule, block, by_tag[EDGES], updates, is_changed)
        )

    def _column_letters(
        self,
        rule: MinDistanceRule,
        block: int,
        edges: bytes,
        labels: np.ndarray,
        is_changed: np.ndarray,
    ) -> Iterator[Message]:
        """Yield messages of scalar candidates, indexed by ``column * n_targets + target`` within each owner."""
        *edge_arrays, bounds, hub_slots = unpack(edges)
        reached, candidates = zip(
            *_iter_column_candidates(rule, edge_arrays, labels, is_changed)
        )
        column_bounds = np.array(
            [np.searchsorted(targets, bounds) for targets in reached]
        )
        for owner, _ in iter_nonempty_slices(column_bounds.sum(axis=0)):
            offset, n_targets = bounds[owner], bounds[owner + 1] - bounds[owner]
            column_spans = list(
                enumerate(
                    map(slice, column_bounds[:, owner], column_bounds[:, owner + 1])
                )
            )
            positions = np.concatenate(
                [
                    reached[column][span] + (column * n_targets - offset)
                    for column, span in column_spans
                ]
            )
            values = np.concatenate(
                [candidates[column][span] for column, span in column_spans]
            )
            if owner < self.n_blocks:
                yield owner, block, pack(np.diff(positions, prepend=0), values)
                continue
            columns = positions // n_targets
            slots = hub_slots[positions % n_targets]
            is_better = least(values, labels[columns, slots]) != labels[columns, slots]
            if is_better.any():
                hub_payload = pack(
                    columns[is_better], slots[is_better], values[is_better]
                )
                yield from (
                    (recipient, self.n_blocks + block, hub_payload)
                    for recipient in range(self.n_blocks)
                )

    def column_step(
        self, rule: MinDistanceRule, step: int, block: int, parts: list[MessagePart]
    ) -> tuple[list[MessagePart], list[Message]]:
        """Run one superstep like ``step``, but propagate only a node's changed columns instead of its whole row."""
        by_tag = dict(parts)
        if step and max(by_tag) < 0:
            return [(LABELS, by_tag[LABELS])], []
        inbound, bounds, (n_nodes,) = unpack(by_tag[INBOUND])
        previous_labels = (
            unpack(by_tag[LABELS]) if step else np.full((rule.width, n_nodes), NONE)
        )
        labels = np.array(previous_labels)
        if not step:
            for slots, seeds in self._arrivals(rule, parts, inbound, bounds):
                labels[:, slots] = seeds.T
        for tag, data in (part for part in parts if part[0] >= 0):
            if tag >= self.n_blocks:
                columns, slots, candidates = unpack(data)
            else:
                (deltas, candidates), inbound_slots = (
                    unpack(data),
                    inbound[bounds[tag] : bounds[tag + 1]],
                )
                positions = np.cumsum(deltas)
                columns = positions // len(inbound_slots)
                slots = inbound_slots.take(positions - columns * len(inbound_slots))
            np.minimum.at(
                labels.reshape(-1).view(np.uint64),
                columns * n_nodes + slots,
                candidates.view(np.uint64),
            )
        is_changed = np.array([new != old for new, old in zip(labels, previous_labels)])
        return [(LABELS, pack(*labels))], list(
            self._column_letters(rule, block, by_tag[EDGES], labels, is_changed)
        )

    def node_rows(
        self, types: Sequence[str], block: int, parts: list[MessagePart]
    ) -> Iterator[list[pa.Array]]:
        """Yield node ids with their trailing label columns, interpreted as ``types``. Only block 0 emits the hubs."""
        by_tag = dict(parts)
        first_slot = len(self.hubs) if block else 0
        labels = (
            unpack_label_rows(by_tag[LABELS])[first_slot:, -len(types) :].T.copy()
            if types
            else []
        )
        columns = (
            (
                pa.array(column.view(np.float64))
                if data_type == "double"
                else pa.array(column, mask=column == NONE)
            )
            for column, data_type in zip(labels, types)
        )
        yield [unpack(by_tag[NAMES])[0][first_slot:], *columns]

    def replies(self, block: int, parts: list[MessagePart]) -> Iterator[list[list]]:
        """Yield messages that send each block the labels of its edge targets."""
        by_tag = dict(parts)
        labels, (inbound, bounds, _) = unpack_label_rows(by_tag[LABELS]), unpack(
            by_tag[INBOUND]
        )
        for sender, span in iter_nonempty_slices(bounds):
            yield [[sender], [block], [pack(labels.take(inbound[span], axis=0))]]

    def edge_rows(
        self,
        rule: PropagationRule,
        only_best: bool,
        block: int,
        parts: list[MessagePart],
    ) -> Iterator[list[pa.Array]]:
        """Yield edges with their weights and candidates, omitting edges that have no candidate.

        With ``only_best``, keep only candidates equal to the target's label, as sent by ``replies``.
        """
        by_tag = dict(parts)
        labels, (node_ids,), (target_ids,) = (
            unpack_label_rows(by_tag[LABELS]),
            unpack(by_tag[NAMES]),
            unpack(by_tag[TARGETS]),
        )
        sources, deltas, weights, bounds, hub_slots = unpack(by_tag[EDGES])
        targets = np.cumsum(deltas)
        for owner, span in iter_nonempty_slices(np.searchsorted(targets, bounds)):
            candidates = rule.along(labels.take(sources[span], axis=0), weights[span])
            if only_best:
                target_labels = (
                    unpack(by_tag[owner])[0]
                    if owner < self.n_blocks
                    else labels[hub_slots]
                )
                candidates[
                    candidates
                    != target_labels.take(targets[span] - bounds[owner], axis=0)
                ] = rule.nothing
            selected = np.flatnonzero((candidates != rule.nothing).any(axis=1))
            values = np.hstack([weights[span][selected], candidates[selected]]).T.copy()
            columns = (pa.array(column, mask=column == NONE) for column in values)
            yield [
                node_ids.take(sources[span][selected]),
                target_ids.take(targets[span][selected]),
                *columns,
            ]
