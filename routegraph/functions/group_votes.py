"""Per-block Spark tasks for size-constrained label propagation: nodes move to the group their neighbours vote for.

A block's edges point from its *members* to their *voters*; the first two weight columns sum to the link count.
Each block caches its voters' group assignments and receives only incremental updates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routegraph.functions.node_blocks import (
    EDGES,
    INBOUND,
    NAMES,
    SEEDS,
    TARGETS,
    iter_nonempty_slices,
)
from routegraph.functions.packing import Message, MessagePart, pack, unpack

MEMBERS, VOTERS, WISHES = range(EDGES - 3, EDGES)
# Move requests for a group are approved in buckets (lots), so that no task has to rank them all.
LOTS = 256
# Bucket for a group's existing members; sorts before all other buckets.
_PRESENT = -(2**15)
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> (64 - bits)


def xxhash64(values: np.ndarray) -> np.ndarray:
    """Hash 32-bit or 64-bit integers, matching Spark SQL's ``xxhash64``."""
    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    words = values.view(f"u{values.itemsize}").astype(np.uint64)
    initial_hash = 42 + prime5 + values.itemsize
    if values.itemsize == 4:
        hashes = _rotate_left(initial_hash ^ words * prime1, 23) * prime2 + prime3
    else:
        hashes = (
            _rotate_left(initial_hash ^ _rotate_left(words * prime2, 31) * prime1, 27)
            * prime1
            + prime4
        )
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return (hashes ^ hashes >> 32).view(np.int64)


def _totals(
    major: np.ndarray, minor: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    """Sum ``values`` by ``(major, minor)``. Return the sorted distinct keys, their sums and the inverse index."""
    order = np.lexsort((minor, major))
    major = major[order]
    minor = minor[order]
    is_first = np.ones(len(order), bool)
    inverse = np.empty_like(order)
    is_first[1:] = (major[1:] != major[:-1]) | (minor[1:] != minor[:-1])
    inverse[order] = np.cumsum(is_first) - 1
    return [
        major[is_first],
        minor[is_first],
        np.add.reduceat(values[order], np.flatnonzero(is_first)),
        inverse,
    ]


def _is_group_max(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    max_by_slot = np.full(slots.max(initial=0) + 1, np.iinfo(np.int64).min)
    np.maximum.at(max_by_slot, slots, values)
    return values == max_by_slot[slots]


def _count_links(weights: np.ndarray) -> np.ndarray:
    return sum(np.maximum(counts, 0) for counts in weights.T[:2])


class _VotingBlock:
    """A block's unpacked members, edges and voters, with the group updates in ``parts`` applied to the voters."""

    def __init__(self, parts: list[MessagePart]) -> None:
        self.own = by_tag = dict(parts)
        self.size, self.group, self.lot, self.turns, degree = unpack(by_tag[MEMBERS])
        self.sources, deltas, self.weights, bounds, hub_slots = unpack(by_tag[EDGES])
        self.targets, self.n_links = np.cumsum(deltas), _count_links(self.weights)
        groups, degrees = (
            unpack(by_tag[VOTERS])
            if VOTERS in by_tag
            else np.zeros((2, bounds[-1]), np.int64)
        )
        groups[bounds[-2] :], degrees[bounds[-2] :] = (
            self.group[hub_slots],
            degree[hub_slots],
        )
        for sender, data in parts:
            if sender >= 0:
                deltas, *updates = unpack(data)
                moved = bounds[sender] + np.cumsum(deltas)
                groups[moved], degrees[moved] = updates
        self.voter_group = groups
        self.voter_degree = degrees

    def kept(self) -> list[MessagePart]:
        return [
            (MEMBERS, self.own[MEMBERS]),
            (VOTERS, pack(self.voter_group, self.voter_degree)),
        ]


def _build_group_update_messages(
    block: int, inbound: bytes, members: Sequence[np.ndarray], is_changed: np.ndarray
) -> Iterator[Message]:
    """Yield the group and degree of each changed member, addressed to the blocks in which it votes."""
    (slots, bounds, _), (_, group, _, _, degree) = unpack(inbound), members
    changed = np.flatnonzero(is_changed[slots])
    for recipient, span in iter_nonempty_slices(np.searchsorted(changed, bounds)):
        moved = slots[changed[span]]
        yield recipient, block, pack(
            np.diff(changed[span], prepend=bounds[recipient]),
            group[moved],
            degree[moved],
        )


@dataclass(frozen=True)
class GroupVotingTasks:
    """Task functions for forming groups of size at most ``capacity``, with integer ids of type ``group_type``.

    Each node splits ``shared_votes`` across its links; if ``shared_votes`` is 0, every link gets one vote.
    """

    n_blocks: int
    n_hubs: int
    capacity: int
    shared_votes: int
    group_type: type

    def _first_listed(self, block: int) -> int:
        """Return the first slot to output. Hubs are replicated, so only block 0 counts and emits them."""
        return self.n_hubs if block else 0

    def hub_links(
        self, block: int, parts: list[MessagePart]
    ) -> Iterator[list[np.ndarray]]:
        """Yield partial ``(hub, n_links)`` counts for the hub edges stored in this block."""
        sources, _, weights, _, _ = unpack(dict(parts)[EDGES])
        degrees = np.bincount(sources, _count_links(weights), self.n_hubs)
        yield [np.arange(self.n_hubs), degrees[: self.n_hubs].astype(np.int64)]

    def seat(
        self, hub_degrees: Sequence[int], block: int, parts: list[MessagePart]
    ) -> tuple[list[MessagePart], list[Message]]:
        """Initialize the members from the ``(size, group, lot, turns)`` seeds and add their degrees."""
        by_tag = dict(parts)
        (node_ids,), (sources, _, weights, _, _) = unpack(by_tag[NAMES]), unpack(
            by_tag[EDGES]
        )
        members = np.zeros((5, len(node_ids)), np.int64)
        if SEEDS in by_tag:
            seed_ids, seeds = unpack(by_tag[SEEDS])
            members[:-1, pc.index_in(seed_ids, node_ids).to_numpy()] = seeds.T
        np.add.at(members[-1], sources, _count_links(weights))
        members[-1, : self.n_hubs] = hub_degrees
        return [(MEMBERS, pack(*members))], list(
            _build_group_update_messages(
                block, by_tag[INBOUND], members, np.ones(len(node_ids), bool)
            )
        )

    def hear(
        self, block: int, parts: list[MessagePart]
    ) -> tuple[list[MessagePart], list[Message]]:
        """Apply incoming group updates to the cached voters without sending any messages."""
        return _VotingBlock(parts).kept(), []

    def _tallies(
        self, state: _VotingBlock, is_selected: np.ndarray, step: int
    ) -> list[np.ndarray]:
        """Return ``(slot, group, votes)`` totals for the selected members that are scheduled in this step."""
        is_selected = is_selected & (state.turns >> step // 2 & 1 == step % 2)
        active_edges = np.flatnonzero(is_selected[state.sources] & (state.n_links > 0))
        voters = state.targets[active_edges]
        votes = state.n_links[active_edges]
        if self.shared_votes:
            votes = np.ceil(
                self.shared_votes * votes / state.voter_degree[voters]
            ).astype(np.int64)
        return _totals(state.sources[active_edges], state.voter_group[voters], votes)[
            :-1
        ]

    def hub_tallies(
        self, step: int, block: int, parts: list[MessagePart]
    ) -> Iterator[list[np.ndarray]]:
        """Yield partial ``(hub, wish, votes, is_own)`` vote totals for the hub edges stored in this block."""
        state = _VotingBlock(parts)
        hubs, groups, votes = self._tallies(
            state, np.arange(len(state.group)) < self.n_hubs, step
        )
        yield [hubs, groups.astype(self.group_type), votes, groups == state.group[hubs]]

    def wish(
        self,
        step: int,
        hub_requests: Sequence[tuple[int, int, int]],
        block: int,
        parts: list[MessagePart],
    ) -> tuple[list[MessagePart], list[Message]]:
        """Request moves to the groups with the most votes. ``hub_requests`` holds ``(hub, target_group, gain)``."""
        state = _VotingBlock(parts)
        slots, groups, votes = self._tallies(
            state, np.arange(len(state.group)) >= self.n_hubs, step
        )
        top_voted = np.flatnonzero(_is_group_max(slots, votes))
        is_current = groups == state.group[slots]
        best = top_voted[
            _is_group_max(
                slots[top_voted], xxhash64(groups[top_voted].astype(self.group_type))
            )
        ]
        target_groups, gains = np.zeros((2, len(state.group)), np.int64)
        target_groups[slots[best]], gains[slots[best]] = groups[best], votes[best]
        gains[slots[is_current]] -= votes[is_current]
        for hub, target_group, gain in hub_requests:
            target_groups[hub], gains[hub] = target_group, gain

        # Prioritize the moves with the highest gain per unit of size.
        movers = np.flatnonzero(gains > 0)
        priority = np.floor(
            np.log(state.size[movers] / gains[movers]) / np.log(2)
        ).astype(np.int64)
        state.size[: self._first_listed(block)] = 0
        *requests, inverse = _totals(
            np.append(target_groups[movers], state.group),
            np.append(
                priority * LOTS + state.lot[movers], np.full(len(state.group), _PRESENT)
            ),
            np.append(state.size[movers], state.size),
        )
        owners = requests[0] % self.n_blocks
        by_owner = np.argsort(owners, kind="stable")
        bounds = np.searchsorted(owners[by_owner], np.arange(self.n_blocks + 1))
        messages = [
            (owner, block, pack(*(column[by_owner[span]] for column in requests)))
            for owner, span in iter_nonempty_slices(bounds)
        ]
        pending_moves = pack(
            movers, target_groups[movers], np.argsort(by_owner)[inverse[: len(movers)]]
        )
        return [*state.kept(), (WISHES, pending_moves)], messages

    def grant(self, block: int, parts: list[MessagePart]) -> Iterator[list[list]]:
        """Yield responses that approve each bucket if its group has capacity for it and all preceding buckets."""
        requests = {sender: unpack(data) for sender, data in parts}
        groups, _, sizes, inverse = _totals(
            *map(np.concatenate, zip(*requests.values()))
        )
        running_total = np.cumsum(sizes)
        fits = (
            running_total - (running_total - sizes)[np.searchsorted(groups, groups)]
            <= self.capacity
        )
        responses = np.split(
            fits[inverse],
            np.cumsum([len(columns[0]) for columns in requests.values()])[:-1],
        )
        yield [
            list(requests),
            [block] * len(requests),
            [pack(response) for response in responses],
        ]

    def move(
        self, block: int, parts: list[MessagePart]
    ) -> tuple[list[MessagePart], list[Message]]:
        """Apply the approved moves and send the resulting group updates."""
        by_tag = dict(parts)
        members, (movers, target_groups, request_indices) = unpack(
            by_tag[MEMBERS]
        ), unpack(by_tag[WISHES])
        is_approved = np.concatenate(
            [
                np.zeros(0, bool),
                *(unpack(data)[0] for sender, data in parts if sender >= 0),
            ]
        )[request_indices]
        group = members[1]
        is_changed = np.zeros(len(members[1]), bool)
        group[movers[is_approved]], is_changed[movers[is_approved]] = (
            target_groups[is_approved],
            True,
        )
        return [(MEMBERS, pack(*members)), (VOTERS, by_tag[VOTERS])], list(
            _build_group_update_messages(block, by_tag[INBOUND], members, is_changed)
        )

    def member_rows(self, block: int, parts: list[MessagePart]) -> Iterator[list]:
        """Yield the block's ``(node, group)`` assignments."""
        by_tag = dict(parts)
        first_slot = self._first_listed(block)
        yield [
            unpack(by_tag[NAMES])[0][first_slot:],
            unpack(by_tag[MEMBERS])[1][first_slot:].astype(self.group_type),
        ]

    def group_rows(
        self, block: int, parts: list[MessagePart]
    ) -> Iterator[list[np.ndarray]]:
        """Yield link counts from each group to groups with a higher id, then group sizes encoded as self-loops."""
        state = _VotingBlock(parts)
        first_slot = self._first_listed(block)
        src_groups = state.group[state.sources]
        dst_groups = state.voter_group[state.targets]
        ascending = np.flatnonzero(src_groups < dst_groups)
        yield _totals(
            src_groups[ascending], dst_groups[ascending], state.n_links[ascending]
        )[:-1]
        yield _totals(
            state.group[first_slot:], state.group[first_slot:], state.size[first_slot:]
        )[:-1]

    def link_rows(
        self, block: int, parts: list[MessagePart]
    ) -> Iterator[list[pa.Array | np.ndarray]]:
        """Yield the endpoints, endpoint groups and non-count weights of edges whose first weight is positive."""
        state = _VotingBlock(parts)
        links = np.flatnonzero(state.weights[:, 0] > 0)
        sources = state.sources[links]
        targets = state.targets[links]
        groups = np.array(
            [state.group[sources], state.voter_group[targets]], self.group_type
        )
        (node_ids,), (target_ids,) = unpack(state.own[NAMES]), unpack(
            state.own[TARGETS]
        )
        yield [
            node_ids.take(sources),
            target_ids.take(targets),
            *groups,
            *state.weights[links, 2:].T.copy(),
        ]
