"""Shortest-path search that checkpoints its state so that another application can resume it."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from routegraph.errors import ForeignStateError
from routegraph.operators.graph import lookup_vertex
from routegraph.operators.search import (
    build_edge_layout,
    search_routes,
    init_routes,
    with_unreached,
)
from routegraph.sources.batch_table import BatchTable
from routegraph.sources.tables import list_directory

_STATE_SCHEMA = "node string, route struct<distance:bigint,hops:int,path:array<string>>, changed boolean"
_SEARCH_PREFIX = "search_"


def _open_state_table(edges: DataFrame, source: str, state_path: str) -> BatchTable:
    """Open the state table, with step counts as batch ids. Raises if ``state_path`` belongs to another search.

    A search is identified by its source node and a checksum of the minimum-weight edges, so
    reordered or duplicated input lines do not change its identity.
    """
    checksum_expr = F.sum(xxhash64("src", "dst", "weight").cast("decimal(20,0)"))
    n_edges, checksum = edges.agg(count("*"), checksum_expr).first()
    table_name = (
        _SEARCH_PREFIX + sha256(f"{n_edges},{checksum},{source}".encode()).hexdigest()
    )
    for entry in list_directory(edges.sparkSession, state_path):
        if entry.startswith(_SEARCH_PREFIX) and entry != table_name:
            raise ForeignStateError(
                f"{state_path} was saved for another start node or other edges"
            )
    return BatchTable(edges.sparkSession, f"{state_path}/{table_name}", _STATE_SCHEMA)


def resumable_shortest_paths(
    edges: DataFrame,
    source: str,
    state_path: str,
    stop_after: int | None = None,
    save_every: int = 10,
) -> DataFrame:
    """Compute ``shortest_paths``, resuming from the last complete checkpoint in ``state_path``.

    The state is saved every ``save_every`` steps and at the end of the run. If ``stop_after`` is set,
    the run stops early and returns the shortest routes with at most that many edges.
    """
    if save_every < 1:
        raise ValueError("save_every must be at least 1")
    with build_edge_layout(edges, signed=True) as layout:
        state_table = _open_state_table(layout.edges, source, state_path)
        completed_steps = max(state_table.next_batch_id() - 1, 0)
        if stop_after is not None and stop_after < completed_steps:
            raise ValueError(
                f"The saved search is already {completed_steps} edges deep"
            )
        state = (
            state_table.read()
            if completed_steps
            else init_routes(lookup_vertex(layout.edges, source))
        )
        while completed_steps != stop_after:
            steps_to_run = (
                save_every
                if stop_after is None
                else min(save_every, stop_after - completed_steps)
            )
            result = search_routes(layout, state, max_steps=steps_to_run)
            completed_steps += result.steps
            if result.steps:
                state_table.replace(completed_steps, result.state)
                state = state_table.read()
            if result.settled:
                break
    return with_unreached(layout, state.select("node", "route.*"))
