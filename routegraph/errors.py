"""Exception types that callers may want to handle separately."""

from __future__ import annotations

from collections.abc import Sequence


class MalformedLineError(ValueError):
    """An edge-list line is not of the form ``src,dst,weight``."""


class NegativeCycleError(ValueError):
    """Raised when a negative-weight cycle is reachable from the start node, so no shortest path exists."""

    def __init__(self, cycle: Sequence[str]) -> None:
        super().__init__(f"The start reaches a negative cycle: {' -> '.join(cycle)}")
        self.cycle = list(cycle)


class ForeignStateError(ValueError):
    """Raised when a directory contains saved search state for a different start node or graph."""
