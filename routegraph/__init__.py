"""Shortest paths in large directed, weighted graphs, built on Spark DataFrames."""

from routegraph.errors import ForeignStateError, MalformedLineError, NegativeCycleError
from routegraph.jobs.route_report import run_lenient_route_report, run_route_report
from routegraph.operators.edges import (
    as_edges,
    cheapest_edges,
    parse_edges,
    usable_edges,
)
from routegraph.operators.graph import adjacency, endpoints, vertex_count, vertices
from routegraph.operators.report import drop_source, format_routes, order_routes
from routegraph.operators.routes import (
    as_routes,
    best_routes,
    extend_routes,
    pool_routes,
    relax,
    seed_routes,
)
from routegraph.operators.search import shortest_paths
from routegraph.sources.edge_lists import read_edge_list, read_numbered_lines
from routegraph.sources.reports import read_report, write_report

__all__ = [
    "ForeignStateError",
    "MalformedLineError",
    "NegativeCycleError",
    "adjacency",
    "as_edges",
    "as_routes",
    "best_routes",
    "cheapest_edges",
    "drop_source",
    "endpoints",
    "extend_routes",
    "format_routes",
    "order_routes",
    "parse_edges",
    "pool_routes",
    "read_edge_list",
    "read_numbered_lines",
    "read_report",
    "relax",
    "run_lenient_route_report",
    "run_route_report",
    "seed_routes",
    "shortest_paths",
    "usable_edges",
    "vertex_count",
    "vertices",
    "write_report",
]
