"""Main job: read edge-list text files and write a route report sorted by ascending distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routegraph.operators.edges import malformed_lines, parse_edge_lines
from routegraph.operators.search import shortest_paths
from routegraph.sources.edge_lists import read_edge_list
from routegraph.sources.reports import write_report
from routegraph.sources.tables import raise_if_exists, materialize_table


def run_route_report(
    spark: SparkSession,
    start: str,
    input_path: str,
    output_path: str,
    overwrite: bool = False,
    max_hops: int | None = None,
) -> DataFrame:
    """Report the shortest route from ``start`` to every other node of an edge list.

    The job fails before writing any output if a line is malformed, or if a negative cycle is
    reachable from ``start`` and ``max_hops`` is not set. Returns the result of ``write_report``.
    """
    raise_if_exists(spark, output_path, overwrite=overwrite)
    routes = shortest_paths(read_edge_list(spark, input_path), start, max_hops)
    return write_report(routes, start, output_path, overwrite)


def run_lenient_route_report(
    lines: DataFrame,
    start: str,
    output_path: str,
    quarantine_path: str,
    overwrite: bool = False,
) -> DataFrame:
    """Like ``run_route_report``, but write malformed lines to a quarantine table with an error reason.

    ``lines`` has the columns ``(file_name, line_no, line)``, as returned by ``read_numbered_lines``.
    """
    raise_if_exists(
        lines.sparkSession, output_path, quarantine_path, overwrite=overwrite
    )
    numbered_lines = lines.select("file_name", "line_no", "line")
    materialize_table(
        malformed_lines(numbered_lines).distinct(), quarantine_path, overwrite
    )
    return write_report(
        shortest_paths(parse_edge_lines(lines), start), start, output_path, overwrite
    )
