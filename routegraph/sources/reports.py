"""Text report reader and writer. Routes are sorted by distance when part files are read in name order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, split, when

from routegraph.functions.routes import FIELD_SEPARATOR
from routegraph.operators.report import drop_source, format_routes, report_sort_order
from routegraph.plans.ordering import number_rows
from routegraph.sources.edge_lists import read_numbered_lines, write_lines
from routegraph.sources.tables import raise_if_exists


def write_report(
    routes_df: DataFrame, source: str, path: str, overwrite: bool = False
) -> DataFrame:
    """Write a route table as a text report, excluding the ``source`` node.

    Returns ``(position, node, distance, line)`` from the same checkpoint used to write the files.
    This result is accurate even for IDs containing commas, which cannot be distinguished from field
    separators when parsing the text.
    """
    raise_if_exists(routes_df.sparkSession, path, overwrite=overwrite)
    lines_df = format_routes(drop_source(routes_df, source)).select(
        "node", "distance", "line"
    )
    report_df = number_rows(lines_df, *report_sort_order(), "line")
    write_lines(report_df, path, overwrite)
    return report_df


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as ``(position, node, distance, line)``. Node IDs must not contain commas."""
    fields = split("line", FIELD_SEPARATOR, 3)
    return read_numbered_lines(spark, path).select(
        "position",
        fields[0].alias("node"),
        when(array_size(fields) == 3, fields[1].cast("long")).alias("distance"),
        "line",
    )
