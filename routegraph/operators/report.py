"""Format a route table as a report sorted by distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col

from routegraph.functions.routes import format_report_line
from routegraph.plans.ordering import number_rows


def drop_source(routes: DataFrame, source: str) -> DataFrame:
    """Filter out the source node's row."""
    return routes.filter(col("node") != source)


def report_sort_order() -> list[Column]:
    """Return the report's sort keys: ascending distance, unreachable nodes last, ties broken by node."""
    return [asc_nulls_last("distance"), asc("node")]


def order_routes(routes: DataFrame) -> DataFrame:
    """Sort routes globally by ascending distance and add the row number as ``position``."""
    return number_rows(routes, *report_sort_order())


def format_routes(routes: DataFrame) -> DataFrame:
    """Replace ``hops`` and ``path`` with the formatted report ``line``."""
    line = format_report_line(col("node"), col("distance"), col("path"))
    return routes.withColumn("line", line).drop("hops", "path")
