"""Column expressions for routes and paths.

A route is the struct ``(distance, hops, path)``. Spark compares structs field by field, so the
minimum route is the one with the lowest distance, with ties broken by hop count and then by node
ids in UTF-8 byte order. Appending the same edge to two routes preserves their order, and a
zero-weight cycle never improves a route.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

# Report format: "node,distance,first-...-last", or "node,-1" for an unreachable node.
FIELD_SEPARATOR = ","
PATH_SEPARATOR = "-"
UNREACHABLE = "-1"


def zero_distance() -> Column:
    """Return a zero distance as a long literal."""
    return lit(0).cast("long")


def make_route(distance: Column, hops: Column, path: Column) -> Column:
    """Build a ``(distance, hops, path)`` route struct."""
    return struct(
        distance.cast("long").alias("distance"), hops.alias("hops"), path.alias("path")
    )


def make_initial_route(node: Column, distance: Column | int = 0) -> Column:
    """Build a zero-hop route starting at ``node``."""
    return make_route(lit(distance), lit(0), array(node))


def extend_route(route: Column, dst: Column, weight: Column) -> Column:
    """Append an edge to ``route``."""
    return make_route(
        route["distance"] + weight, route["hops"] + 1, concat(route["path"], array(dst))
    )


def extend_label(label: Column, weight: Column) -> Column:
    """Add ``weight`` to ``distance`` and increment ``hops`` in any struct with those fields."""
    return label.withField("distance", label["distance"] + weight).withField(
        "hops", label["hops"] + 1
    )


def closes_cycle(path: Column) -> Column:
    """Check whether the last node of ``path`` also occurs earlier in it."""
    return array_position(path, get_last_node(path)) < array_size(path)


def empty_path() -> Column:
    """Return an empty path of type ``array<string>``."""
    return array().cast("array<string>")


def collect_in_order(position: Column | str, value: Column | str) -> Column:
    """Aggregate a group's values into an array sorted by ``position``."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(position, value.alias("value"))))["value"]


def count_legs(path: Column) -> Column:
    """Count the consecutive node pairs in ``path``, returning 0 if it is null or empty."""
    return greatest(array_size(path) - 1, lit(0))


def get_legs(path: Column) -> Column:
    """Return the consecutive node pairs of ``path`` as an array of ``(src, dst)`` structs."""
    n_legs = count_legs(path)
    pairs = arrays_zip(F.slice(path, 1, n_legs), F.slice(path, 2, n_legs))
    return pairs.cast("array<struct<src:string,dst:string>>")


def get_first_node(path: Column) -> Column:
    """Return the first node of ``path``, or null if there is none."""
    return get(path, 0)


def drop_first_node(path: Column) -> Column:
    """Return ``path`` without its first node."""
    return F.slice(path, 2, count_legs(path))


def remove_consecutive_duplicates(path: Column) -> Column:
    """Collapse consecutive duplicate nodes in ``path`` into one."""
    return F.filter(
        path, lambda node, position: ~node.eqNullSafe(get(path, position - 1))
    )


def get_last_node(path: Column) -> Column:
    """Return the last node of ``path``, or null if there is none."""
    return try_element_at(path, lit(-1))


def get_penultimate_node(path: Column) -> Column:
    """Return the second-to-last node of ``path``, or null if there is none."""
    return try_element_at(path, lit(-2))


def format_path(path: Column) -> Column:
    """Join the non-null ids of ``path`` with hyphens, without escaping."""
    return array_join(path, PATH_SEPARATOR)


def format_report_line(node: Column, distance: Column, path: Column) -> Column:
    """Format one report line. A reachable node with an actual distance of -1 still has a path field."""
    reachable_line = concat_ws(
        FIELD_SEPARATOR,
        node,
        distance.cast("string"),
        coalesce(format_path(path), lit("")),
    )
    unreachable_line = concat_ws(FIELD_SEPARATOR, node, lit(UNREACHABLE))
    return when(distance.isNull(), unreachable_line).otherwise(reachable_line)
