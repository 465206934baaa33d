"""Common table expressions (CTEs) used to build the DuckDB statements in the ``*_sql`` modules."""

from __future__ import annotations

from routegraph.queries.tables import HOME_HUB

SIGNED_NETWORK = """
    SELECT src, dst, weight::BIGINT AS weight FROM signed_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL"""

NETWORK = """
    SELECT src, dst, weight::BIGINT AS weight FROM network_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND weight >= 0"""

POSITIVE_WEIGHT_NETWORK = f"{NETWORK} AND weight > 0"

LISTED_STARTS = "SELECT node FROM start_nodes"

REPORT_LINE = """
    CASE WHEN distance IS NULL THEN node || ',-1'
         ELSE node || ',' || distance || ',' || coalesce(array_to_string(path, '-'), '') END"""


def parsed_lines(lines_table: str) -> str:
    """Build a query that adds ``src``, ``dst`` and ``weight`` (null if malformed) to ``lines_table``."""
    return f"""
    SELECT * EXCLUDE (fields), fields[1] AS src, fields[2] AS dst,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+')
                THEN try_cast(fields[3] AS INTEGER)::BIGINT END AS weight
    FROM (SELECT *, string_split(line, ',') AS fields FROM {lines_table})"""


def line_edges(lines_table: str) -> str:
    """Build a query that parses edges from ``lines_table``, skipping malformed lines."""
    return f"SELECT src, dst, weight FROM ({parsed_lines(lines_table)}) WHERE weight IS NOT NULL"


def graph(edges_sql: str = NETWORK) -> str:
    """Start a WITH clause defining ``edges``, minimum-weight ``pairs``, ``flipped`` and ``nodes``."""
    return f"""
WITH RECURSIVE
edges AS MATERIALIZED ({edges_sql}),
pairs AS MATERIALIZED (SELECT src, dst, min(weight) AS weight FROM edges GROUP BY ALL),
flipped AS (SELECT dst AS src, src AS dst, weight FROM pairs),
nodes AS MATERIALIZED (SELECT src AS node FROM edges UNION SELECT dst FROM edges)"""


def distances(
    cte_name: str = "distances", starts: str = f"'{HOME_HUB}'", pairs: str = "pairs"
) -> str:
    """Build the CTE ``cte_name(origin, node, distance)`` for the ``starts`` present in ``pairs``."""
    return f"""
{cte_name}(origin, node, distance) USING KEY (origin, node) AS (
    SELECT DISTINCT node, node, 0::BIGINT
    FROM (SELECT unnest([src, dst]) AS node FROM {pairs}) WHERE node IN ({starts})
    UNION ALL
    SELECT d.origin, p.dst, min(d.distance + p.weight)
    FROM {cte_name} d JOIN {pairs} p ON p.src = d.node
    LEFT JOIN recurring.{cte_name} held ON held.origin = d.origin AND held.node = p.dst
    WHERE held.node IS NULL OR d.distance + p.weight < held.distance
    GROUP BY d.origin, p.dst)"""


def routes(
    starts: str = f"'{HOME_HUB}'", max_hops: str = "(SELECT count(*) FROM nodes)"
) -> str:
    """Build the CTE ``routes(origin, node, distance, hops, path)`` with deterministic tie-breaking."""
    return f"""
routes(origin, node, distance, hops, path) USING KEY (origin, node) AS (
    SELECT node, node, 0::BIGINT, 0, [node] FROM nodes WHERE node IN ({starts})
    UNION ALL
    SELECT r.origin, p.dst, r.distance + p.weight, r.hops + 1, list_append(r.path, p.dst)
    FROM routes r JOIN pairs p ON p.src = r.node
    LEFT JOIN recurring.routes held ON held.origin = r.origin AND held.node = p.dst
    WHERE r.hops < {max_hops} AND (held.node IS NULL OR r.distance + p.weight < held.distance)
    QUALIFY row_number() OVER (PARTITION BY r.origin, p.dst ORDER BY r.distance + p.weight, r.path) = 1)"""


def legs(walks_table: str, stops_col: str = "stops") -> str:
    """Build a query that explodes ``walks_table`` into one row per ``leg``, adding ``src`` and ``dst``."""
    return f"""
    SELECT *, {stops_col}[leg] AS src, {stops_col}[leg + 1] AS dst
    FROM (SELECT *, unnest(range(1, len({stops_col})))::INTEGER AS leg FROM {walks_table})"""
