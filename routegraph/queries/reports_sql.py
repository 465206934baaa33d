"""DuckDB reference SQL for the ``reports`` queries."""

from routegraph.queries import tables_sql as sql
from routegraph.queries.reports import PAUSE_AFTER_HOPS
from routegraph.queries.tables import HOME_HUB

ALL_LINES = "(SELECT line FROM edge_lines UNION ALL SELECT line FROM inbox_lines)"

_REPORT = f"""
SELECT row_number() OVER (ORDER BY distance NULLS LAST, node) AS position, node, distance,
       {sql.REPORT_LINE} AS line
FROM nodes LEFT JOIN routes USING (node) WHERE node <> '{HOME_HUB}'"""

ROUTE_REPORT = f"{sql.graph(sql.line_edges('edge_lines'))}, {sql.routes()} {_REPORT}"

ROUTE_REPORT_QUARANTINE = (
    f"{sql.graph(sql.line_edges(ALL_LINES))}, {sql.routes()} {_REPORT}"
)

ROUTE_REPORT_RESUMED = f"""
SELECT node, saved.distance AS saved_distance, report.distance, line
FROM ({ROUTE_REPORT}) report
LEFT JOIN (
    {sql.graph(sql.line_edges("edge_lines"))}, {sql.routes(max_hops=str(PAUSE_AFTER_HOPS))}
    SELECT node, distance FROM routes) saved USING (node)"""

REPORT_EXPORT = f"""
SELECT row_number() OVER (ORDER BY distance NULLS LAST, node, line) AS position, node, distance, line
FROM (SELECT node, distance, {sql.REPORT_LINE} AS line
      FROM (SELECT *, stops AS path FROM draft_routes) WHERE node <> '{HOME_HUB}')"""

_JOB_GRAPHS = rf"""
WITH RECURSIVE
lines AS (
    SELECT job_id, start_node,
           unnest(regexp_split_to_array(regexp_replace(edge_text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r')) AS line
    FROM graph_jobs WHERE edge_text <> ''),
edges AS MATERIALIZED (
    SELECT * FROM ({sql.parsed_lines("lines")})
    QUALIFY bool_and(weight IS NOT NULL) OVER (PARTITION BY job_id)),
nodes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS n_nodes
    FROM (SELECT DISTINCT job_id, start_node, unnest([src, dst]) AS node FROM edges))"""

ROUTE_REPORTS_PER_JOB = f"""{_JOB_GRAPHS},
walks(job_id, node, distance, path, edges_left) USING KEY (job_id, node) AS (
    SELECT job_id, node, 0::BIGINT, [node], n_nodes - 1 FROM nodes WHERE node = start_node
    UNION ALL
    SELECT w.job_id, e.dst, w.distance + e.weight, list_append(w.path, e.dst), w.edges_left - 1
    FROM walks w JOIN edges e ON e.job_id = w.job_id AND e.src = w.node
    LEFT JOIN recurring.walks held ON held.job_id = w.job_id AND held.node = e.dst
    WHERE w.edges_left > 0 AND (held.node IS NULL OR w.distance + e.weight < held.distance)
    QUALIFY row_number() OVER (PARTITION BY w.job_id, e.dst ORDER BY w.distance + e.weight, w.path) = 1)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY distance NULLS LAST, node) AS position,
       node, distance, {sql.REPORT_LINE} AS line
FROM nodes LEFT JOIN walks USING (job_id, node) WHERE node <> start_node"""

JOB_ALL_PAIRS = f"""{_JOB_GRAPHS},
walks(job_id, origin, node, distance, edges_left) USING KEY (job_id, origin, node) AS (
    SELECT job_id, node, node, 0::BIGINT, n_nodes - 1 FROM nodes
    UNION ALL
    SELECT w.job_id, w.origin, e.dst, min(w.distance + e.weight), min(w.edges_left) - 1
    FROM walks w JOIN edges e ON e.job_id = w.job_id AND e.src = w.node
    LEFT JOIN recurring.walks held
           ON held.job_id = w.job_id AND held.origin = w.origin AND held.node = e.dst
    WHERE w.edges_left > 0 AND (held.node IS NULL OR w.distance + e.weight < held.distance)
    GROUP BY w.job_id, w.origin, e.dst)
SELECT job_id, origin AS src, node AS dst, distance FROM walks WHERE origin <> node"""
