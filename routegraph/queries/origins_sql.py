"""DuckDB reference SQL for the ``origins`` queries."""

from routegraph.queries import tables_sql as sql

_FROM_STARTS = f"{sql.graph()}, {sql.distances(starts=sql.LISTED_STARTS)}"

MULTI_START_DISTANCES = (
    f"{_FROM_STARTS} SELECT origin AS start_node, node, distance FROM distances"
)

START_REACH_SUMMARY = f"""{_FROM_STARTS}
SELECT start_node, count(node) AS n_reached,
       (SELECT count(*) FROM nodes WHERE node <> start_node) - count(node) AS n_unreachable,
       avg(distance) AS mean_distance, max(distance) AS max_distance,
       first(node ORDER BY distance DESC, node) AS farthest_node
FROM (SELECT DISTINCT node AS start_node FROM start_nodes WHERE node IS NOT NULL)
LEFT JOIN distances ON origin = start_node AND node <> origin
GROUP BY start_node"""

_ROUTED_REQUESTS = f"""{sql.graph()}, {sql.routes("SELECT src FROM route_requests")},
routed AS (
    SELECT request_id, src IN (FROM nodes) AND dst IN (FROM nodes) AS known, distance, path
    FROM (SELECT DISTINCT request_id, src, dst FROM route_requests)
    LEFT JOIN routes ON origin = src AND node = dst)"""

REQUEST_ROUTES = f"""{_ROUTED_REQUESTS}
SELECT request_id,
       CASE WHEN distance IS NOT NULL THEN 'ok' WHEN known THEN 'unreachable'
            ELSE 'unknown_node' END AS status,
       distance, path
FROM routed"""

REQUEST_EDGE_LOADS = f"""{_ROUTED_REQUESTS}
SELECT src, dst, weight, count(*) AS n_requests
FROM ({sql.legs("routed", "path")}) JOIN pairs USING (src, dst) GROUP BY ALL"""

NEAREST_DEPOT = f"""{sql.graph()},
nearest(node, best) USING KEY (node) AS (
    SELECT node, min([0, depot_id]) FROM depots JOIN nodes USING (node) GROUP BY node
    UNION ALL
    SELECT p.dst, min([n.best[1] + p.weight, n.best[2]])
    FROM nearest n JOIN pairs p ON p.src = n.node LEFT JOIN recurring.nearest held ON held.node = p.dst
    WHERE held.node IS NULL OR [n.best[1] + p.weight, n.best[2]] < held.best GROUP BY p.dst)
SELECT node, best[2] AS depot_id, best[1] AS distance FROM nodes LEFT JOIN nearest USING (node)"""

DEPOT_SERVICE_AREAS = f"""{sql.graph()},
areas(depot_id, node, distance, budget) USING KEY (depot_id, node) AS (
    SELECT depot_id, node, 0::BIGINT, budget FROM depots JOIN nodes USING (node) WHERE budget >= 0
    UNION ALL
    SELECT a.depot_id, p.dst, min(a.distance + p.weight), a.budget
    FROM areas a JOIN pairs p ON p.src = a.node
    LEFT JOIN recurring.areas held ON held.depot_id = a.depot_id AND held.node = p.dst
    WHERE a.distance + p.weight <= coalesce(held.distance - 1, a.budget)
    GROUP BY a.depot_id, p.dst, a.budget)
SELECT depot_id, node, distance FROM areas"""

BOTTLENECK_ROUTES = f"""{sql.graph()},
ranges(node, bottleneck) USING KEY (node) AS (
    SELECT node, 0::BIGINT FROM nodes WHERE node IN (SELECT node FROM depots)
    UNION ALL
    SELECT p.dst, min(greatest(r.bottleneck, p.weight))
    FROM ranges r JOIN pairs p ON p.src = r.node LEFT JOIN recurring.ranges held ON held.node = p.dst
    WHERE held.node IS NULL OR greatest(r.bottleneck, p.weight) < held.bottleneck GROUP BY p.dst)
SELECT node, bottleneck FROM nodes LEFT JOIN ranges USING (node)"""
