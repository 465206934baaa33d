"""DuckDB reference SQL for the ``analysis`` queries."""

from routegraph.queries import tables_sql as sql
from routegraph.queries.analysis import BAND_WIDTH
from routegraph.queries.tables import BUSIEST_HUB, HOME_HUB

_SLACK = """
slacks AS MATERIALIZED (
    SELECT src, dst, weight, a.distance + weight - b.distance AS slack
    FROM pairs JOIN distances a ON a.node = src JOIN distances b ON b.node = dst WHERE src <> dst)"""

EDGE_SLACK = f"{sql.graph()}, {sql.distances()}, {_SLACK} SELECT * FROM slacks"

DISTANCE_BANDS = f"""{sql.graph()}, {sql.distances()},
bands AS (
    SELECT distance // {BAND_WIDTH} * {BAND_WIDTH} AS lower_end, count(*) AS n_nodes
    FROM nodes LEFT JOIN distances USING (node) WHERE node <> '{HOME_HUB}' GROUP BY ALL)
SELECT coalesce(lower_end, -1) AS band, n_nodes,
       if(lower_end IS NULL, NULL,
          sum(n_nodes) OVER (ORDER BY lower_end NULLS LAST) / sum(n_nodes) OVER ()) AS covered_share
FROM bands"""

ROUTE_TREE_LOADS = f"""{sql.graph()}, {sql.routes()},
tree AS (SELECT node, path[-2] AS parent FROM routes),
served AS (SELECT node, count(*) AS n_served FROM (SELECT unnest(path) AS node FROM routes) GROUP BY node)
SELECT node, parent, (SELECT count(*) FROM tree child WHERE child.parent = tree.node) AS n_children, n_served
FROM tree JOIN served USING (node)"""

CHEAPEST_ROUTE_COUNTS = f"""{sql.graph(sql.POSITIVE_WEIGHT_NETWORK)}, {sql.distances()}, {_SLACK},
waves(node, n_routes) AS (
    SELECT node, 1::DOUBLE FROM nodes WHERE node = '{HOME_HUB}'
    UNION ALL
    SELECT dst, sum(n_routes) FROM waves JOIN slacks ON src = node WHERE slack = 0 GROUP BY dst)
SELECT node, distance, n_routes,
       (SELECT count(*) FROM slacks WHERE dst = node AND slack = 0) AS n_predecessors
FROM distances JOIN (SELECT node, sum(n_routes) AS n_routes FROM waves GROUP BY node) USING (node)"""

ROUTE_AUDIT = f"""{sql.graph(sql.SIGNED_NETWORK)}, {sql.routes()},
sums AS (
    SELECT route_id, count(weight) = count(*) AS on_edges, sum(weight) AS total
    FROM ({sql.legs("draft_routes")}) LEFT JOIN pairs USING (src, dst) GROUP BY route_id),
verdicts AS (
    SELECT route_id, d.distance AS claimed, coalesce(routes.distance, 0) AS least_sum,
           CASE WHEN claimed IS NULL THEN 'unreached'
                WHEN (stops[1] = '{HOME_HUB}' AND stops[-1] = node AND coalesce(on_edges, true)) IS NOT TRUE
                     THEN 'broken'
                WHEN claimed <> coalesce(total, 0) THEN 'wrong_sum'
                WHEN claimed > least_sum THEN 'detour'
                ELSE 'cheapest' END AS verdict
    FROM draft_routes d LEFT JOIN sums USING (route_id) LEFT JOIN routes USING (node))
SELECT route_id, verdict, CASE WHEN verdict IN ('detour', 'cheapest') THEN claimed - least_sum END AS excess
FROM verdicts"""

HUB_CLOSURE_IMPACT = f"""{sql.graph()},
still_open AS MATERIALIZED (SELECT * FROM pairs WHERE '{BUSIEST_HUB}' NOT IN (src, dst)),
{sql.distances("earlier")}, {sql.distances("later", pairs="still_open")}
SELECT node, earlier.distance AS old_distance, later.distance AS new_distance,
       new_distance - old_distance AS increase
FROM earlier LEFT JOIN later USING (node)
WHERE node NOT IN ('{HOME_HUB}', '{BUSIEST_HUB}') AND new_distance IS DISTINCT FROM old_distance"""

ROUTE_EDGE_OUTAGES = f"""{sql.graph()}, {sql.routes()},
favourite AS MATERIALIZED (
    SELECT node AS target, distance, path FROM routes JOIN route_requests ON src = origin AND dst = node
    WHERE node <> origin GROUP BY node, distance, path
    ORDER BY count(DISTINCT request_id) DESC, node LIMIT 1),
legs AS MATERIALIZED ({sql.legs("favourite", "path")}),
detours(leg, node, distance) USING KEY (leg, node) AS (
    SELECT leg, '{HOME_HUB}', 0::BIGINT FROM legs
    UNION ALL
    SELECT d.leg, p.dst, min(d.distance + p.weight)
    FROM detours d JOIN pairs p ON p.src = d.node JOIN legs lost ON lost.leg = d.leg
    LEFT JOIN recurring.detours held ON held.leg = d.leg AND held.node = p.dst
    WHERE (p.src <> lost.src OR p.dst <> lost.dst)
      AND (held.node IS NULL OR d.distance + p.weight < held.distance)
    GROUP BY d.leg, p.dst)
SELECT legs.leg, src, dst, legs.distance, detours.distance AS outage_distance
FROM legs LEFT JOIN detours ON detours.leg = legs.leg AND node = target"""
