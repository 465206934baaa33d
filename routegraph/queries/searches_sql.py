"""DuckDB SQL equivalents of the queries in ``searches``."""

from routegraph.queries import tables_sql as sql
from routegraph.queries.searches import COSTS_PER_NODE, HOP_LIMIT
from routegraph.queries.tables import EXCHANGE, HOME_HUB, YARD

_ROUTE_TABLE = (
    "SELECT node, distance, hops, path FROM nodes LEFT JOIN routes USING (node)"
)
_POSITION = "row_number() OVER (ORDER BY distance NULLS LAST, node) AS position"

# Break distance ties by path length, then lexicographically by path, with null IDs first.
_PROPOSAL_ORDER = """
    distance NULLS LAST, len(path) NULLS FIRST,
    list_transform(path, lambda stop: coalesce('+' || stop, ''))"""

_DRAFTS = """
drafts AS (SELECT node, distance, coalesce(stops, []) AS path FROM draft_routes WHERE node IS NOT NULL)"""

SEED_ROUTES = (
    f"""{sql.graph(sql.SIGNED_NETWORK)}, {sql.routes(max_hops="0")} {_ROUTE_TABLE}"""
)

ROUTE_CANDIDATES = f"""{sql.graph(sql.SIGNED_NETWORK)}, {_DRAFTS},
best AS (SELECT * FROM drafts WHERE distance IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY node ORDER BY {_PROPOSAL_ORDER}) = 1)
SELECT node, NULL AS via, distance, path FROM best
UNION ALL SELECT dst, src, distance + weight, list_append(path, dst) FROM best JOIN edges ON src = node"""

BEST_ROUTES = f"""
SELECT node, distance, if(distance IS NULL, NULL, route_id) AS route_id,
       if(distance IS NULL, NULL, stops) AS path, count(*) OVER (PARTITION BY node) AS n_routes
FROM (SELECT *, stops AS path FROM draft_routes) WHERE node IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY node ORDER BY {_PROPOSAL_ORDER}, route_id) = 1"""

RELAX_ONCE = f"""{sql.graph(sql.SIGNED_NETWORK)}, {_DRAFTS}
SELECT node, distance, if(distance IS NULL, NULL, path) AS path
FROM (SELECT * FROM drafts
      UNION ALL SELECT dst, distance + weight, list_append(path, dst) FROM drafts JOIN edges ON src = node)
QUALIFY row_number() OVER (PARTITION BY node ORDER BY {_PROPOSAL_ORDER}) = 1"""

SHORTEST_PATHS = f"{sql.graph()}, {sql.routes()} {_ROUTE_TABLE}"

SHORTEST_PATHS_SIGNED = (
    f"{sql.graph(sql.SIGNED_NETWORK)}, {sql.routes()} {_ROUTE_TABLE}"
)

SHORTEST_PATHS_HOP_LIMIT = f"""
{sql.graph(sql.SIGNED_NETWORK)}, {sql.routes(f"'{EXCHANGE}'", str(HOP_LIMIT))} {_ROUTE_TABLE}"""

CANONICAL_ROUTES = (
    f"SELECT {_POSITION}, * FROM ({SHORTEST_PATHS}) WHERE node <> '{HOME_HUB}'"
)

UNDIRECTED_SHORTEST_PATHS = f"""
{sql.graph(f"{sql.NETWORK} UNION ALL SELECT dst, src, weight FROM ({sql.NETWORK})")}, {sql.routes()}
SELECT node, distance, path FROM nodes LEFT JOIN routes USING (node)"""

_PART_LINKS = """
    SELECT 'P' || a.l_partkey AS src, 'P' || b.l_partkey AS dst, floor(b.l_quantity)::BIGINT AS weight
    FROM lineitem a JOIN lineitem b USING (l_orderkey)
    WHERE a.l_linenumber = 1 AND b.l_linenumber = 2 AND b.l_quantity BETWEEN 0 AND 2147483647
      AND a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL"""

PART_CHAIN_ROUTES = f"""{sql.graph(_PART_LINKS)},
best_connected AS MATERIALIZED (SELECT src FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
{sql.routes("FROM best_connected")}
SELECT {_POSITION}, node, distance, hops, array_to_string(path, '-') AS path
FROM nodes LEFT JOIN routes USING (node) WHERE node NOT IN (FROM best_connected)"""

# All distance improvements per node; an improvement at step k is its minimum cost within k hops.
_IMPROVEMENTS = f"""{sql.graph()},
improvements(node, hops, distance) USING KEY (node, hops) AS (
    SELECT node, 0, 0::BIGINT FROM nodes WHERE node = '{HOME_HUB}'
    UNION ALL
    SELECT p.dst, i.hops + 1, min(i.distance + p.weight)
    FROM improvements i JOIN pairs p ON p.src = i.node
    LEFT JOIN (SELECT node, min(distance) AS distance FROM recurring.improvements GROUP BY node) held
           ON held.node = p.dst
    WHERE held.node IS NULL OR i.distance + p.weight < held.distance
    GROUP BY p.dst, i.hops)"""

HOP_COST_TRADEOFF = f"{_IMPROVEMENTS} SELECT * FROM improvements"

FEWEST_HOPS = f"""{_IMPROVEMENTS}
SELECT node, min(hops) AS hops, max(distance) AS distance
FROM nodes LEFT JOIN improvements USING (node) GROUP BY node"""

ROUTES_TO_TARGET = f"""
{sql.graph(f"SELECT dst AS src, src AS dst, weight FROM ({sql.NETWORK})")}, {sql.routes(f"'{YARD}'")},
steps AS (
    SELECT r.node, min(onward.node) AS next_node
    FROM routes r JOIN pairs p ON p.dst = r.node JOIN routes onward ON onward.node = p.src
    WHERE onward.distance + p.weight = r.distance AND onward.hops + 1 = r.hops GROUP BY r.node)
SELECT node, distance, next_node FROM nodes LEFT JOIN routes USING (node) LEFT JOIN steps USING (node)"""

ROUND_TRIP_COSTS = f"""{sql.graph()}, {sql.distances("there")}, {sql.distances("back", pairs="flipped")}
SELECT node, there.distance AS out_distance, back.distance AS back_distance,
       there.distance + back.distance AS round_trip
FROM nodes LEFT JOIN there USING (node) LEFT JOIN back USING (node) WHERE node <> '{HOME_HUB}'"""

K_CHEAPEST_COSTS = f"""{sql.graph()},
sums(node, costs) USING KEY (node) AS (
    SELECT node, [0::BIGINT] FROM nodes WHERE node = '{HOME_HUB}'
    UNION ALL
    SELECT offered.node,
           list_sort(list_distinct(list_concat(offered.costs, held.costs)))[:{COSTS_PER_NODE}] AS merged
    FROM (SELECT e.dst AS node, list(s.cost + e.weight) AS costs
          FROM (SELECT node, unnest(costs) AS cost FROM sums) s JOIN edges e ON e.src = s.node
          GROUP BY e.dst) offered
    LEFT JOIN recurring.sums held ON held.node = offered.node
    WHERE merged IS DISTINCT FROM held.costs)
SELECT node, generate_subscripts(costs, 1)::INTEGER AS rank, unnest(costs) AS distance FROM sums"""
