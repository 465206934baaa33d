"""DuckDB reference SQL for the final results of the ``feeds`` queries."""

from routegraph.queries import tables_sql as sql
from routegraph.queries.feeds import WEEK_ENDS
from routegraph.queries.reports_sql import ALL_LINES
from routegraph.queries.tables import HOME_HUB

# Normalize to naive UTC timestamps, regardless of the connection's time zone.
_VALID_CHANGES = """
    SELECT DISTINCT change_id, make_timestamp(epoch_us(changed_at)) AS changed_at,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at, src, dst, op,
           if(op = 'set', weight, NULL)::BIGINT AS weight
    FROM edge_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
      AND (op = 'drop' OR (op = 'set' AND weight >= 0))"""


def _latest_changes_sql(before: str = "infinity") -> str:
    return f"""
    SELECT * FROM ({_VALID_CHANGES}) WHERE changed_at < TIMESTAMP '{before}'
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1"""


def _updated_network_sql(before: str = "infinity") -> str:
    return f"""
    SELECT src, dst, if(op IS NULL, base.weight, won.weight) AS weight, change_id
    FROM (SELECT src, dst, min(weight) AS weight FROM ({sql.NETWORK}) GROUP BY ALL) base
    FULL JOIN ({_latest_changes_sql(before)}) won USING (src, dst)
    WHERE op IS DISTINCT FROM 'drop'"""


EDGE_CHANGES_MERGE = _updated_network_sql()

ROUTE_TABLE_REFRESH = f"""{sql.graph()},
changed AS MATERIALIZED ({_updated_network_sql()}),
{sql.distances("earlier")}, {sql.distances("later", pairs="changed")}
SELECT node, earlier.distance AS old_distance, later.distance AS new_distance
FROM earlier FULL JOIN later USING (node)
WHERE node <> '{HOME_HUB}' AND old_distance IS DISTINCT FROM new_distance"""

WEEKLY_DISTANCES = " UNION ALL ".join(
    f"""({sql.graph(_updated_network_sql(str(day)))}, {sql.distances()}
    SELECT DATE '{day}' AS as_of, node, distance FROM distances WHERE node <> origin)"""
    for day in WEEK_ENDS
)

STREAM_EDGE_INGEST = f"""
SELECT DISTINCT file_name, line_no, src, dst, weight
FROM ({sql.parsed_lines("inbox_lines")}) WHERE weight IS NOT NULL"""

STREAM_CURRENT_EDGES = f"""
SELECT src, dst, op = 'set' AS is_open, weight, change_id, changed_at FROM ({_latest_changes_sql()})"""

STREAM_CHANGE_WINDOWS = f"""
SELECT date_trunc('hour', changed_at) AS hour_start,
       count(*) FILTER (op = 'set') AS n_sets, count(*) FILTER (op = 'drop') AS n_drops,
       count(DISTINCT (src, dst)) AS n_pairs,
       count(*) FILTER (arrived_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM ({_VALID_CHANGES}) GROUP BY hour_start"""

STREAM_ROUTE_UPDATES = f"""{sql.graph(sql.line_edges(ALL_LINES))}, {sql.routes()}
SELECT node, earlier.distance AS first_distance, routes.distance
FROM nodes LEFT JOIN routes USING (node)
LEFT JOIN ({sql.graph(sql.line_edges("edge_lines"))}, {sql.routes()} FROM routes) earlier USING (node)
WHERE node <> '{HOME_HUB}'"""

STREAM_REQUEST_COSTS = f"""{sql.graph()}, {sql.distances(starts="SELECT src FROM route_requests")}
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_date, src, count(*) AS n_requests,
       count(distance) AS n_routed, coalesce(sum(distance), 0)::BIGINT AS total_distance
FROM (SELECT DISTINCT * FROM route_requests) LEFT JOIN distances ON origin = src AND node = dst
WHERE requested_at IS NOT NULL AND src IS NOT NULL GROUP BY request_date, src"""
