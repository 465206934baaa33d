"""DuckDB SQL equivalents of the queries in ``trips`` that have exactly defined results."""

from routegraph.queries import tables_sql as sql

TRIP_COSTS = f"""{sql.graph()},
walks AS (SELECT DISTINCT trip_id, stops FROM trips),
priced AS (SELECT trip_id, leg, weight FROM ({sql.legs("walks")}) LEFT JOIN pairs USING (src, dst))
SELECT trip_id, count(leg)::INTEGER AS n_legs, (count(leg) - count(weight))::INTEGER AS n_missing,
       min(leg) FILTER (weight IS NULL) AS first_missing_leg,
       if(n_missing = 0, sum(weight), NULL)::BIGINT AS cost
FROM walks LEFT JOIN priced USING (trip_id) GROUP BY trip_id"""

LANDMARK_DISTANCE_BOUNDS = f"""{sql.graph()},
{sql.distances("outward", sql.LISTED_STARTS)}, {sql.distances("inward", sql.LISTED_STARTS, "flipped")},
marks AS MATERIALIZED (
    SELECT origin, node, outward.distance AS from_mark, inward.distance AS to_mark
    FROM outward FULL JOIN inward USING (origin, node)),
ends AS (SELECT DISTINCT trip_id, stops[1] AS src, stops[-1] AS dst FROM trips)
SELECT trip_id, greatest(0, max(b.from_mark - a.from_mark), max(a.to_mark - b.to_mark)) AS lower_bound,
       min(a.to_mark + b.from_mark) AS upper_bound
FROM ends LEFT JOIN marks a ON a.node = src LEFT JOIN marks b ON b.node = dst AND b.origin = a.origin
WHERE src IN (FROM nodes) AND dst IN (FROM nodes) GROUP BY trip_id"""
