"""DuckDB reference SQL for the ``graphs`` queries."""

from routegraph.queries import tables_sql as sql

EDGE_LIST_LOAD = sql.line_edges("edge_lines")

EDGE_FILE_VALIDATION = f"""
SELECT file_name, count(*) AS n_lines, count(weight) AS n_edges,
       count(*) FILTER (is_integer IS NULL) AS n_short,
       count(*) FILTER (NOT is_integer) AS n_not_integer,
       count(*) FILTER (is_integer AND weight IS NULL) AS n_out_of_range,
       min(line_no) FILTER (weight IS NULL) AS first_bad_line_no,
       arg_min(line, line_no) FILTER (weight IS NULL) AS first_bad_line
FROM (SELECT DISTINCT *, regexp_full_match(string_split(line, ',')[3], '[+-]?[0-9]+') AS is_integer
      FROM ({sql.parsed_lines("inbox_lines")}))
GROUP BY file_name"""

EDGE_TABLE_INGEST = f"""
SELECT src, dst, min(weight) AS weight, count(*) AS n_rows FROM ({sql.NETWORK}) GROUP BY ALL"""

EDGE_LIST_EXPORT = rf"""
SELECT src || ',' || dst || ',' || weight AS line FROM ({sql.NETWORK})
WHERE NOT regexp_matches(src || dst, '[,\r\n]')"""

EDGE_ENDPOINTS = f"SELECT unnest([src, dst]) AS node FROM ({sql.NETWORK})"

VERTICES = f"{sql.graph()} SELECT node FROM nodes"

VERTEX_COUNT = f"{sql.graph()} SELECT count(*) AS n_vertices FROM nodes"

VERTEX_DEGREES = f"""{sql.graph()}
SELECT node,
       (SELECT count(*) FROM edges WHERE src = node) AS out_edges,
       (SELECT count(*) FROM edges WHERE dst = node) AS in_edges,
       (SELECT count(*) FROM pairs WHERE src = node) AS out_neighbors,
       (SELECT count(*) FROM pairs WHERE dst = node) AS in_neighbors
FROM nodes"""

GRAPH_SUMMARY = f"""{sql.graph()}
SELECT (SELECT count(*) FROM nodes) AS n_vertices, count(*) AS n_edges,
       (SELECT count(*) FROM pairs) AS n_pairs, count(*) FILTER (src = dst) AS n_loops,
       (SELECT count(*) FROM nodes WHERE node NOT IN (SELECT src FROM pairs)) AS n_dead_ends,
       min(weight) AS min_weight, max(weight) AS max_weight
FROM edges"""

ADJACENCY_LISTS = f"""
SELECT src AS node, page, list(struct_pack(dst, weight) ORDER BY dst, weight) AS neighbors
FROM (SELECT *, ((row_number() OVER (PARTITION BY src ORDER BY dst, weight) + 999) // 1000)::INTEGER AS page
      FROM ({sql.NETWORK}))
GROUP BY src, page"""

NETWORK_ISLANDS = f"""{sql.graph()},
links AS MATERIALIZED (SELECT src, dst FROM pairs UNION SELECT src, dst FROM flipped),
labels(node, island) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT k.dst, min(l.island) FROM labels l JOIN links k ON k.src = l.node
    JOIN recurring.labels held ON held.node = k.dst WHERE l.island < held.island GROUP BY k.dst)
SELECT node, island, count(*) OVER (PARTITION BY island) AS island_size FROM labels"""

REDUNDANT_EDGES = f"""{sql.graph()}
SELECT direct.src, direct.dst, direct.weight, a.weight + b.weight AS detour_weight, a.dst AS via
FROM pairs a JOIN pairs b ON b.src = a.dst JOIN pairs direct ON direct.src = a.src AND direct.dst = b.dst
WHERE direct.src <> direct.dst AND a.weight + b.weight < direct.weight
QUALIFY row_number() OVER (PARTITION BY direct.src, direct.dst ORDER BY detour_weight, via) = 1"""
