"""A complete set of small synthetic test tables with many nulls, duplicates and ties."""

import random
from datetime import UTC, datetime, timedelta

from routegraph.operators.changes import CHANGE_SCHEMA
from routegraph.streaming.edge_lines import LINE_SCHEMA
from tests import brute_force
from tests.sample_graphs import (
    NODES,
    EDGE_CASE_GRAPH,
    SIGNED_GRAPH,
    START_NODE,
    random_graph,
    reweight_with_potentials,
)
from tests.support import create_df

TRIP_SCHEMA = (
    "trip_id bigint, started_at timestamp, stops array<string>, duration_s int"
)
JOB_SCHEMA = "job_id bigint, start_node string, edge_text string"
DEPOT_SCHEMA = "depot_id bigint, node string, budget int"
REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, src string, dst string"

# Deliberately corrupted lines.
MALFORMED_LINES = [
    "",
    "src,dst,weight",
    "# note",
    "a;b;1",
    "a,b",
    "a,b,",
    "a,b, 4",
    "a,b,4.0",
    "a,b,2147483648",
]
INVALID_EDGES = [(None, "a", 1), ("a", None, 1), ("ghost", "a", None)]

DEPOTS = [
    (9, "n1", 4),
    (3, "n1", 2),
    (4, "n1", 4),
    (8, "n1", 0),
    (7, "z1", 0),
    (1, "z3", None),
    (5, "", 5),
    (6, "alone", 9),
    (2, "nowhere", 9),
    (10, None, 9),
    (11, "HUB00", -1),
    (12, "YARD", 3),
    (-1, "n4", 1),
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp at 12-hour granularity, so ties are common and some values fall exactly on midnight."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(hours=12 * rng.randrange(56))


def _sometimes_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _with_duplicates(rows: list) -> list:
    return rows + rows[::5]


def _random_walk(rng: random.Random, edges, start: str) -> list[str]:
    stops = [start]
    for _ in range(rng.randrange(6)):
        successors = [dst for src, dst, _ in edges if src == stops[-1]]
        stops += [rng.choice(successors)] if successors else []
    return stops


def _format_edge_lines(edges) -> list[str]:
    formats = ["{},{},{}", "{},{},{:+}", "{},{},{:024}", "{},{},{},extra,,fields"]
    return [formats[index % 4].format(*edge) for index, edge in enumerate(edges)]


def _generate_inbox_rows(rng: random.Random, edges) -> list[tuple]:
    lines = [*_format_edge_lines(edges), *MALFORMED_LINES]
    rng.shuffle(lines)
    file_timestamps = [_random_timestamp(rng) for _ in range(5)]
    rows = [
        (f"inbox{n % 5}.txt", n // 5 + 1, file_timestamps[n % 5], line)
        for n, line in enumerate(lines)
    ]
    return _with_duplicates(
        [*rows, ("clean.txt", 1, file_timestamps[0], "new,newer,1")]
    )


def generate_jobs() -> list[tuple]:
    """Small graphs with all kinds of line endings and faults, some with negative cycles."""
    rows = []
    for job_id, line_ending in enumerate(["\n", "\r\n", "\r"] * 3):
        edges = random_graph(job_id, NODES[:6], 9, weights=(-2, 0, 1, 1, 4, 2**31 - 1))
        rows.append(
            (
                job_id,
                edges[0][0],
                line_ending.join(_format_edge_lines(edges))
                + line_ending * (job_id % 2),
            )
        )
    edge_cases = [
        ("a", ""),
        ("a", None),
        (None, "a,b,1"),
        ("zz", "a,b,1"),
        ("b", "a,b,1"),
        ("a", "a,a,-1"),
    ]
    edge_cases += [("a", "a,b,1\n\n"), ("a", "\n"), ("a", "a,b,1\r\na,b,x\nc")]
    return rows + [(100 + index, *job) for index, job in enumerate(edge_cases)]


def generate_changes(rng: random.Random) -> list[tuple]:
    """Generate a change feed with late arrivals, tied timestamps, duplicates and invalid records."""
    pairs = [edge[:2] for edge in EDGE_CASE_GRAPH[::3]] + [
        ("a", "new"),
        ("new", "newer"),
        ("alone", "alone"),
    ]
    rows = []
    for change_id in range(120):
        changed_at, (src, dst) = _random_timestamp(rng), rng.choice(pairs)
        delay = timedelta(seconds=rng.choice([0, 5, 3600, 3600.5, 400_000]))
        op = rng.choice(["set", "set", "set", "drop", "drop", "SET"])
        values = [
            _sometimes_null(rng, v)
            for v in (changed_at, src, dst, op, rng.randrange(-1, 7))
        ]
        rows.append((change_id, values[0], changed_at + delay, *values[1:]))
    return _with_duplicates(rows)


def _generate_draft_routes(rng: random.Random) -> list[tuple]:
    weights, rows = brute_force.min_edge_weights(SIGNED_GRAPH), []
    for _ in range(50):
        stops = _random_walk(rng, SIGNED_GRAPH, START_NODE)
        distance = brute_force.walk_cost(weights, stops) + rng.choice([0, 0, 0, 1])
        rows.append(
            tuple(_sometimes_null(rng, value) for value in (stops[-1], distance, stops))
        )
    rows += [
        ("a,b", -1, [START_NODE, None, "a,b"]),
        ("i1", 3, []),
        ("i1", 3, None),
        ("c1", None, ["x"]),
    ]
    rows += [
        ("a", 2, ["A", "a"]),
        ("far", 2, [START_NODE, "far"]),
        (START_NODE, 1, [START_NODE]),
        ("q", 0, [None]),
    ]
    return [(route_id, *row) for route_id, row in enumerate(_with_duplicates(rows))]


def generate_trips(rng: random.Random) -> list[tuple]:
    """Generate trips from random walks on ``EDGE_CASE_GRAPH`` and from stop lists that are not valid walks."""
    walks = [_random_walk(rng, EDGE_CASE_GRAPH, rng.choice(NODES)) for _ in range(60)]
    walks += [
        None,
        [],
        ["a", None, "a"],
        [START_NODE, "far"],
        ["nowhere"],
        ["alone", "alone"],
        ["a", "a"],
    ]
    walks += [["n6", "far", "farther"]]
    durations = [None, 0, 60, 75, 90, 120, 150, 200, 9000]
    rows = [
        (
            trip_id,
            _sometimes_null(rng, _random_timestamp(rng)),
            stops,
            rng.choice(durations),
        )
        for trip_id, stops in enumerate(walks)
    ]
    return _with_duplicates(rows)


def generate_requests(rng: random.Random) -> list[tuple]:
    """Generate route requests from a few origins, including unknown nodes and unreachable targets."""
    origins = [START_NODE, START_NODE, START_NODE, "HUB00", "", "YARD", "nowhere", None]
    targets = [*NODES, "YARD", "YARD", "YARD", "farther", "i1", "nowhere", None]
    rows = [
        (
            request_id,
            _sometimes_null(rng, _random_timestamp(rng)),
            rng.choice(origins),
            rng.choice(targets),
        )
        for request_id in range(120)
    ]
    return _with_duplicates(rows)


def generate_order_lines(rng: random.Random) -> list[tuple]:
    """Generate order lines with duplicate line numbers and invalid quantities."""
    quantities = [
        0.0,
        1.0,
        1.9,
        2.0,
        3.5,
        7.0,
        2147483647.0,
        2147483647.5,
        -0.5,
        float("nan"),
        None,
    ]
    return [
        (
            rng.randrange(30),
            _sometimes_null(rng, rng.randrange(14)),
            rng.randrange(1, 4),
            quantity,
        )
        for quantity in rng.choices(quantities, k=150)
    ]


def write_tables(spark, output_dir, empty: bool = False) -> str:
    """Write all tables to ``output_dir`` as Parquet, or only their schemas if ``empty``."""
    rng = random.Random(7)
    text_edges = reweight_with_potentials(EDGE_CASE_GRAPH, seed=3)
    edge_lines = [
        (f"links{n % 3}.txt", n // 3 + 1, line)
        for n, line in enumerate(_format_edge_lines(text_edges[::2]))
    ]
    start_nodes = [START_NODE, START_NODE, "HUB00", "", "YARD", "alone", "hub01", None]
    raw_edge_schema = "src string, dst string, weight int"
    unexportable_edges = [
        ("a", "b,c", 1),
        ("b,c", "two\nlines", 2),
        ("a", "unpriced", -1),
    ]
    tables = {
        "network_edges": (
            raw_edge_schema,
            EDGE_CASE_GRAPH + INVALID_EDGES + unexportable_edges,
        ),
        "signed_edges": (raw_edge_schema, SIGNED_GRAPH + INVALID_EDGES),
        "edge_lines": ("file_name string, line_no bigint, line string", edge_lines),
        "inbox_lines": (LINE_SCHEMA, _generate_inbox_rows(rng, text_edges[1::2])),
        "graph_jobs": (JOB_SCHEMA, generate_jobs()),
        "edge_changes": (CHANGE_SCHEMA, generate_changes(rng)),
        "draft_routes": (
            "route_id bigint, node string, distance bigint, stops array<string>",
            _generate_draft_routes(rng),
        ),
        "trips": (TRIP_SCHEMA, generate_trips(rng)),
        "route_requests": (REQUEST_SCHEMA, generate_requests(rng)),
        "depots": (DEPOT_SCHEMA, DEPOTS),
        "start_nodes": ("start_id bigint, node string", list(enumerate(start_nodes))),
        "lineitem": (
            "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double",
            generate_order_lines(rng),
        ),
    }
    for name, (schema, rows) in tables.items():
        create_df(spark, [] if empty else rows, schema).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
