"""Test the built-in queries on a small synthetic network against hand-computed results."""

from datetime import UTC, datetime

import pytest

from routegraph.operators.changes import CHANGE_SCHEMA
from routegraph.operators.order_chains import MAX_DIRECT_SIDE, part_chains
from tests.odd_tables import DEPOT_SCHEMA, REQUEST_SCHEMA, TRIP_SCHEMA
from tests.support import create_df, rows_by_key, edges_from_text

S, H = "HUB01", "HUB00"
# Shortest distances from S: a=1, H=2, b=3 (via a or H), c=102, d=102; x is unreachable.
EDGES = edges_from_text(
    f"{S},a,1 {S},a,4 {S},b,5 {S},{H},2 a,b,2 {H},b,1 {H},c,100 b,c,150 c,d,0 c,{S},7 d,d,3 x,{S},9"
)


def _build_change_row(change_id, day, *change_fields):
    return (
        change_id,
        datetime(2025, 3, day, tzinfo=UTC),
        datetime(2025, 4, 1, tzinfo=UTC),
        *change_fields,
    )


TABLES = {
    "network_edges": (
        "src string, dst string, weight int",
        [*EDGES, ("a", "ghost", -1), (None, "a", 1)],
    ),
    "signed_edges": ("src string, dst string, weight int", EDGES),
    "depots": (
        DEPOT_SCHEMA,
        [(7, "a", 2), (3, H, 1), (5, "nowhere", 9), (8, "c", 0), (9, "d", None)],
    ),
    "start_nodes": (
        "start_id bigint, node string",
        [(1, S), (2, "d"), (3, "nowhere"), (4, S), (5, None)],
    ),
    "trips": (
        TRIP_SCHEMA,
        [
            (1, None, ["a", "?", "c"], 1),
            (2, None, ["x", "b"], 1),
            (3, None, ["d", "a"], 1),
        ],
    ),
    "route_requests": (
        REQUEST_SCHEMA,
        [(1, None, S, "d"), (1, None, S, "d"), (2, None, S, "d"), (3, None, S, "b")]
        + [(4, None, "a", "x"), (5, None, "a", "ghost"), (6, None, "b", "b")],
    ),
    "draft_routes": (
        "route_id bigint, node string, distance bigint, stops array<string>",
        [(1, "b", 3, [S, "a", "b"]), (2, "b", 5, [S, "b"]), (3, "b", 4, [S, "b"])]
        + [(4, "c", 1, [S, "c"]), (5, "x", None, [])],
    ),
    "edge_changes": (
        CHANGE_SCHEMA,
        [
            _build_change_row(1, 10, S, "a", "set", 9),
            _build_change_row(2, 20, H, "c", "drop", None),
        ]
        + [
            _build_change_row(3, 25, "b", "c", "drop", None),
            _build_change_row(4, 4, S, "d", "SET", 1),
        ],
    ),
}

_WEEKLY_DISTANCES = {
    10: {"a": 1, H: 2, "b": 3, "c": 102, "d": 102},
    17: {"a": 9, H: 2, "b": 3, "c": 102, "d": 102},
    24: {"a": 9, H: 2, "b": 3, "c": 153, "d": 153},
    31: {"a": 9, H: 2, "b": 3},
}
_THREE_LOWEST_COSTS = {
    S: (0, 109, 160),
    "a": (1, 4, 110),
    H: (2, 111, 162),
    "b": (3, 5, 6),
    "c": (102, 153, 155),
    "d": (102, 105, 108),
}
_FIRST_ARRIVALS = [
    (S, 0, 0),
    ("a", 1, 1),
    (H, 1, 2),
    ("b", 1, 5),
    ("c", 2, 102),
    ("d", 3, 102),
]


@pytest.mark.parametrize("n_copies", [MAX_DIRECT_SIDE, MAX_DIRECT_SIDE + 1])
def test_part_chains_breaks_ties_by_fewest_orders_regardless_of_order_size(
    spark, n_copies
):
    orders = [
        (1, 5, 3, n_copies),
        (5, 9, 3, n_copies),
        (1, 3, 2, 1),
        (3, 4, 2, 1),
        (4, 9, 2, 1),
    ]
    line_items = [
        line_item
        for order_key, (src_part, dst_part, quantity, n_repeats) in enumerate(orders)
        for line_item in [
            (order_key, src_part, 1, 0),
            (order_key, dst_part, 2, quantity),
        ]
        * n_repeats
    ]
    schema = "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double"
    assert rows_by_key(part_chains(create_df(spark, line_items, schema))) == {
        "P3": (2, 1, ["P1", "P3"]),
        "P4": (4, 2, ["P1", "P3", "P4"]),
        "P5": (3, 1, ["P1", "P5"]),
        "P9": (6, 2, ["P1", "P5", "P9"]),
    }
