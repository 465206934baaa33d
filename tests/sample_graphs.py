"""Small test graphs: a fixed eight-node sample, and synthetic graphs with edge-case IDs and many ties."""

import random

from tests.support import edges_from_text

START_NODE = "HUB01"

# IDs that differ only by case, whitespace, leading zeros or Unicode form, and that sort differently in UTF-8 and UTF-16.
EDGE_CASE_IDS = [
    "",
    " a",
    "a",
    "a ",
    "A",
    "007",
    "7",
    "J2",
    "J10",
    "x-y",
    '"q"',
    "é",
    "é",
    "Ｊ",
    "🚚",
]
NODES = [START_NODE, "HUB00", *EDGE_CASE_IDS, *(f"n{index}" for index in range(13))]

EIGHT_NODE_GRAPH = edges_from_text(
    "N0,N1,4 N0,N2,3 N1,N2,5 N1,N3,2 N2,N3,7 N3,N4,2 N4,N0,4 N4,N1,4 N4,N5,6 N6,N3,3 N7,N6,1"
)


def random_graph(
    seed: int, nodes=NODES, n_edges: int = 80, weights=(0, 1, 1, 2, 2, 3, 5, 9)
):
    """Random edges, with loops, parallel edges and equally cheap routes."""
    rng = random.Random(seed)
    return [
        (rng.choice(nodes), rng.choice(nodes), rng.choice(weights))
        for _ in range(n_edges)
    ]


def reweight_with_potentials(edges, seed: int = 0):
    """Reweight edges with random node potentials, introducing negative weights but no negative cycles."""
    rng = random.Random(seed)
    potential = {node: rng.randrange(7) for src, dst, _ in edges for node in (src, dst)}
    return [
        (src, dst, min(w + potential[src] - potential[dst], 2**31 - 1))
        for src, dst, w in edges
    ]


def grid_graph(prefix: str, side_length: int, weight_fn=lambda: 1):
    """Generate a square grid with edges in both directions."""
    cells = [(x, y) for x in range(side_length) for y in range(side_length)]
    return [
        (f"{prefix}{x}.{y}", f"{prefix}{u}.{v}", weight_fn())
        for x, y in cells
        for u, v in cells
        if abs(x - u) + abs(y - v) == 1
    ]


def clustered_graph(seed: int, n_clusters: int = 8):
    """Generate low-weight grid clusters connected in a ring by high-weight edges, with two hubs as shortcuts."""
    rng = random.Random(seed)
    edges = []
    for cluster_id in range(n_clusters):
        grid_edges = grid_graph(f"d{cluster_id}/", 4, lambda: rng.choice([0, 2, 3, 5]))
        edges += [edge for edge in grid_edges if rng.random() < 0.9]
        boundary_node = f"d{cluster_id}/0.0"
        next_boundary_node = f"d{(cluster_id + 1) % n_clusters}/3.3"
        edges += [
            (boundary_node, next_boundary_node, 20),
            (next_boundary_node, boundary_node, 25),
        ]
    nodes = sorted({src for src, _, _ in edges})
    for hub in ("HUB00", START_NODE):
        edges += [(hub, node, rng.randrange(20, 60)) for node in rng.sample(nodes, 4)]
        edges += [(node, hub, rng.randrange(20, 60)) for node in rng.sample(nodes, 4)]
    return [*edges, ("HUB00", START_NODE, 5), ("far", "away", 1)]


EDGE_CASE_GRAPH = [
    *random_graph(seed=1),
    *edges_from_text(
        "HUB01,HUB00,1 HUB01,HUB00,1 HUB01,a,2 HUB01,n3,3 n1,YARD,2 n2,YARD,1 PORT,n5,4"
    ),
    *(("HUB00", node, 2 + index % 3) for index, node in enumerate(NODES[2::2])),
    *edges_from_text("n4,z1,1 z1,z2,0 z2,z3,0 z3,z1,0 z3,0,0 z2,YARD,0"),
    *edges_from_text("n6,far,2147483647 far,farther,2147483647"),
    *edges_from_text("i1,i2,1 i2,i1,1 i2,i3,4 alone,alone,3"),
]

# A negative cycle, a negative self-loop and a harmless zero-weight cycle are reachable from SWAP.
SIGNED_GRAPH = [
    *reweight_with_potentials(EDGE_CASE_GRAPH),
    *edges_from_text(
        "SWAP,HUB01,2 SWAP,c1,5 c1,c2,1 c2,c3,-4 c3,c1,2 c3,behind,7 behind,i3,1"
    ),
    *edges_from_text(
        "SWAP,loop,1 loop,loop,-1 SWAP,e1,1 e1,e2,-3 e2,e1,3 u1,u2,-2 u2,u1,1"
    ),
]
