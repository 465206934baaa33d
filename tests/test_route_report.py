"""End-to-end tests for the route report job, from the input text file to the exact output lines."""

import pytest
from pyspark.errors import PySparkException

from routegraph import (
    NegativeCycleError,
    as_routes,
    read_numbered_lines,
    read_report,
    run_lenient_route_report,
    run_route_report,
    write_report,
)
from routegraph.__main__ import main
from tests.sample_graphs import EIGHT_NODE_GRAPH
from tests.support import to_sorted_tuples, read_output_lines

EIGHT_NODE_GRAPH_TEXT = " ".join(
    f"{src},{dst},{weight}" for src, dst, weight in EIGHT_NODE_GRAPH
)
LATE_RELAXATION_GRAPH_TEXT = "A,D,10 A,B,1 B,C,1 C,D,1 D,E,1"
NEGATIVE_CYCLE_GRAPH_TEXT = "A,B,1 B,A,-3 B,C,1 C,D,1"

# Each case is (edges, start node, hop limit, expected report). Spaces represent line breaks.
CASES = {
    "some nodes unreachable": (
        EIGHT_NODE_GRAPH_TEXT,
        "N0",
        None,
        "N2,3,N0-N2 N1,4,N0-N1 N3,6,N0-N1-N3 N4,8,N0-N1-N3-N4 N5,14,N0-N1-N3-N4-N5 N6,-1 N7,-1",
    ),
    "equal distances are ordered by node": (
        EIGHT_NODE_GRAPH_TEXT,
        "N7",
        None,
        "N6,1,N7-N6 N3,4,N7-N6-N3 N4,6,N7-N6-N3-N4 N0,10,N7-N6-N3-N4-N0 N1,10,N7-N6-N3-N4-N1 "
        "N5,12,N7-N6-N3-N4-N5 N2,13,N7-N6-N3-N4-N0-N2",
    ),
    "start is a dead end": (
        EIGHT_NODE_GRAPH_TEXT,
        "N5",
        None,
        "N0,-1 N1,-1 N2,-1 N3,-1 N4,-1 N6,-1 N7,-1",
    ),
    "start is unknown": (
        EIGHT_NODE_GRAPH_TEXT,
        "ZZ",
        None,
        "N0,-1 N1,-1 N2,-1 N3,-1 N4,-1 N5,-1 N6,-1 N7,-1",
    ),
    "two edges at most": (
        EIGHT_NODE_GRAPH_TEXT,
        "N0",
        2,
        "N2,3,N0-N2 N1,4,N0-N1 N3,6,N0-N1-N3 N4,-1 N5,-1 N6,-1 N7,-1",
    ),
    "a late gain spreads": (
        LATE_RELAXATION_GRAPH_TEXT,
        "A",
        None,
        "B,1,A-B C,2,A-B-C D,3,A-B-C-D E,4,A-B-C-D-E",
    ),
    "a hop limit keeps a dearer route": (
        LATE_RELAXATION_GRAPH_TEXT,
        "A",
        3,
        "B,1,A-B C,2,A-B-C D,3,A-B-C-D E,11,A-D-E",
    ),
    "a tie goes to fewer edges": ("S,T,2 S,A,1 A,T,1", "S", None, "A,1,S-A T,2,S-T"),
    "then to the smaller path": (
        "S,N2,1 S,N10,1 N2,T,1 N10,T,1",
        "S",
        None,
        "N10,1,S-N10 N2,1,S-N2 T,2,S-N10-T",
    ),
    "parallel edges": ("A,B,5 A,B,2 A,B,2", "A", None, "B,2,A-B"),
    "cycles of weight zero": (
        "A,A,0 A,B,0 B,A,0 B,C,1",
        "A",
        None,
        "B,0,A-B C,1,A-B-C",
    ),
    "a node with only a loop": ("A,B,1 C,C,1", "A", None, "B,1,A-B C,-1"),
    "a true distance of -1": (
        "A,B,2 A,C,5 C,B,-6 D,A,1",
        "A",
        None,
        "B,-1,A-C-B C,5,A-C D,-1",
    ),
    "a negative cycle under a hop limit": (
        NEGATIVE_CYCLE_GRAPH_TEXT,
        "A",
        3,
        "B,-1,A-B-A-B C,2,A-B-C D,3,A-B-C-D",
    ),
    "an unreachable negative cycle": (
        "A,B,1 C,D,-2 D,C,1",
        "A",
        None,
        "B,1,A-B C,-1 D,-1",
    ),
    "sums beyond 32 bits": (
        "A,B,2147483647 B,C,2000000000",
        "A",
        None,
        "B,2147483647,A-B C,4147483647,A-B-C",
    ),
    "no edges": ("", "A", None, ""),
    "a hyphen in an id": ("A,B-C,1", "A", None, "B-C,1,A-B-C"),
}


def _write_edge_file(tmp_path, edges: str) -> str:
    path = tmp_path / "edges.txt"
    path.write_text(edges.replace(" ", "\n"))
    return str(path)


@pytest.mark.parametrize(
    ("edges", "start", "max_hops", "report"), CASES.values(), ids=CASES
)
def test_report_lines(spark, tmp_path, edges, start, max_hops, report):
    run_route_report(
        spark,
        start,
        _write_edge_file(tmp_path, edges),
        f"{tmp_path}/out",
        max_hops=max_hops,
    )
    assert read_output_lines(tmp_path / "out") == report.split()


@pytest.mark.parametrize(
    ("edges", "error", "message"),
    [
        (NEGATIVE_CYCLE_GRAPH_TEXT, NegativeCycleError, "A -> B -> A"),
        ("A,B,1 B,B,-1", NegativeCycleError, ": B -> B"),
        ("A,B,1 X,Y", PySparkException, "'X,Y'"),
    ],
)
def test_failed_job_writes_no_report(spark, tmp_path, edges, error, message):
    with pytest.raises(error, match=message):
        run_route_report(
            spark, "A", _write_edge_file(tmp_path, edges), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.usefixtures("spark")
def test_cli_requires_overwrite_flag_to_replace_output(tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-old").write_text("old\n")
    args = ["A", _write_edge_file(tmp_path, "A,B,1"), f"{tmp_path}/out"]
    with pytest.raises(FileExistsError):
        main(args)
    assert read_output_lines(tmp_path / "out") == ["old"]
    main([*args, "--overwrite"])
    assert read_output_lines(tmp_path / "out") == ["B,1,A-B"]


def test_lenient_job_quarantines_malformed_lines(spark, tmp_path):
    lines_df = read_numbered_lines(
        spark, _write_edge_file(tmp_path, "src,dst,weight A,B,1  B,C,2 B,D,x")
    )
    run_lenient_route_report(
        lines_df.union(lines_df), "A", f"{tmp_path}/out", f"{tmp_path}/quarantine"
    )
    assert read_output_lines(tmp_path / "out") == ["B,1,A-B", "C,3,A-B-C"]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("file_name")
    ) == [
        (1, "src,dst,weight", "weight_not_integer"),
        (3, "", "too_few_fields"),
        (5, "B,D,x", "weight_not_integer"),
    ]


def test_report_is_sorted_across_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_df = session.range(3000).selectExpr(
        "concat('n', id % 700) node",
        "if(id % 3 = 0, null, hash(id) % 50L) distance",
        "array('s', null) path",
    )
    report_rows = sorted(
        write_report(as_routes(input_df), "n0", f"{tmp_path}/out").collect()
    )
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert [row.position for row in report_rows] == list(range(1, 2996))
    assert [row.line for row in report_rows] == read_output_lines(tmp_path / "out")
    sort_keys = [(row.distance is None, row.distance or 0) for row in report_rows]
    assert sort_keys == sorted(sort_keys)
    assert sorted(read_report(session, f"{tmp_path}/out").collect()) == report_rows
