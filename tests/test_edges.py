"""Tests for ingesting edges from text files and typed tables, and for exporting them."""

import pytest
from pyspark.errors import PySparkException

from routegraph import (
    MalformedLineError,
    as_edges,
    parse_edges,
    read_edge_list,
    read_numbered_lines,
)
from routegraph.jobs.edge_tables import (
    export_edge_list,
    ingest_edge_table,
    load_edge_list,
    validate_files,
)
from routegraph.operators.edges import malformed_lines
from tests.support import (
    EDGE_SCHEMA,
    create_edges_df,
    create_df,
    to_sorted_tuples,
    rows_by_key,
    edges_from_text,
)

WELL_FORMED_LINES = {
    "A,B,4": ("A", "B", 4),
    "A,B,+4": ("A", "B", 4),
    "A,B," + "0" * 50 + "4": ("A", "B", 4),
    "A,B,-4": ("A", "B", -4),
    "A,B,-2147483648": ("A", "B", -(2**31)),
    "A,B,4,extra,": ("A", "B", 4),
    "A, B,4": ("A", " B", 4),
    ",,4": ("", "", 4),
    '"A",B,4': ('"A"', "B", 4),
}

# Synthetic, deliberately corrupted lines and their expected rejection reasons.
MALFORMED_LINES = {
    "": "too_few_fields",
    "A,B": "too_few_fields",
    "A;B;4": "too_few_fields",
    "A,B,": "weight_not_integer",
    "A,B,+": "weight_not_integer",
    "A,B, 4": "weight_not_integer",
    "A,B,4 ": "weight_not_integer",
    "A,B,4 ": "weight_not_integer",
    "A,B,4.0": "weight_not_integer",
    "A,B,٤": "weight_not_integer",
    "src,dst,weight": "weight_not_integer",
    "A,B,2147483648": "weight_out_of_range",
    "A,B," + "9" * 30: "weight_out_of_range",
}


def _create_lines_df(spark, lines):
    return create_df(spark, [(line,) for line in lines], "line string")


def test_well_formed_lines_are_parsed_verbatim(spark):
    assert to_sorted_tuples(
        parse_edges(_create_lines_df(spark, WELL_FORMED_LINES), "line")
    ) == to_sorted_tuples(WELL_FORMED_LINES.values())


def test_malformed_lines_are_reported_with_reason(spark):
    assert (
        rows_by_key(
            malformed_lines(
                _create_lines_df(spark, [*WELL_FORMED_LINES, *MALFORMED_LINES])
            )
        )
        == MALFORMED_LINES
    )


@pytest.mark.parametrize("line", ["", "A,B,4.0", "A,B,2147483648"])
def test_strict_parsing_fails_even_if_no_column_is_used(spark, line):
    with pytest.raises(PySparkException, match=f"Malformed edge-list line .*'{line}'"):
        parse_edges(_create_lines_df(spark, ["A,B,1", line]), "line").count()


def test_reads_edge_list_from_file_directory_or_glob(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes(b"A,B,1\r\nB,C,2\r\n")
    (tmp_path / "two.txt").write_bytes(b"C,D,3\rD,E,4")
    (tmp_path / "other.csv").write_bytes(b"E,F,5\n")
    expected = edges_from_text("A,B,1 B,C,2 C,D,3 D,E,4 E,F,5")
    assert (
        to_sorted_tuples(read_edge_list(spark, f"{tmp_path}/one.txt")) == expected[:2]
    )
    assert to_sorted_tuples(read_edge_list(spark, f"{tmp_path}/*.txt")) == expected[:4]
    assert to_sorted_tuples(read_edge_list(spark, str(tmp_path))) == expected


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = (
        f"a,b,{line_no}" if line_no != 700 else "oops" for line_no in range(1, 1000)
    )
    (tmp_path / "long.txt").write_text("\n".join(lines))
    (tmp_path / "short.txt").write_text("a,b,1\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    report = rows_by_key(validate_files(read_numbered_lines(session, str(tmp_path))))
    assert {path.rsplit("/", 1)[1]: stats for path, stats in report.items()} == {
        "long.txt": (999, 998, 1, 0, 0, 700, "oops"),
        "short.txt": (1, 1, 0, 0, 0, None, None),
    }


def test_load_writes_nothing_if_a_line_is_malformed(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("A,B,1\nA,B,one\n")
    with pytest.raises(MalformedLineError, match="'A,B,one' in .*edges.txt"):
        load_edge_list(spark, f"{tmp_path}/edges.txt", f"{tmp_path}/table")
    assert not (tmp_path / "table").exists()


def test_typed_table_supports_custom_column_names(spark):
    input_df = create_df(spark, [(1, 2, -3)], "tail int, head int, toll smallint")
    edges_df = as_edges(input_df, "tail", "head", "toll")
    assert edges_df.dtypes == [
        ("src", "string"),
        ("dst", "string"),
        ("weight", "bigint"),
    ]
    assert to_sorted_tuples(edges_df) == [("1", "2", -3)]


@pytest.mark.parametrize("row", [(None, "B", 1), ("A", None, 1), ("A", "B", None)])
def test_typed_table_with_a_null_fails(spark, row):
    with pytest.raises(PySparkException, match="Invalid edge"):
        as_edges(create_edges_df(spark, [row])).count()


@pytest.mark.parametrize("weight_type", ["double", "string", "decimal(9,0)"])
def test_ingest_rejects_non_integer_weight_types(spark, tmp_path, weight_type):
    input_df = create_df(spark, [], f"src string, dst string, weight {weight_type}")
    with pytest.raises(TypeError, match="not an integer"):
        ingest_edge_table(input_df, f"{tmp_path}/edges", f"{tmp_path}/quarantine")


def test_ingest_deduplicates_edges_and_quarantines_invalid_rows(spark, tmp_path):
    rows = [
        ("A", "", 5),
        ("A", "", 2),
        ("A", "", 2),
        ("A", "A", 0),
        ("A", "B", -1),
        (None, "B", 1),
    ]
    ingested_df = ingest_edge_table(
        create_edges_df(spark, rows), f"{tmp_path}/edges", f"{tmp_path}/quarantine"
    )
    assert rows_by_key(ingested_df, 2) == {("A", ""): (2, 3), ("A", "A"): (0, 1)}
    assert rows_by_key(spark.read.parquet(f"{tmp_path}/quarantine"), 3) == {
        ("A", "B", -1): "negative_weight",
        (None, "B", 1): "null_src",
    }


def test_exported_edges_round_trip(spark, tmp_path):
    valid_edges = [("", ' "b" ', 0), ("", ' "b" ', 0), ("x-y", "é", 2**31 - 1)]
    invalid_edges = {
        ("a,b", "c", 1): "separator_in_id",
        ("a", "b\r", 1): "separator_in_id",
        ("a", "b", 2**31): "weight_out_of_range",
        ("a", "b", None): "null_weight",
    }
    input_df = create_df(spark, [*valid_edges, *invalid_edges], EDGE_SCHEMA)
    paths = (f"{tmp_path}/text", f"{tmp_path}/quarantine")
    export_edge_list(input_df, *paths)
    assert to_sorted_tuples(read_edge_list(spark, paths[0])) == to_sorted_tuples(
        valid_edges
    )
    assert rows_by_key(spark.read.parquet(paths[1]), 3) == invalid_edges
    with pytest.raises(FileExistsError):
        export_edge_list(input_df, *paths)
    assert export_edge_list(input_df, *paths, overwrite=True).count() == len(
        valid_edges
    )
