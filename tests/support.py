"""Helpers for building small DataFrames and inspecting results."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_SCHEMA = "src string, dst string, weight bigint"


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so the data stays in the JVM and needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def edges_from_text(text: str) -> list[tuple[str, str, int]]:
    """Edges from ``src,dst,weight`` triples that are separated by spaces."""
    triples = (item.split(",") for item in text.split())
    return [(src, dst, int(weight)) for src, dst, weight in triples]


def create_edges_df(spark: SparkSession, edges) -> DataFrame:
    """Create an edge DataFrame from tuples, or from a string accepted by ``edges_from_text``."""
    return create_df(
        spark, edges_from_text(edges) if isinstance(edges, str) else edges, EDGE_SCHEMA
    )


def create_nodes_df(spark: SparkSession, nodes) -> DataFrame:
    """Create a DataFrame with a single ``node`` column."""
    return create_df(spark, [(node,) for node in nodes], "node string")


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows of a DataFrame or an iterable as plain tuples, sorted for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def rows_by_key(df: DataFrame, n_keys: int = 1) -> dict:
    """Map the first ``n_keys`` columns, which must form a unique key, to the rest; single values are unwrapped."""

    def unwrap_single(values):
        return values[0] if len(values) == 1 else values

    rows = df.collect()
    result = {unwrap_single(row[:n_keys]): unwrap_single(row[n_keys:]) for row in rows}
    assert len(result) == len(rows), "a key occurs twice"
    return result


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in ``output_dir``, in file name order."""
    text = b"".join(
        part_file.read_bytes() for part_file in sorted(output_dir.glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, whether or not the query has run."""
    return df._jdf.queryExecution().executedPlan().toString()
