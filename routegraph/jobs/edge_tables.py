"""Validate edges and convert them between text files and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from routegraph.errors import MalformedLineError
from routegraph.functions import edge_lines
from routegraph.operators.edges import (
    select_edge_columns,
    edge_error_reason,
    malformed_lines,
    usable_edges,
)
from routegraph.sources.edge_lists import read_edge_list, read_lines, write_lines
from routegraph.sources.tables import raise_if_exists, materialize_table


def validate_files(lines: DataFrame) -> DataFrame:
    """Count ``(file_name, line_no, line)`` rows by validation result and report the first malformed line, per file.

    Duplicate deliveries of a line count once. Line text is only shuffled for malformed lines.
    """
    error_code = col("fault")
    validated = lines.withColumn(
        "fault", edge_lines.get_line_error_code(col("line"))
    ).select(
        "file_name",
        "line_no",
        "fault",
        when(error_code.isNotNull(), col("line")).alias("line"),
    )
    first_malformed = F.min(when(error_code.isNotNull(), struct("line_no", "line")))
    return (
        validated.distinct()
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(error_code.isNull()).alias("n_edges"),
            count_if(error_code == edge_lines.TOO_FEW_FIELDS).alias("n_short"),
            count_if(error_code == edge_lines.WEIGHT_NOT_INTEGER).alias(
                "n_not_integer"
            ),
            count_if(error_code == edge_lines.WEIGHT_OUT_OF_RANGE).alias(
                "n_out_of_range"
            ),
            first_malformed["line_no"].alias("first_bad_line_no"),
            first_malformed["line"].alias("first_bad_line"),
        )
    )


def load_edge_list(
    spark: SparkSession, input_path: str, table_path: str, overwrite: bool = False
) -> DataFrame:
    """Load edge-list files into a typed table, one row per line, and return the table.

    All lines are validated first, so a ``MalformedLineError`` leaves ``table_path`` unchanged.
    """
    raise_if_exists(spark, table_path, overwrite=overwrite)
    error_message = edge_lines.format_line_error(col("line")).alias("complaint")
    first_error = (
        malformed_lines(read_lines(spark, input_path))
        .select("file_name", error_message)
        .first()
    )
    if first_error is not None:
        raise MalformedLineError(f"{first_error.complaint} in {first_error.file_name}")
    return materialize_table(read_edge_list(spark, input_path), table_path, overwrite)


def ingest_edge_table(
    table: DataFrame,
    table_path: str,
    quarantine_path: str,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    signed: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Store ``(src, dst, weight, n_rows)``: each pair's least weight and its number of rows.

    Rows with a null, or a negative weight unless ``signed``, go to the quarantine with their reason.
    A weight column that is not integral raises ``TypeError``. Returns the stored table.
    """
    edges = select_edge_columns(table, src, dst, weight)
    raise_if_exists(
        table.sparkSession, table_path, quarantine_path, overwrite=overwrite
    )
    invalid_edges = edges.withColumn("reason", edge_error_reason(signed)).filter(
        col("reason").isNotNull()
    )
    materialize_table(invalid_edges, quarantine_path, overwrite)
    deduplicated_edges = (
        usable_edges(edges, signed)
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"), count("*").alias("n_rows"))
    )
    return materialize_table(deduplicated_edges, table_path, overwrite)


def export_edge_list(
    table: DataFrame,
    output_path: str,
    quarantine_path: str,
    signed: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Export a table's edges to edge-list files and return the ``line`` column read back from them.

    Invalid rows and edges that the format cannot represent are quarantined with an error reason.
    """
    spark = table.sparkSession
    raise_if_exists(spark, output_path, quarantine_path, overwrite=overwrite)
    edge_columns = col("src"), col("dst"), col("weight")
    reason = coalesce(
        edge_error_reason(signed), edge_lines.get_export_error_code(*edge_columns)
    )
    validated = select_edge_columns(table).withColumn("reason", reason)
    materialize_table(
        validated.filter(col("reason").isNotNull()), quarantine_path, overwrite
    )
    lines = validated.filter(col("reason").isNull()).select(
        edge_lines.format_edge_line(*edge_columns).alias("line")
    )
    write_lines(lines, output_path, overwrite)
    return read_lines(spark, output_path).select("line")
