"""Shortest-path search over many independent graphs, each given as ``(job_id, start_node, edge_text)``.

Distances are computed over walks of at most V-1 edges, where V is the job's node count, so negative
cycles do not cause failures. Spark parses, validates and groups the edges. Each job is a single input
row, so its edges fit in one task, where a search iteration takes microseconds. All-pairs searches are
split across tasks according to their estimated cost.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from routegraph.functions import small_walks
from routegraph.functions.edge_lines import parse_edge_line, split_lines
from routegraph.operators.edges import malformed_lines
from routegraph.operators.report import format_routes, report_sort_order
from routegraph.plans.joins import skew_join
from routegraph.plans.layout import partition_count
from routegraph.plans.scratch import checkpoint, checkpoint_with_metrics

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(small_walks)

# Maximum edge relaxations per block of origins, assuming every distance improves in every iteration.
MAX_BLOCK_WORK = 200_000_000
# Approximate search cost per edge, expressed as the equivalent number of rows in a plain join.
_SEARCH_COST_PER_EDGE = 16


def _explode_job_lines(jobs: DataFrame) -> DataFrame:
    lines = jobs.filter(col("edge_text") != "").select(
        "job_id",
        "start_node",
        posexplode(split_lines(col("edge_text"))).alias("index", "line"),
    )
    return lines.withColumn("line_no", (col("index") + 1).cast("long")).drop("index")


def failed_jobs(jobs: DataFrame) -> DataFrame:
    """Return ``(job_id, reason, line_no, line)`` for each invalid job, with its first malformed line if any."""
    missing_input_reason = when(
        coalesce(col("edge_text") == "", lit(True)), "no_edges"
    ).when(col("start_node").isNull(), "no_start_node")
    incomplete_jobs = jobs.select(
        "job_id", missing_input_reason.alias("reason")
    ).dropna()
    first_errors = (
        malformed_lines(_explode_job_lines(jobs.filter(missing_input_reason.isNull())))
        .groupBy("job_id")
        .agg(F.min(struct("line_no", "line", "reason")).alias("bad"))
    )
    return incomplete_jobs.unionByName(
        first_errors.select("job_id", "bad.*"), allowMissingColumns=True
    )


def _parse_job_edges(jobs: DataFrame) -> DataFrame:
    """Return well-formed jobs' edges, deduplicated by minimum weight, with per-job ``n_nodes`` and ``n_edges``."""
    parsed = _explode_job_lines(jobs).select(
        "job_id", "start_node", *parse_edge_line(col("line"))
    )
    all_parsed = count("weight") == count("*")
    by_pair = parsed.groupBy("job_id", "start_node", "src", "dst")
    edges = checkpoint(by_pair.agg(when(all_parsed, F.min("weight")).alias("weight")))
    job_stats = (
        edges.withColumn("node", explode(array("src", "dst")))
        .groupBy("job_id")
        .agg(
            count_distinct("node").alias("n_nodes"),
            (count("*") / 2).alias("n_edges"),
            all_parsed.alias("well_formed"),
        )
    )
    return skew_join(
        edges, job_stats.filter("well_formed").drop("well_formed"), "job_id"
    )


def _group_by_origin_block(jobs: DataFrame, n_blocks: Column) -> GroupedData:
    """Replicate the ``_parse_job_edges`` output for each ``block`` of origins and group by job and block."""
    job_edges = _parse_job_edges(jobs).withColumn("n_blocks", n_blocks)
    edges, counts = checkpoint_with_metrics(
        job_edges, F.sum("n_blocks").alias("copies")
    )
    n_tasks = partition_count(
        jobs.sparkSession, (counts["copies"] or 0) * _SEARCH_COST_PER_EDGE
    )
    replicated = edges.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    return replicated.repartition(n_tasks, "job_id", "block").groupBy("job_id", "block")


def job_reports(jobs: DataFrame) -> DataFrame:
    """Return ``(job_id, position, node, distance, line)`` report rows for each valid job, ranked nearest first."""
    grouped = _group_by_origin_block(jobs.filter(col("start_node").isNotNull()), lit(1))
    schema = "job_id bigint, node string, distance bigint, path array<string>"
    lines = format_routes(grouped.applyInArrow(small_walks.walks_from_start, schema))
    position = row_number().over(
        Window.partitionBy("job_id").orderBy(*report_sort_order())
    )
    return lines.select(
        "job_id", position.cast("long").alias("position"), "node", "distance", "line"
    )


def job_distance_matrices(jobs: DataFrame, max_work: int = MAX_BLOCK_WORK) -> DataFrame:
    """Return ``(job_id, src, dst, distance)`` for all pairs of distinct nodes in each well-formed job."""
    n_nodes = col("n_nodes")
    n_blocks = ceil(least(col("n_edges") * n_nodes * n_nodes / max_work, n_nodes))
    grouped = _group_by_origin_block(jobs.withColumn("start_node", lit("")), n_blocks)
    schema = "job_id bigint, src string, dst string, distance bigint"
    return grouped.applyInArrow(small_walks.walks_between_all, schema)
