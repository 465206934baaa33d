"""Edge ingestion and export, and graph structure queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routegraph.jobs import edge_tables, network_plans
from routegraph.operators import components, graph, pruning, reach, shortcuts
from routegraph.plans.scratch import new_output_path
from routegraph.queries.tables import network, table
from routegraph.sources.edge_lists import write_lines
from routegraph.sources.tables import materialize_table

REACH_HOPS = 3
N_REGIONS = 8


def edge_list_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the archived export to text files and load them as a typed table."""
    output_dir = new_output_path(spark, "edge-list-load")
    write_lines(table(spark, sf_dir, "edge_lines"), f"{output_dir}/text")
    return edge_tables.load_edge_list(
        spark, f"{output_dir}/text", f"{output_dir}/edges"
    )


def edge_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which hand-edited files would fail the main job, with error counts and the first invalid line."""
    return edge_tables.validate_files(table(spark, sf_dir, "inbox_lines"))


def edge_table_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the minimum-weight edge per node pair and quarantine invalid rows."""
    output_dir = new_output_path(spark, "edge-table")
    raw_edges_df = table(spark, sf_dir, "network_edges")
    return edge_tables.ingest_edge_table(
        raw_edges_df, f"{output_dir}/edges", f"{output_dir}/quarantine"
    )


def edge_list_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the network as edge-list text, quarantining rows that the format cannot represent."""
    output_dir = new_output_path(spark, "edge-list-export")
    raw_edges_df = table(spark, sf_dir, "network_edges")
    return edge_tables.export_edge_list(
        raw_edges_df, f"{output_dir}/text", f"{output_dir}/quarantine"
    )


def edge_endpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both endpoints of every edge."""
    return graph.endpoints(network(spark, sf_dir))


def vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct nodes."""
    return graph.vertices(network(spark, sf_dir))


def vertex_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact number of nodes."""
    return graph.vertex_count(network(spark, sf_dir))


def vertex_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each node's out-degree, in-degree and distinct neighbor count in each direction."""
    return graph.vertex_degrees(network(spark, sf_dir))


def graph_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact graph statistics for sizing a search."""
    return graph.graph_summary(network(spark, sf_dir))


def approx_graph_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return fast approximate counts of distinct nodes and node pairs."""
    return graph.approx_graph_size(network(spark, sf_dir))


def adjacency_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each node's outgoing edges as a sorted, paginated adjacency list."""
    return graph.adjacency(network(spark, sf_dir))


def network_islands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the weakly connected components of the network."""
    return components.weak_components(network(spark, sf_dir))


def strong_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the strongly connected components and whether each has an edge to another component."""
    return components.strong_components(network(spark, sf_dir))


def network_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the nodes into balanced regions, store the edges by region and return each node's region."""
    return network_plans.write_regions(
        network(spark, sf_dir), new_output_path(spark, "regions"), N_REGIONS
    )


def cheapest_backbone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store the minimum spanning forest of the network."""
    return network_plans.write_backbone(
        network(spark, sf_dir), new_output_path(spark, "backbone")
    )


def redundant_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the direct edges for which a shorter two-hop path exists."""
    return pruning.redundant_edges(network(spark, sf_dir))


def shortcut_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store a contraction hierarchy of the network for ``indexed_distances``."""
    index_df = shortcuts.shortcut_index(network(spark, sf_dir))
    return materialize_table(index_df, new_output_path(spark, "shortcut-index"))


def approx_reach_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of nodes reachable from each node within ``REACH_HOPS`` hops."""
    return reach.approx_reach(network(spark, sf_dir), REACH_HOPS)


def approx_closeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each node's harmonic closeness centrality to identify good start nodes."""
    return reach.approx_closeness(network(spark, sf_dir))
