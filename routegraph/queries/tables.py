"""Input tables and well-known node IDs used by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routegraph.operators.edges import usable_edges

HOME_HUB = "HUB01"
BUSIEST_HUB = "HUB00"
YARD = "YARD"
# Node in the signed network from which negative cycles are reachable.
EXCHANGE = "SWAP"

# Number of batches used to replay an archived feed.
FEED_BATCHES = 3


def table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid edges of the cost network, where a negative weight is a sentinel for "unknown"."""
    return usable_edges(table(spark, sf_dir, "network_edges"))


def signed_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid edges of the signed network, where negative weights represent rebates."""
    return usable_edges(table(spark, sf_dir, "signed_edges"), signed=True)
