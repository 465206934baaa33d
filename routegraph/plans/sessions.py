"""Isolated sessions that run iterative algorithms without modifying the caller's configuration.

A checkpoint preserves its partitioning only when adaptive query execution is disabled. Combined
with a fixed partition count, this keeps the edges and the search state co-partitioned across
iterations, so only the new candidate updates are shuffled.
"""

from __future__ import annotations

from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

MAX_LISTED_VALUES = 200

_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    # Size estimates for checkpoints are unreliable, so they must not trigger a broadcast join.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # A sum that overflows 64 bits must fail rather than wrap around.
    "spark.sql.ansi.enabled": "true",
    # The JVM does not JIT-compile larger methods, which a state with many labels would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # An In predicate can prune cached batches, but not once Spark has converted it to InSet.
    "spark.sql.optimizer.inSetConversionThreshold": str(MAX_LISTED_VALUES),
    # Every iteration is replanned; constraint propagation and detailed explain output only add overhead.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@lru_cache(maxsize=16)
def loop_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Return a session on the same cluster with exactly ``partitions`` shuffle partitions."""
    session = spark.newSession()
    for name, value in _LOOP_SETTINGS.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    return session


@lru_cache(maxsize=16)
def _new_session_with_settings(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Return a session with the settings of ``spark`` that deletes shuffle files after each query."""
    settings = spark.conf.getAll | {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    return _new_session_with_settings(spark, frozenset(settings.items()))


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return ``df`` bound to another session in the same application."""
    if df.sparkSession is session:
        return df
    view_name = f"routegraph_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
