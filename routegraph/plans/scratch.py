"""Durable working storage in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import logging
import re
import shutil
import tempfile
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from routegraph.plans.sessions import rebind_to_session, shuffle_cleanup_session

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.routegraph.output.dir"

_spill_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, initializing it on first use.

    ``spark.checkpoint.dir`` is optional only in local mode, where it defaults to a temporary
    directory that is removed on exit.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise ValueError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="routegraph-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage."""
    return f"{checkpoint_root(spark)}/{label}-{uuid4().hex}"


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return and log a unique path for user-facing job output, such as a report.

    The path is ``LABEL/APPLICATION-SUFFIX`` under ``spark.routegraph.output.dir``, which defaults to
    ``outputs`` in the checkpoint directory.
    """
    root = spark.conf.get(OUTPUT_SETTING, None) or f"{checkpoint_root(spark)}/outputs"
    output_dir = f"{root}/{label}/{spark.sparkContext.applicationId}-{uuid4().hex[:12]}"
    logger.info("Output %s goes to %s", label, output_dir)
    return output_dir


def checkpoint(df: DataFrame, free_shuffles: bool = True) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint that survives executor loss.

    Without ``free_shuffles``, Spark retains the upstream shuffle files until a later garbage collection,
    so they accumulate in iterative jobs.
    """
    checkpoint_root(df.sparkSession)
    checkpoint_df = df.checkpoint()
    if free_shuffles:
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpoint_df


def checkpoint_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the named aggregates ``metrics`` in the same pass."""
    observation = Observation()
    checkpoint_df = checkpoint(df.observe(observation, *metrics))
    return checkpoint_df, observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    checkpoint_df, metrics = checkpoint_with_metrics(df, count("*").alias("n_rows"))
    return checkpoint_df, metrics["n_rows"]


def discard(df: DataFrame) -> None:
    """Delete the files of a checkpoint or spill that this run created and will not read again."""
    data_dir = _spill_folders.pop(df, None)
    if data_dir is None:
        # A checkpoint rebound to another session is wrapped in a view, so use the plan's leaf node.
        data_dir = (
            df._jdf.logicalPlan().collectLeaves().head().rdd().getCheckpointFile().get()
        )
    file_system, path = hadoop_path(df.sparkSession, data_dir)
    file_system.delete(path, True)


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and path objects for any location Spark can read."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def spill(
    df: DataFrame, free_shuffles: bool = False, reader: SparkSession | None = None
) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table, retained until it is passed to ``discard``.

    Unlike a checkpoint, the table is columnar and gives the planner accurate size statistics. Loops
    that self-join their state need this, because every self-join squares the size estimate.

    With ``free_shuffles``, the write runs in an isolated session that deletes the shuffle files afterwards.
    The result is bound to the session ``reader``, which defaults to the session of ``df``.
    """
    spill_dir = new_scratch_path(df.sparkSession, "spill")
    output_df = (
        rebind_to_session(df, shuffle_cleanup_session(df.sparkSession))
        if free_shuffles
        else df
    )
    output_df.write.parquet(spill_dir, compression="zstd")
    spilled_df = (reader or df.sparkSession).read.schema(df.schema).parquet(spill_dir)
    _spill_folders[spilled_df] = spill_dir
    return spilled_df
