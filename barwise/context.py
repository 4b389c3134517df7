"""Where jobs keep intermediate and output tables.

Jobs that must write (a processed layer, a report, streaming state) put their
files under the shared folder named by the session's checkpoint directory, so
every executor sees them and they survive the loss of any one machine.  Only
a local-mode session may fall back to a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set up only for local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barwise-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a folder that every executor can reach"
    )


def reuse(df: DataFrame) -> DataFrame:
    """Materialize a frame that several later steps read, under the checkpoint root.

    A reliable checkpoint writes it once to shared storage and cuts its
    lineage, so each consumer (and any retry after a lost executor) reads the
    written copy instead of recomputing the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/barwise-{name}-{uuid.uuid4().hex[:12]}"
