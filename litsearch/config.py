"""Session-level settings: where jobs keep the tables and state they write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "litsearch.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and state.

    Uses ``litsearch.output.dir`` when set, else the cluster's ``spark.checkpoint.dir``.
    On a local master with neither set, a private temporary folder is created and
    registered as the checkpoint folder, so tests and single-machine runs work; on a
    cluster the setting is required, because a machine-local folder would not be
    visible to other executors and would not survive their loss.
    """
    conf = spark.sparkContext.getConf()
    configured = spark.conf.get(OUTPUT_DIR_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or litsearch.output.dir) to a shared folder: "
            "jobs keep their tables and checkpoints there"
        )
    local = tempfile.mkdtemp(prefix="litsearch-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    spark.conf.set(OUTPUT_DIR_CONF, local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
