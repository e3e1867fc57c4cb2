"""Session settings the jobs rely on: the shared work folder and the checkpoint folder.

Jobs write their tables (write-once, in new run folders) under a work folder taken from the
session:

* ``simrec.workspace`` when set, else
* ``<spark.checkpoint.dir>/simrec`` -- the shared folder the cluster names for checkpoints.

Only a local-mode session without either setting gets a fresh temporary folder, and only then
is ``spark.checkpoint.dir`` set by this module.  A cluster session without a shared folder is
an error rather than a silent write to one machine's disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "simrec.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
            )
        path = tempfile.mkdtemp(prefix="simrec-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables jobs write."""
    path = spark.conf.get(WORKSPACE_CONF, None)
    if not path:
        path = os.path.join(checkpoint_dir(spark), "simrec")
        spark.conf.set(WORKSPACE_CONF, path)
    checkpoint_dir(spark)
    return path


def job_dir(spark: SparkSession, job: str, input_dir: str) -> str:
    """Folder of one job over one input folder; each run writes a new run folder inside it."""
    key = hashlib.sha1(os.path.abspath(input_dir).encode()).hexdigest()[:12]
    return os.path.join(workspace(spark), key, job)
