"""Where jobs keep their stored tables, checkpoints and stream progress.

On a cluster the shared folder is the one named in ``spark.checkpoint.dir``;
it is read from the session.  Only a session with no checkpoint folder at all
(a local run or a test) gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only when none is configured."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share; "
            "a temporary folder of the driver would not reach them"
        )
    if not root:
        root = tempfile.mkdtemp(prefix="carestar-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, below the shared root."""
    return f"{shared_root(spark)}/carestar/{label}-{uuid.uuid4().hex[:12]}"


def run_suffix(path: str) -> str:
    """Catalog-safe suffix taken from a run folder name."""
    return path.rsplit("-", 1)[-1]
