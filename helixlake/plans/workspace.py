"""Where jobs write: a folder under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names shared storage that every
executor and the driver can reach, so that is the root for lake zones and
intermediate tables. Each job run takes a fresh sub-folder of it. Only a
local-mode session without that setting gets a fresh local folder, set as
its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; in local mode one is created when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="helixlake-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/helixlake/{name}-{uuid.uuid4().hex[:12]}"


def table_name(name: str) -> str:
    """A catalog table name unique to this run."""
    return f"{name}_{uuid.uuid4().hex[:10]}"
