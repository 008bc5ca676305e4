"""Session settings and the shared working folder of a run.

Jobs that must cut lineage or keep state (exports, upserts, streams) write
under the folder the cluster names in ``spark.checkpoint.dir``; it is read from
the session and never invented here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A session in local mode that names none gets a new folder under the local
    temporary directory (there is no other machine to share with); on a cluster
    a missing setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="civicpulse-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder path under the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex}"
