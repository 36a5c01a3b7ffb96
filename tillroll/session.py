"""Where jobs keep the tables they write.

Jobs that write (lakes, sinks, state, checkpoints) put their output under the shared
folder the cluster names in `spark.checkpoint.dir`, so every executor and a restarted
driver can reach it. Only a local session may do without: it gets a fresh temporary
folder. On a cluster a missing setting is an error, as executors share no local disk.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tillroll-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tillroll/{job}-{uuid.uuid4().hex[:12]}"
