"""Where jobs write their tables when the caller gives no location.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory), never
under a machine-local temporary folder on a cluster. Only a local-mode session
without that setting gets a fresh temporary folder of its own. Each run takes
a fresh subfolder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="patchlake-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job: ``<shared>/patchlake/<name>-<id>``."""
    return f"{shared_dir(spark)}/patchlake/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes the rows to a new folder and reads them back, for reports that pass over them several times."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
