"""Session construction and the shared working folder.

Jobs that write intermediate tables (round trips, stream checkpoints, graph
iterations) put them under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  Each run takes its own fresh sub-folder so reruns
never read or overwrite each other's output.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tablework",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage.  A local session
    without it gets a private folder, which is safe because every task runs on
    this machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="tablework-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint root for one run of one job."""
    path = os.path.join(checkpoint_root(spark), "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if spark.sparkContext.master.startswith("local") and "://" not in path:
        path = path.removeprefix("file:")
        os.makedirs(path, exist_ok=True)
    return path


def store_figures(spark: SparkSession, job: str, figures: dict[str, float]) -> str:
    """Writes what a job reports beside its result as a table ``(name, value)``; returns the table's path."""
    path = f"{run_folder(spark, job)}/figures"
    rows = [(name, float(value)) for name, value in figures.items()]
    spark.createDataFrame(rows, "name string, value double").coalesce(1).write.parquet(path)
    return path


def cut_lineage(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Writing the checkpoint re-runs only the final stage of the plan (earlier
    stages' shuffle output is reused), so the rows are not cached first.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
