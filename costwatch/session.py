"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cost-control run relies on: adaptive execution (runtime
# re-planning, skew-join splitting, partition coalescing), UTC dates and
# no web UI.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of iterations once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", app: str = "costwatch", **conf: str) -> SparkSession:
    """A session with the defaults above plus ``conf`` (dots written as ``__``).

    With ``master=None`` the master comes from the launcher (``spark-submit``).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in DEFAULTS.items():
        b = b.config(k, v)
    for k, v in conf.items():
        b = b.config(k.replace("__", "."), v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream progress.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder under the system temp directory, which
    is then recorded as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="costwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of one job, under the work root."""
    path = os.path.join(work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, cutting its lineage.

    For small intermediate results that several later steps read: each
    read then costs a file scan instead of recomputing the plan.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
