"""Session settings and the shared working folder.

Jobs that write tables or checkpoints use the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session (tests, a laptop) may fall back
to a fresh temporary folder; on a cluster the setting is required, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The size checks behind every broadcast join: the plan estimate decides
    # first, AQE re-decides on measured shuffle sizes.  Lookups above them are
    # joined by shuffle.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "ambientlens", **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **RECOMMENDED_CONF, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    A local-mode session without one gets a fresh temporary folder; any other
    session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ambientlens-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ambientlens/{job}/{uuid.uuid4().hex}"
