"""Session settings and the shared work folder.

Jobs that write tables or keep streaming progress need a folder every executor
can reach. On a cluster that folder is the one named by ``spark.checkpoint.dir``;
jobs read it from the session and never fall back to a machine-local folder
there. Only a local-mode session without the setting gets a fresh private
folder, which is what tests and single-machine runs want.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# aggregations at runtime, splits skewed join partitions and rebalances skewed
# partitioned writes.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starweave", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for job output and streaming progress.

    Reads ``spark.checkpoint.dir`` from the session. Without it, a local-mode
    session gets a new private folder (and the setting is filled in so later
    ``checkpoint()`` calls use it too); any other master raises.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            # Named as a session setting only: let checkpoint() use it too.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="starweave-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def input_tag(root: str) -> str:
    """Short name of an input folder: jobs over different inputs keep their output apart by it."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's output under the shared folder."""
    return os.path.join(shared_dir(spark), "starweave", *parts)
