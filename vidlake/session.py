"""Spark session defaults and the shared working folder.

Every job in this package is a lazy DataFrame plan. The session settings here
are the ones the plans are tuned for: UTC wall clock, adaptive query execution
with skew-join splitting, and no web UI.
"""

from __future__ import annotations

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
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8, app_name: str = "vidlake",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs expect.

    With ``master=None`` the master (and, with ``shuffle_partitions=None``,
    the shuffle width) come from the launcher, as under spark-submit.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh folder of its own, so that lineage cuts
    and streaming checkpoints never land on a machine-local disk of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        try:
            current = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            current = None
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
        current = tempfile.mkdtemp(prefix="vidlake-work-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared working folder."""
    base = work_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
