"""Session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on or benefit from.  Time stamps are parsed as wall
# clock, so the session runs in UTC; adaptive execution sizes shuffle
# partitions, turns small joins into broadcasts at run time (a measured size
# check), and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tenderlens", shuffle_partitions: int = 8,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; for tests, benchmarks and local runs."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, the same one in every session.

    The folder comes from the setting ``spark.checkpoint.dir`` or from
    ``SparkContext.setCheckpointDir``, which adds a subfolder of its own for each session.  Only a
    local-mode session without either gets a fresh temporary folder, since there every task shares
    the machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenderlens-work-"))
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


def publish_dir(spark: SparkSession, raw_dir: str) -> str:
    """A stable folder under the shared work folder for the tables built from ``raw_dir``."""
    import hashlib

    where = raw_dir if "://" in raw_dir else os.path.abspath(raw_dir)
    tag = hashlib.md5(where.rstrip("/").encode("utf-8")).hexdigest()[:16]
    base = shared_work_dir(spark)
    return f"{base.rstrip('/')}/published-{tag}"
