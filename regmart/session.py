"""Spark session settings the jobs assume."""

from __future__ import annotations

import tempfile
from hashlib import sha256

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics (strict casts fail loudly), UTC
# so dates never shift, adaptive execution to size shuffles and split skewed
# partitions at run time, and no web UI.
SESSION_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "regmart",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  driver_memory: str = "4g") -> SparkSession:
    """A session with the job settings; for local runs and tests.

    In local mode the driver JVM also runs the tasks, so it gets more than
    Spark's 1 GB default; on a cluster the submit command sets it instead.
    """
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf.setdefault("spark.sql.shuffle.partitions", "8")
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting always wins.
    Only a local run may leave it unset and then takes a fresh local folder;
    on a cluster other machines could not read that, so the run is refused.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        d = tempfile.mkdtemp(prefix="regmart-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint folder for a job's own outputs."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"


def kept_dir(spark: SparkSession, name: str, root: str) -> str:
    """A folder for what jobs keep between runs over the tables under ``root``."""
    return work_dir(spark, f"{name}-{sha256(root.rstrip('/').encode()).hexdigest()[:16]}")
