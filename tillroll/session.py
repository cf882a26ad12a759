"""Session helpers: building a session and locating shared output folders.

Job outputs and streaming checkpoints live under the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system on a real cluster).  A
dedicated output root can be given with ``spark.tillroll.warehouse``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.tillroll.warehouse"


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes (broadcasting only
    sides measured below the threshold) and splits skewed shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``."""
    context = getattr(spark, "sparkContext", None)
    configured = spark.conf.get("spark.checkpoint.dir", None) or (context and context.getCheckpointDir())
    if not configured:
        raise ValueError(f"Set spark.checkpoint.dir, and {WAREHOUSE_CONF} for tables kept elsewhere, to a folder that "
                         "all executors share.")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_root(spark: SparkSession, source_folder: str) -> str:
    """Folder holding the tables a job writes for one input folder.

    Each input folder gets its own sub-folder, so jobs over different inputs
    in one session never mix their outputs.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None) or f"{checkpoint_dir(spark)}/tillroll-tables"
    source = source_folder.rstrip("/")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    leaf = source.rsplit("/", 1)[-1] or "input"
    return f"{base.rstrip('/')}/{leaf}-{tag}"
