"""Session construction and shared-folder lookup."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every tidemark job relies on: UTC time, adaptive execution (runtime coalescing of
# shuffle partitions and splitting of skewed join partitions) and Arrow for pandas batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a SparkSession with tidemark's defaults.

    On a cluster leave ``master`` unset so spark-submit decides; ``shuffle_partitions``
    should then be sized so one partition fits comfortably in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and job outputs.

    It is ``spark.checkpoint.dir`` when set, else the SparkContext's checkpoint folder.
    Streaming checkpoints and lineage cuts live under it, so that a lost executor or a
    restarted driver finds them again. Raises when neither is set: a machine-local
    fallback would not survive on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root
