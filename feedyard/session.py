"""Session helpers: where jobs keep their durable working files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for working files.

    It is the one named by ``spark.checkpoint.dir``; without that setting, the
    session's warehouse folder.  On a cluster both must name storage that every
    executor can reach (HDFS, an object store).
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF) or sc.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
