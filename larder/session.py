"""Spark session defaults and the shared scratch folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
(tests, a laptop) gets a private folder.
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
    "spark.ui.enabled": "false",
}


# Target size of one shuffle partition before AQE coalesces small ones.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(shuffle_bytes: int, per_partition: int = SHUFFLE_PARTITION_BYTES) -> int:
    """Shuffle partitions for a job moving ``shuffle_bytes``: enough that each fits in memory.

    AQE only merges partitions, so the setting must cover the largest
    shuffle (for the refresh, the raw table's text columns); for 100 TB of
    raw text that is about 400,000 partitions of 256 MB.
    """
    return max(200, -(-shuffle_bytes // per_partition))


def build_session(app_name: str = "larder", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the warehouse's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only locally.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor can
    reach; a machine-local folder would lose data with its executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote session exposes only the configuration
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir() or configured
        return configured
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="larder-checkpoint-")
    if sc is not None:
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the checkpoint root that no earlier run used."""
    root = checkpoint_root(spark)
    return _join(root, f"{label}-{uuid.uuid4().hex}")


def materialize(df, label: str):
    """Write ``df`` once as Parquet in a new folder under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint but computes the input
    once (an RDD checkpoint computes it a second time to write it) and gives
    later plans file statistics.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:") or os.path.isabs(path)
