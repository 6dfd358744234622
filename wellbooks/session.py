"""Session helpers: building a session for local use and locating shared work folders.

Jobs that write intermediate or result tables put them under the folder the cluster
names in ``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor never takes a written table with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning (partition
# coalescing and skew-join splitting of the hot property and owner keys), a UTC
# session zone, and a disk-backed state store for the streams.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (deduplication keys, running totals) in RocksDB rather than the
    # heap; each micro-batch checkpoints it to the stream's checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "wellbooks",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect, plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf.rstrip("/") if conf else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is set."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not spark.sparkContext.getCheckpointDir() and conf:
        spark.sparkContext.setCheckpointDir(conf)
    root = checkpoint_root(spark)
    if root is None:
        if fallback is None:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        spark.sparkContext.setCheckpointDir(fallback)
        root = checkpoint_root(spark)
    return root


def shared_dir(spark: SparkSession) -> str:
    """Base folder for the tables jobs write: ``<checkpoint dir>/wellbooks``."""
    return ensure_checkpoint_dir(spark) + "/wellbooks"


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
