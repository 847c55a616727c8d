"""Session settings and the shared working folder used for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution sizes shuffle
# partitions at run time, splits skewed join partitions and turns joins into
# broadcasts only when the measured side is under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Streaming state (seen line keys, per-hour totals) grows with the data;
    # RocksDB keeps it on local disk with only a cache in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "tarmac", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    In local mode, where every task runs on this machine, a fresh temporary
    folder is used when the setting is absent.  On a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tarmac-")
        sc.setCheckpointDir(folder)
        return folder
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/tarmac-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint lands in the shared checkpoint folder, so a lost executor
    does not force recomputing the whole upstream plan.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
