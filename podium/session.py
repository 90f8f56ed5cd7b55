"""Session settings, shared work folders and size-checked broadcasts.

Files a job keeps between stages (stage copies, checkpoints, stream state) go
under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size in which a derived statistics or lookup table is broadcast to
# every task; beyond it the join falls back to a shuffle join.
BROADCAST_MAX_BYTES = 32 << 20


def build_session(master: str | None = None, app_name: str = "podium", **conf: str) -> SparkSession:
    """A session with adaptive execution on; extra settings are passed through."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Stream state (replay keys within the watermark, open windows) lives
        # off the JVM heap in RocksDB, so large state does not pressure GC.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stage files.

    Taken from ``spark.checkpoint.dir`` or an already set checkpoint folder. A
    local session without one gets a fresh private folder; a cluster session
    without one is an error, as a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0] if "/" in current else current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="podium-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this run, under the shared checkpoint root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark).rstrip('/')}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the shared checkpoint folder and read it back.

    What follows reads the files instead of computing ``df`` again, also after
    an executor is lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Materialize a derived table and mark it for broadcast only when its size is proven small.

    The table is checkpointed, so measuring it costs no second pass over its
    input. Above ``max_bytes`` it is returned unmarked and joins against it use
    a shuffle join instead.
    """
    done = materialize(df)
    widths = [F.coalesce(F.octet_length(f.name), F.lit(0)) if f.dataType.typeName() in ("string", "binary")
              else F.lit(8) for f in done.schema.fields]
    size = done.agg(F.sum(sum(widths, F.lit(8)))).first()[0] or 0
    return F.broadcast(done) if size <= max_bytes else done


def broadcast_lookup(df: DataFrame) -> DataFrame:
    """A lookup ready to be joined: left to Spark where the planner knows it to be small, else measured.

    A table derived from small files has a small planned size, and Spark
    broadcasts it by itself, without a job to measure it first.
    """
    planned = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return df if planned <= limit else broadcast_if_small(df)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` tasks (default: the session's parallelism).

    A source held in few unsplittable files (one Parquet row group is one
    split) is read by few tasks, and CPU-heavy work after the scan would run
    on those tasks alone. Such an input is repartitioned round-robin; an input
    that already has enough splits, as a large table on a cluster has, is
    returned unchanged, with no shuffle added.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
