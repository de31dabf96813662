"""Session-level settings shared by the jobs: where work files go and the load time."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Load time stamped into audit columns when a job is not given one.  Jobs that
# must be repeatable (tests, comparisons) rely on this fixed value; production
# callers pass the real run time.
DEFAULT_LOAD_TS = _dt.datetime(2025, 4, 1, 0, 0, 0)

WORK_DIR_CONF = "ledgerloom.work.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged tables, warehouses and stream checkpoints.

    Order of preference: the session setting ``ledgerloom.work.dir``, then the
    cluster's ``spark.checkpoint.dir``.  Only a local-mode session may fall back to
    a private temporary folder; on a cluster a machine-local folder would not be
    visible to the executors, so a missing setting is an error there.
    """
    conf = spark.conf
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or ledgerloom.work.dir) to a folder shared by the cluster"
        )
    root = tempfile.mkdtemp(prefix="ledgerloom-")
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = work_root(spark) + "/checkpoints"
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; never reused, so never cleared."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{work_root(spark)}/ledgerloom/{name}/{stamp}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    For a frame that several later passes read: it is computed once, its lineage
    is cut, and a lost executor costs a re-read rather than a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` to a fresh folder and continue from the written copy.

    For a frame that a filter or an aggregation makes small: Spark then knows its size
    before it plans a join, and need not shuffle the large side.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def recommended_conf(input_bytes: int, cores: int, partition_bytes: int = 200 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` cores.

    Enough shuffle partitions that each holds about ``partition_bytes`` at the full
    input size (adaptive execution then coalesces the small ones), at least two per
    core, and adaptive skew splitting on.  Apply with ``spark.conf.set`` before the
    jobs run, or pass to ``spark-submit --conf``.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    }
