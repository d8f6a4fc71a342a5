"""Session construction and the shared working folder.

Jobs that need to cut lineage or keep streaming checkpoints write under the
folder the cluster names in ``spark.checkpoint.dir``. When a session has no
such folder (a local test session), one is created and registered, so that the
same code runs unchanged on a laptop and on a cluster.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# For long-running streams with large state (bars kept for every window, one
# row per symbol across many symbols), keep state in RocksDB instead of the
# JVM heap: get_session(extra_conf=LARGE_STATE_CONF).
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app: str = "tickyard", master: str | None = None,
                shuffle_partitions: int | None = None,
                extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package.

    The time zone is pinned to UTC because trade days and hours are UTC
    calendar units. ``master`` and ``shuffle_partitions`` are left to the
    cluster unless given.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    If ``spark.checkpoint.dir`` is unset, a local session gets a temporary
    folder, removed when Python ends; on a cluster that is an error, as
    executors would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif re.fullmatch(r"local(\[.*\])?", sc.master):
        made = tempfile.mkdtemp(prefix="tickyard-")
        atexit.register(shutil.rmtree, made, ignore_errors=True)
        sc.setCheckpointDir(made)
    else:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, cutting its lineage.

    Used where one decoded input feeds several branches of a plan, so the
    JSON parse runs once instead of once per branch.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
