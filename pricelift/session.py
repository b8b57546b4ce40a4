"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import zlib

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution with skew-join
# splitting and partition coalescing, UTC calendar days.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "pricelift",
                  extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings, for tests and trials."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.driver.memory", "8g"))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where it is unset and the session runs in local mode, a fresh local
    folder is created and registered; on a cluster an unset folder is an
    error, because executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="pricelift-ckpt-")
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The lasting output folder of a job over one folder of tables, under the shared folder.

    A job that runs again finds what it stored before, so it can replace or resume it."""
    return f"{checkpoint_dir(spark)}/pricelift/{name}-{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def saved_dir(spark: SparkSession, name: str) -> str:
    """The folder of saved results of one kind, shared by all jobs and all folders of tables."""
    return f"{checkpoint_dir(spark)}/pricelift/saved/{name}"
