"""Spark session settings and the shared work folder of the order jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every order job relies on. The session time zone is UTC so that
# instants print and convert the same on every host; local order times are
# timestamp_ntz values in UTC+9 and never depend on it.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # The JVM never compiles longer methods, so decoding would run interpreted in one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "orderflow", **conf: str) -> SparkSession:
    """A session with the settings the order jobs expect. ``conf`` adds to or
    overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``, which a cluster points at shared storage.
    Only a local session without that setting gets a fresh temporary folder of its
    own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="orderflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    path = os.path.join(work_root(spark), "orderflow-runs", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a fresh folder under the work root and reads it back.

    What reads it in several branches computes it once, and a join with it sees a
    table of known size, which Spark can broadcast or, when it is large, split where
    keys are skewed.
    """
    path = os.path.join(new_run_folder(df.sparkSession, name), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
