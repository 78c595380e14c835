"""Session settings the jobs rely on, and where jobs keep their own files."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job needs. Timestamps are UTC instants and all day, hour and
# minute boundaries are UTC; JSON objects with a repeated key keep the last
# value, as most JSON readers do. Streaming state may outgrow memory.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the transforms depend on; returns the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep streaming state write below it. It must be
    set by the deployment (``SparkContext.setCheckpointDir`` or
    ``spark.checkpoint.dir``); a job never falls back to a machine-local path.
    """
    jvm_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jvm_dir.isDefined():
        return jvm_dir.get()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a shared path "
        "before running jobs that write state"
    )


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/logflow-{name}-{uuid.uuid4().hex[:12]}"


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the driver's folder, where they see it.

    On a cluster without such a folder the package must be installed.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[1]))
