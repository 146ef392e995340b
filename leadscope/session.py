"""Session settings and the shared scratch location.

Jobs that must cut lineage or stage intermediate tables write them below the
folder the cluster names in ``spark.checkpoint.dir``; it is read from the
session and never invented here, because a machine-local folder would not be
visible to other executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on: UTC wall-clock times and
# adaptive execution (partition coalescing, skew-join splitting, runtime
# broadcast conversion).
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None,
    app_name: str = "leadscope",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the engine's settings and no web UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises when neither ``spark.checkpoint.dir`` nor a context checkpoint
    directory is set, since there is no safe default on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/leadscope/{name}-{uuid.uuid4().hex[:12]}"
