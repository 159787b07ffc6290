"""Spark session helpers: sensible defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

INDEX_DIR_CONF = "spark.threadsieve.indexDir"


def build_session(master: str = "local[*]", app: str = "threadsieve", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: adaptive execution with skew splitting, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value):
    """The session with one setting changed for what runs inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster it must be set.  A single-machine (``local``) session without
    one gets a fresh folder of its own, recorded in the session, since every
    task there shares the machine's disk.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and index output")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="threadsieve-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder."""
    folder = checkpoint_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` when none is configured (tests)."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def index_root(spark: SparkSession) -> str:
    """Where published indexes live: the configured index folder, else one under the checkpoint folder."""
    configured = spark.conf.get(INDEX_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/threadsieve-index"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
