"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Trip times are wall-clock values with no offset; they are stored as UTC
# instants and every job reads them back in UTC so no zone shift happens.
WALL_CLOCK_ZONE = "UTC"


def build_session(master: str | None = None, app: str = "tripmart", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": WALL_CLOCK_ZONE,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_wall_clock(spark: SparkSession) -> SparkSession:
    """Pin the session zone so timestamps parse and print without a shift."""
    spark.conf.set("spark.sql.session.timeZone", WALL_CLOCK_ZONE)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is used as is. Only when
    it is unset (a local test session) is a new local folder created and
    registered, so ``DataFrame.checkpoint`` works the same way everywhere.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tripmart-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared one for a job run's tables."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
