"""Session settings the library relies on, and the shared work folder.

All times in the tables are UTC instants. Rendering them as text and reading
them back must not depend on the JVM's zone, so the library pins the session
time zone to UTC before it reads a table.

Jobs that write intermediate tables, streaming checkpoints or sink output need
a folder that every executor can reach. On a cluster that is the folder named
by ``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: Tasks that look up the files of a micro-batch; Spark would start one for each file, up to 10,000.
LISTING_TASKS = "64"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and let a task look up many files unless that is set (idempotent)."""
    if spark.conf.get(LISTING_TASKS_KEY, None) is None:
        spark.conf.set(LISTING_TASKS_KEY, LISTING_TASKS)
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _context(spark: SparkSession):
    """The SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", None)
    if master is None and _context(spark) is not None:
        master = _context(spark).master
    return bool(master) and master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a new private folder, which is then set as the
    checkpoint folder so that ``DataFrame.checkpoint`` works too. A cluster
    session without one is an error: a machine-local folder would not be seen
    by the executors.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    context = _context(spark)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors "
            "before running jobs that write intermediate data"
        )
    folder = tempfile.mkdtemp(prefix="eddy-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    if context is not None:
        context.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
