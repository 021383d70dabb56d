"""Session settings and working folders shared by every job.

All event-time logic is defined in UTC, so jobs pin the session time zone.
Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``; only when that setting is unset (a
local session, as in tests) is a private folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates and minutes are UTC-based)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  A local session without the setting
    gets a fresh private folder, registered as the session's checkpoint
    folder; a cluster session without it is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
    root = tempfile.mkdtemp(prefix="eventflow-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    path = "/".join([checkpoint_root(spark), "eventflow", *parts, uuid.uuid4().hex[:12]])
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
