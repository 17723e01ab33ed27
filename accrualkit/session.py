"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_OWN_ROOT_CONF = "accrualkit.work.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC.

    Weeks, days and hours of the payout method are UTC; date truncation and
    timestamp-to-date casts follow the session zone, so every job sets it.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir``.  Only where the
    session has none (a local test session) a private folder is created and
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        own = spark.conf.get(_OWN_ROOT_CONF, None)
        if not own:
            own = tempfile.mkdtemp(prefix="accrualkit-")
            spark.conf.set(_OWN_ROOT_CONF, own)
        sc.setCheckpointDir(own)
        current = sc.getCheckpointDir() or own
    return current.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` in the shared folder."""
    return f"{shared_dir(spark)}/accrualkit/{job}/{uuid.uuid4().hex}"
