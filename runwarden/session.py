"""Spark session settings the jobs rely on, and the shared work folder.

The jobs need three session properties to give exact results:

* ``spark.sql.session.timeZone=UTC``: every timestamp in the tables is UTC and
  zone-less text in artifact files is read as UTC.
* ``spark.sql.variant.allowDuplicateKeys=true``: a JSON object that repeats a key
  keeps the last value, as the artifact files' producers expect, instead of
  being rejected as invalid.
* ``spark.sql.execution.arrow.maxBytesPerBatch``: archive packing and scanning
  move whole files through Arrow, and the corpus steps whole texts, so batches are
  bounded by bytes, not rows.

``ensure_session_settings`` applies them to an existing session; ``build_session``
creates a local session for development and tests.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session properties the jobs depend on (see the module docstring).
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 1024 * 1024),
}

# Settings recommended for large runs; AQE re-plans joins and splits skewed
# partitions at run time.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def ensure_session_settings(spark: SparkSession) -> SparkSession:
    """Apply the session properties the jobs need for exact results."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "runwarden", driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the required and recommended settings.

    In local mode all executors live in the driver's JVM, so ``driver_memory``
    is the heap every task shares; it applies only when this call starts the JVM.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_SETTINGS, **REQUIRED_SETTINGS}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return ensure_session_settings(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder for versioned outputs and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and Spark
    runs in local mode (development and tests), a fresh private folder is
    created and registered as the checkpoint folder. On a cluster an unset
    checkpoint folder is an error, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for versioned outputs"
        )
    folder = tempfile.mkdtemp(prefix="runwarden-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one written table version."""
    root = work_root(spark)
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", root) and not root.startswith("/"):
        root = os.path.abspath(root)
    return f"{root}/runwarden/{name}/version-{uuid.uuid4().hex}"
