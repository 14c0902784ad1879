"""Session set-up and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or sink output put
them under the folder the cluster names in ``spark.checkpoint.dir``.  On a
local session without that setting a fresh temporary folder is used; on a
cluster the setting is required, because a machine-local folder would not be
visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "vigil",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the operators expect.

    Adaptive execution is on so that shuffle partition counts and skewed
    joins are re-planned at run time; the session clock is UTC.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local session
    may fall back to a new temporary folder, which later calls share as the
    context's checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root and (earlier := spark.sparkContext.getCheckpointDir()):
        return earlier.rstrip("/")
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="vigil-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the shared root."""
    root = checkpoint_root(spark)
    path = f"{root}/vigil/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Let strict JSON parsing keep the last of repeated keys, as most JSON
    readers do, instead of rejecting the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
