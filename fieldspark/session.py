"""Session settings and the shared folder that jobs write to.

Every job reads its inputs from paths given as arguments.  Tables that a
job stores (warehouse tables, model files, stream state) go under the
shared folder that the cluster names in ``spark.checkpoint.dir``; a local
folder is chosen only when that setting is absent, as in unit tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings that every job relies on.  ANSI mode makes bad numbers, bad
# times and overflows fail the job instead of turning into NULLs.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "fieldspark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to a live session."""
    for key, value in REQUIRED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  Without it, a
    single-machine (``local``) session gets a fresh local folder, recorded
    in the session so later calls agree; any other session is refused,
    since a machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldspark-"))
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def qualified(spark: SparkSession, path: str) -> str:
    """A path with its scheme and from its root, the same from every folder."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


# Optional session setting that separates the stored outputs of different
# environments (for example "dev" and "prod") under one shared folder.
NAMESPACE_CONF = "fieldspark.namespace"


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job's outputs."""
    namespace = spark.conf.get(NAMESPACE_CONF, None) or "default"
    return os.path.join(shared_dir(spark), "fieldspark", namespace, *parts)
