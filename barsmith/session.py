"""Session settings and the shared storage location.

Jobs that persist tables (clean bars, features, run outputs, streaming sinks
and checkpoints) place them under one *warehouse* folder.  On a cluster this
is the shared folder named by ``spark.checkpoint.dir`` (or the explicit
``barsmith.warehouse`` setting); nothing here ever falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "barsmith.warehouse"

# Settings the library relies on: UTC timestamps, adaptive execution with
# partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Windows and model fits do much work on few bytes: keep small partitions apart.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Skip per-call call-site capture in PySpark; the feature plans make
    # hundreds of column-function calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "barsmith",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the library depends on for an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize",
                   RECOMMENDED_CONF["spark.sql.adaptive.coalescePartitions.minPartitionSize"])


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for tables the library writes, as named by the session.

    ``barsmith.warehouse`` wins; otherwise a ``barsmith`` folder inside the
    session's checkpoint folder.  Only a session without a cluster may fall
    back to its table warehouse (``spark.sql.warehouse.dir``), which is a local
    folder by default.
    """
    value = spark.conf.get(WAREHOUSE_CONF, None)
    if value:
        return value.rstrip("/")
    base = checkpoint_dir(spark)
    if not base and spark.sparkContext.master.startswith("local"):
        base = spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError(
            "no storage folder: set barsmith.warehouse or spark.checkpoint.dir")
    return base.rstrip("/") + "/barsmith"


def scoped_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A warehouse sub-folder for ``job`` keyed by its input locations.

    Reruns over the same inputs reuse the folder (so stored outputs and
    stream checkpoints resume); other inputs get their own.
    """
    digest = hashlib.sha1("|".join(os.path.abspath(p) if "://" not in p else p
                                   for p in inputs).encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/{job}/{digest}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpointing at the shared folder if unset."""
    base = checkpoint_dir(spark)
    jsc = spark.sparkContext._jsc
    if base and not jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(base)


def ensure_worker_imports(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it.

    Grouped fits, scoring and streaming state run library code in Python
    workers.  On a cluster the package is installed on the executors (or
    shipped with ``--py-files``); for sessions started next to a source
    checkout, the checkout's folder is added to the workers' ``PYTHONPATH``.
    """
    import barsmith

    pkg_parent = os.path.dirname(os.path.dirname(os.path.abspath(barsmith.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if pkg_parent not in paths:
        env["PYTHONPATH"] = os.pathsep.join([pkg_parent, *paths])
