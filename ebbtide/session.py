"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC timestamps and adaptive execution.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "ebbtide",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """The settings that payload text needs: times carry no zone and mean UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # JSON allows a key to be repeated; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (a local scratch folder is set
    for single-machine sessions that have none)."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no shared storage to lose.
        base = set_checkpoint_dir_if_unset(spark, tempfile.mkdtemp(prefix="ebbtide-"))
    if not sc.getCheckpointDir():
        # The setting was made after the context started: apply it for checkpoint().
        sc.setCheckpointDir(base)
    return str(base).removeprefix("file:")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Reads ``spark.checkpoint.dir`` from the session; the caller must set it
    (tests and local runs point it at a scratch folder).
    """
    return os.path.join(shared_base(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def set_checkpoint_dir_if_unset(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` where none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        # ``spark.checkpoint.dir`` is fixed at start-up; set the context's
        # checkpoint folder instead.
        base = fallback
        spark.sparkContext.setCheckpointDir(base)
    return str(base)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by the Arrow
    UDFs): zip it once per application into the shared folder and add it with
    ``addPyFile``."""
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = shared_base(spark)
    # The archive is built by this (driver) process and served to executors
    # by Spark itself; a remote shared store is not writable with zipfile, so
    # the driver's own scratch space is used then.
    parent = tempfile.gettempdir() if "://" in base else base
    target = os.path.join(parent, f"pylib-{uuid.uuid4().hex[:12]}")
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "ebbtide.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
