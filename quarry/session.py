"""Session settings and the storage location that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and skew-join
# splitting), UTC timestamps, and Arrow transfer for the few pandas-backed steps with a
# byte cap per batch, so batches of large image files stay bounded in Python workers.
RECOMMENDED_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints cut lineage in many jobs; let Spark delete each one it wrote once no
    # DataFrame refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

STORE_CONF = "quarry.store.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "quarry",
                  driver_memory: str = "16g", extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings (tests and single-machine runs).

    In local mode all tasks run inside the driver JVM, so its heap is the memory of the
    whole engine; the default of 1 GB makes long sessions spend their time collecting
    garbage.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir, set up for DataFrame.checkpoint().

    On a cluster the folder must be named by the session; only a local session gets a
    fresh temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def store_dir(spark: SparkSession) -> str:
    """Root folder under which jobs keep the tables they publish.

    `quarry.store.dir` names it explicitly; otherwise it is a folder of this application
    beneath the checkpoint folder, so concurrent applications never overwrite each other.
    """
    explicit = _conf(spark, STORE_CONF)
    if explicit:
        return explicit.rstrip("/")
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarry-store/{spark.sparkContext.applicationId}"


def table_location(spark: SparkSession, *names: str) -> str:
    """Location of a published table, for example table_location(spark, 'listings', 'clean')."""
    return "/".join([store_dir(spark), *names])


def new_table_location(spark: SparkSession, *names: str) -> str:
    """A location of this run alone, so that results of earlier runs stay readable."""
    return table_location(spark, *names, uuid.uuid4().hex)


@contextmanager
def least_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """Shuffles of what runs inside have at least `n` partitions, so that tasks don't grow with the input."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, max(int(before), n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Each query that runs inside deletes its shuffle files when it ends, so that a long series of
    queries fills no more disk than one of them. Checkpoint what several queries use."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python worker processes, once per application.

    Operators that run Python on executors (pandas-backed steps) call this; it zips the
    installed package on the driver and distributes it with SparkContext.addPyFile.
    Set `quarry.ship.package=false` when the package is already installed on executors.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or _conf(spark, "quarry.ship.package") == "false":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="quarry-pkg-"), "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
