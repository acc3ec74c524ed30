"""Spark session settings and the shared work folder.

Jobs that must cut lineage or persist intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``. A session that has none (a laptop, a test)
gets a fresh private folder so that nothing is ever written to a fixed local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",  # state beyond memory
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "12g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidewater",
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and Arrow transfer switched on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-ckpt-"))
    else:  # executors elsewhere don't see a local folder, but share the warehouse
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tidewater_checkpoints")
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same in every session; without it, this session's own."""
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique (not yet existing) folder path under the checkpoint folder for one run of one job."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut lineage: write ``df`` to the checkpoint folder and continue from the written copy.

    Used where one intermediate table feeds several branches of a job, so the branches
    read it instead of each recomputing (and re-planning) its whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run pandas functions on executors pickle references to this package's
    functions; the executors need the package on their path. This zips the package and
    adds it with ``addPyFile``, as ``--py-files`` would.
    """
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tidewater-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "tidewater"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def spread(df):
    """Spread rows round-robin over all cores before CPU-heavy Python work on them.

    Such inputs are small in bytes but expensive per row, so adaptive execution would merge
    their shuffle partitions into one task; a repartition with an explicit count is kept.
    """
    n = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    return df.repartition(n)
