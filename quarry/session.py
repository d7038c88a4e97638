"""Session helpers: a local session for tests and tools, and shared folders.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a private folder, since there the local disk *is* the shared
storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    cores: str = "*", shuffle_partitions: int = 8, app: str = "quarry", memory: str = "8g"
) -> SparkSession:
    """A local-mode session with adaptive execution on and the web UI off.

    In local mode the driver JVM runs every task, so ``memory`` is the heap
    for all of them (it only applies when this call starts the JVM).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the context.

    Read from the session first.  A local-mode session without one gets a
    fresh private folder; a cluster session without one is an error, because
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; "
                "iterative and multi-stage jobs write intermediate tables there"
            )
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/quarry-runs/{job}/{uuid.uuid4().hex}"


def durable_dir(spark: SparkSession) -> str:
    """The configured shared folder itself, where later applications find what is kept.

    ``shared_dir`` lies in a subfolder that every application gets anew.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return (configured or shared_dir(spark)).rstrip("/")
