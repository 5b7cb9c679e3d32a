"""Session settings and shared output folders.

Jobs write intermediate and result tables below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never to a machine-local
temporary folder, so that a lost executor cannot take written data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session configured for this library's jobs.

    Adaptive execution re-plans joins from runtime sizes, splits skewed join
    partitions and coalesces small shuffle partitions; stateful streams keep
    their state in RocksDB so it can outgrow memory.
    """
    b = (
        SparkSession.builder.master(master)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder is made and registered; on a cluster an absent setting is
    an error, because a node-local folder would not survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder of the cluster")
        root = tempfile.mkdtemp(prefix="cohortframe-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/cohortframe/{name}/{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a frame feeds more than one branch of a plan (for example an
    aggregate joined back to its own input), so the upstream joins run once,
    and so a lost executor does not force them to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
