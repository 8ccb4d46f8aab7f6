"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app_name: str = "starmart") -> SparkSession:
    """A local session sized for tests and single-machine runs.

    Shuffle partitions follow the core count, AQE is on so small stages
    coalesce and skewed joins split, and the web UI stays off.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    Written tables and lineage cuts live here, because executors can be lost
    and a table in a shared folder survives that. When the setting is unset
    and Spark runs in local mode (tests, a laptop), a private folder is made
    and registered as the checkpoint folder. On a cluster an unset setting is
    an error: a machine-local folder would not be visible to other executors.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="starmart-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return os.path.join(base, "starmart", f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df, purpose: str = "intermediate"):
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Used where one intermediate result feeds several branches of a plan
    (rows, rank tables, group totals): the work behind it runs once, the
    written copy survives the loss of the executors that produced it, and
    later branches read only the columns they need. Each call writes a new
    folder, so concurrent jobs never share one.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, purpose)
    df.write.parquet(folder)
    return spark.read.parquet(folder)
