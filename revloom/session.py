"""Session settings and the shared work folder.

CRM times are UTC, so jobs run with the session time zone set to UTC.  Tables
that a job writes (typed tables, merged snapshots, stream state, reports) go
under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_SETTING = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Evaluate calendar functions (months, days) in UTC, as the CRM records are."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own, as in
    tests; a cluster session without it is an error, because a folder on one
    machine is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(WORK_DIR_SETTING, None) or spark.conf.get(WORK_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="revloom-")
        sc.setCheckpointDir(local)
        spark.conf.set(WORK_DIR_SETTING, local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of the named job."""
    return f"{shared_dir(spark)}/revloom/{name}/{uuid.uuid4().hex}"


def local_session(app: str = "revloom", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (used by tests and the CLI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
