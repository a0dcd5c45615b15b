"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects. Timestamps are zone-less, so the session zone only
# matters while parsing text; UTC keeps parsing free of daylight-saving gaps.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "inspecta") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Applies the job settings to an existing session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and models.

    It is the folder named by `spark.checkpoint.dir`, or the session's
    checkpoint folder. Only a local session without one gets a fresh temporary
    folder; a cluster must name a shared folder, since executors cannot see a
    machine-local path.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        path = _LOCAL_WORK.get(sc.applicationId)
        if path is None:
            path = tempfile.mkdtemp(prefix="inspecta-work-")
            _LOCAL_WORK[sc.applicationId] = path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


# Temporary work folder of each local application that named none.
_LOCAL_WORK: dict[str, str] = {}
