"""Session helpers: a recommended SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pricewise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the settings the jobs assume (UTC time zone, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables, fitted models or stream progress
    put them below this folder, so every executor can reach them and they
    survive the loss of any single machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/pricewise/{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it.

    Used where one derived table feeds both a fit and its application: the
    second pass reads the small checkpoint instead of rescanning and
    re-aggregating the raw tables, and the lineage is cut so a lost executor
    recomputes nothing upstream.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
