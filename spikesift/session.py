"""Spark session settings for the jobs, and the shared folder they write working tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on: adaptive execution for partition coalescing, runtime broadcast
# decisions and skewed-join splitting; ANSI arithmetic so an overflow fails instead of wrapping.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "spikesift", **conf) -> SparkSession:
    """Creates (or returns) a session with the recommended settings plus any overrides."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for working tables: the session's ``spark.checkpoint.dir``.

    Jobs that must cut lineage or write intermediate tables put them here; the setting names a
    folder every executor can reach, unlike a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for working tables")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's tables."""
    return f"{shared_dir(spark)}/spikesift/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Writes the rows to a new table in the cluster's shared folder and reads them back.

    This cuts the lineage: a lost executor costs a reread of the table and not the work behind it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
