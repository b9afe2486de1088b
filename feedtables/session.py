"""Session conventions shared by every job.

All clock arithmetic in this library is stated in UTC, so jobs pin the session time zone. Jobs that write
(tables, rejects, stream checkpoints, landings) write under the cluster's shared checkpoint folder, read from
the session's ``spark.checkpoint.dir``; they never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; timestamp_ntz outputs are UTC wall clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (as resolved by the SparkContext)."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return found.rstrip("/")


def run_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job: ``<shared>/feedtables/<name>/run=<id>``."""
    return f"{shared_dir(spark)}/feedtables/{name}/run={run_id or uuid.uuid4().hex}"
