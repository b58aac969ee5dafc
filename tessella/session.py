"""Where jobs keep intermediate and output folders.

Jobs that stage data, cut lineage or keep streaming progress need a folder that
every executor and the driver can reach. On a cluster that is the shared folder
named by ``spark.checkpoint.dir``; this module reads it from the session and
never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job that must survive executor loss
    cannot keep its state on one machine's disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) reachable from every executor"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder, unique per call."""
    return f"{shared_dir(spark)}/tessella/{name}-{uuid.uuid4().hex[:12]}"
