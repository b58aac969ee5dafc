"""An append-only table of micro-batch outputs with exactly-once reads.

Structured Streaming's ``foreachBatch`` may call the batch function again for
the same epoch after a restart. Each call writes its rows under
``data/epoch=<e>/run=<r>`` with a run id of its own, then a one-row marker
under ``commits/epoch=<e>/run=<r>``. Readers keep, for each epoch, the rows
of one committed run (the smallest run id), so a replayed epoch is counted
once, a half-written run is never read, and nothing is ever deleted or
overwritten.

Two views of the table:

* :meth:`EpochTable.rows`   every committed row (append outputs);
* :meth:`EpochTable.latest` per key, the row of the newest epoch (update
  outputs of streaming aggregations: each epoch carries the new state of the
  keys it changed).

A long-running table is compacted with :meth:`EpochTable.compact`: its
current form over all epochs before a given one (the newest row per key, or
the merge of mergeable parts) is written as a committed snapshot, and reads
start from the newest snapshot instead of every epoch since the stream began.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


Combine = Callable[[DataFrame], DataFrame]


def newest_per_key(keys: list[str]) -> Combine:
    """Combine keeping, per key, the row of the newest epoch (update outputs)."""

    def combine(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "epoch"]
        newest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values, F.col("epoch")), F.col("epoch")).alias("_row")
        )
        return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values + ["epoch"]])

    return combine


def merged_by(merge: Callable[[DataFrame], DataFrame]) -> Combine:
    """Combine for tables of mergeable parts: ``merge`` folds parts of the same key."""

    def combine(rows: DataFrame) -> DataFrame:
        return merge(rows.drop("epoch")).withColumn("epoch", F.lit(0))

    return combine


class EpochTable:
    """A folder of per-epoch outputs; see the module documentation.

    Tables written in partition folders need ``schema``: an epoch without rows
    then leaves no file from which readers could take it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _read(self, path: str, *folders: T.StructField) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(T.StructType([*self.schema.fields, *folders]))
        return reader.parquet(path)

    def write(self, batch: DataFrame, epoch_id: int, run: str | None = None) -> str:
        """Write one epoch's rows and then its commit marker; returns the run id."""
        run = run or f"r{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(f"{self.path}/data/epoch={epoch_id}/run={run}")
        self.commit(epoch_id, run)
        return run

    def write_uncommitted(
        self, batch: DataFrame, epoch_id: int, run: str, partition_by: list[str] | None = None
    ) -> None:
        """Write rows that only become visible with a later :meth:`commit` of the same run.

        ``partition_by`` lays the rows out in folders by those columns, so
        readers filtering or joining on them can skip files.
        """
        writer = batch.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/data/epoch={epoch_id}/run={run}")

    def read_run(self, epoch_id: int, run: str) -> DataFrame:
        """The rows one run wrote for one epoch, committed or not (for the writer itself)."""
        return self._read(f"{self.path}/data/epoch={epoch_id}/run={run}")

    def commit(self, epoch_id: int, run: str) -> None:
        """Make one run of one epoch visible to readers."""
        marker = self.spark.range(1).select(F.lit(run).alias("committed_run"))
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.path}/commits/epoch={epoch_id}/run={run}"
        )

    def _committed_runs(self) -> DataFrame:
        commits = self.spark.read.parquet(f"{self.path}/commits")
        return commits.groupBy("epoch").agg(F.min("run").alias("run"))

    def rows(self, before_epoch: int | None = None) -> DataFrame:
        """Every row of one committed run per epoch, with its ``epoch`` column.

        ``before_epoch`` limits the view to earlier epochs, which is what a
        batch function sees as the state left by the batches before it.
        """
        chosen = self._committed_runs()
        folders = T.StructField("epoch", T.IntegerType()), T.StructField("run", T.StringType())
        data = self._read(f"{self.path}/data", *folders)
        if before_epoch is not None:
            chosen = chosen.where(F.col("epoch") < before_epoch)
            data = data.where(F.col("epoch") < before_epoch)
        return data.join(chosen, ["epoch", "run"], "left_semi").drop("run")

    def _newest_snapshot(self, before_epoch: int | None = None) -> tuple[int, DataFrame] | None:
        """The committed snapshot covering the most epochs (below ``before_epoch``)."""
        try:
            commits = self.spark.read.option("recursiveFileLookup", "true").parquet(
                f"{self.path}/snapshot_commits"
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        if before_epoch is not None:
            commits = commits.where(F.col("upto") < before_epoch)
        chosen = commits.groupBy("upto").agg(F.min("run").alias("run")).orderBy(F.col("upto").desc()).first()
        if chosen is None:
            return None
        upto, run = chosen["upto"], chosen["run"]
        return upto, self.spark.read.parquet(f"{self.path}/snapshots/upto={upto}/run={run}")

    def view(self, combine: Combine, before_epoch: int | None = None) -> DataFrame:
        """``combine`` applied to the newest snapshot plus the committed epochs after it.

        ``combine`` maps rows carrying an ``epoch`` column to the table's
        current form, also carrying ``epoch``; it must give the same result
        when part of its input has already been combined (as a snapshot is).
        """
        committed = self.rows(before_epoch)
        snapshot = self._newest_snapshot(before_epoch)
        if snapshot is not None:
            upto, base = snapshot
            committed = base.unionByName(committed.where(F.col("epoch") > upto))
        return combine(committed)

    def latest(self, keys: list[str], before_epoch: int | None = None) -> DataFrame:
        """Per key (nulls form one key), the row written by the newest epoch."""
        return self.view(newest_per_key(keys), before_epoch).drop("epoch")

    def compact(self, combine: Combine, before_epoch: int, run: str | None = None) -> None:
        """Snapshot ``view(combine)`` over the committed epochs before ``before_epoch``.

        Later epochs still apply on top of the snapshot; writing it again
        after a replay only adds an equal snapshot.
        """
        run = run or f"r{uuid.uuid4().hex}"
        upto = before_epoch - 1
        current = self.view(combine, before_epoch)
        current.write.mode("errorifexists").parquet(f"{self.path}/snapshots/upto={upto}/run={run}")
        marker = self.spark.range(1).select(F.lit(upto).alias("upto"), F.lit(run).alias("run"))
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.path}/snapshot_commits/{upto:012d}-{run}"
        )

    def exists(self) -> bool:
        """Whether any epoch has been committed yet."""
        try:
            self.spark.read.parquet(f"{self.path}/commits")
            return True
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
