"""Structured Streaming jobs.

Every job reads its input with ``readStream`` and writes through
``foreachBatch`` into :class:`~tessella.streaming.epochs.EpochTable` folders,
with a checkpoint location that records source progress: a restart after a
stop resumes at the first unprocessed input, and an epoch replayed after a
failure is read once. Streaming aggregations run in update mode, so each
trigger writes only the keys it changed; the current table is the newest row
per key.

The ``run_*`` functions take a streaming DataFrame and folders and run the
stream until the available input is processed (``availableNow``), so a
scheduler can start them periodically; a long-running deployment uses the
same plans with a processing-time trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import matrix as mx
from tessella.operators import relational as rel
from tessella.sources import landed as ld
from tessella.sources.sinks import stage
from tessella.streaming.epochs import EpochTable, merged_by, newest_per_key

# State of streaming aggregations lives in RocksDB, so it may exceed executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose another provider."""
    current = spark.conf.get(_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def parquet_stream(
    spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files matching ``path`` (schema from their footers unless given).

    A trigger takes all files that have arrived, or as many as one of the two limits allows, but at least one.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Run ``stream`` through ``batch_fn`` until the available input is processed.

    A stateful stream keeps its state in as many partitions as the session's
    shuffle partitions when it first starts, and every trigger touches all of
    them. ``state_partitions`` sets that number for this query only: the
    session value is swapped in while the query runs (the checkpoint keeps
    it for restarts) and restored when it ends.
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
    )
    if state_partitions is None:
        query = writer.start()
    else:
        previous = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, str(state_partitions))
        try:
            query = writer.start()
            query.awaitTermination()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, previous)
        return
    query.awaitTermination()


# Update tables are compacted into a snapshot every this many epochs.
COMPACT_EVERY = 50


def _updates_to(table: EpochTable, keys: list[str], compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """Batch function writing an update-mode epoch, compacting the table now and then."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id > 0 and epoch_id % compact_every == 0:
            table.compact(newest_per_key(keys), before_epoch=epoch_id)
        table.write(batch, epoch_id)

    return write


# --- running aggregates ---------------------------------------------------------------


def cell_sums(entries: DataFrame) -> DataFrame:
    """Streaming per-cell sums of matrix entries with non-null indices."""
    return (
        entries.where(F.col("i").isNotNull() & F.col("j").isNotNull())
        .groupBy("i", "j")
        .agg(F.sum("value").alias("value"))
    )


def run_cell_sums(
    entries: DataFrame, table_path: str, checkpoint: str, state_partitions: int | None = None
) -> DataFrame:
    """Keep per-cell sums current in ``table_path``; returns the current table."""
    table = EpochTable(entries.sparkSession, table_path)
    run_batches(cell_sums(entries), _updates_to(table, ["i", "j"]), checkpoint, "update", state_partitions)
    return table.latest(["i", "j"])


def running_mean(measurements: DataFrame) -> DataFrame:
    """Streaming mean and count of non-null values per key (null keys are one key)."""
    return measurements.groupBy("k").agg(F.avg("v").alias("mean"), F.count("v").alias("cnt"))


def run_running_mean(
    measurements: DataFrame, table_path: str, checkpoint: str, state_partitions: int | None = None
) -> DataFrame:
    """Keep each key's mean and count current in ``table_path``; returns the current table."""
    table = EpochTable(measurements.sparkSession, table_path)
    run_batches(running_mean(measurements), _updates_to(table, ["k"]), checkpoint, "update", state_partitions)
    return table.latest(["k"])


def windowed_mean(
    measurements: DataFrame, window: str = "1 hour", lateness: str = "1 hour"
) -> DataFrame:
    """Mean and count per key and event-time window.

    The watermark trails the largest ``recorded_at`` seen by ``lateness``;
    a row whose window already ended behind the watermark is dropped, and the
    window's state is released.
    """
    return (
        measurements.withWatermark("recorded_at", lateness)
        .groupBy(F.window("recorded_at", window).alias("w"), "k")
        .agg(F.avg("v").alias("mean"), F.count("v").alias("cnt"))
        .select(
            "k",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "mean",
            "cnt",
        )
    )


def run_windowed_mean(
    measurements: DataFrame,
    table_path: str,
    checkpoint: str,
    window: str = "1 hour",
    lateness: str = "1 hour",
    state_partitions: int | None = None,
) -> DataFrame:
    """Keep hourly means per key current in ``table_path``, dropping rows behind the watermark."""
    table = EpochTable(measurements.sparkSession, table_path)
    run_batches(
        windowed_mean(measurements, window, lateness),
        _updates_to(table, ["k", "window_start"]),
        checkpoint,
        "update",
        state_partitions,
    )
    return table.latest(["k", "window_start"])


# --- stream-static record join ----------------------------------------------------------


def run_employee_join(
    employees: DataFrame, departments: DataFrame, table_path: str, checkpoint: str
) -> DataFrame:
    """Join arriving employees to the static departments on the integer number.

    Appends joined rows to ``<table_path>/joined`` and employees whose number
    does not parse to ``<table_path>/set_aside``. Returns the joined rows.
    """
    spark = employees.sparkSession
    typed_departments, _ = rel.typed_records(departments, "dno")
    joined = EpochTable(spark, f"{table_path}/joined")
    set_aside = EpochTable(spark, f"{table_path}/set_aside")

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        typed, rest = rel.typed_records(batch, "dno")
        pairs = typed.join(typed_departments, "dno").select("dno", "ename", "dname", "address")
        joined.write(pairs, epoch_id)
        set_aside.write(rest, epoch_id)

    run_batches(employees, per_batch, checkpoint)
    return joined.rows().drop("epoch")


# --- incremental product against a static right matrix ---------------------------------


_MERGED_PARTS = merged_by(mx.merge_stored_parts)


def run_product_against(
    left_entries: DataFrame, n: DataFrame, table_path: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Keep ``M x N`` current in ``table_path`` as M's entries arrive.

    The product is linear in M, so each trigger appends the product parts of
    its new entries, ``dM x N``, and the current product merges all parts.
    Inside the batch function the new entries are a plain DataFrame, so the
    batch product gets pre-aggregation, balanced joins for hot inner indices
    and adaptive execution, and no state store holds the cells. N's
    per-coordinate sums are staged once per run. Parts are compacted into a
    snapshot every ``compact_every`` epochs.
    """
    summary = stage(mx.right_coordinate_sums(n), f"{table_path}/right_summary/run-{uuid.uuid4().hex}")
    return _run_parts(left_entries, lambda batch: mx.product_parts(batch, None, right_sums=summary), table_path, checkpoint, compact_every)


def run_row_totals(
    left_entries: DataFrame, n: DataFrame, table_path: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Keep the row totals of ``M x N`` current in ``table_path`` as M's entries arrive.

    N is reduced to one total per row once per run, so a trigger joins each new coordinate to one number and
    appends one mergeable total for every row that it touches; no cell of the product is formed. Returns
    ``(i, value)``.
    """
    sums = stage(mx.right_row_sums(n), f"{table_path}/right_summary/run-{uuid.uuid4().hex}")
    return _run_parts(left_entries, lambda batch: mx.row_total_parts(batch, sums), table_path, checkpoint, compact_every)


def _run_parts(
    entries: DataFrame, parts_of: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str, compact_every: int
) -> DataFrame:
    """Append each trigger's mergeable parts to ``table_path``; returns the values that all parts give."""
    table = EpochTable(entries.sparkSession, table_path)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id > 0 and epoch_id % compact_every == 0:
            table.compact(_MERGED_PARTS, before_epoch=epoch_id)
        table.write(parts_of(batch), epoch_id)

    run_batches(entries, per_batch, checkpoint)
    return mx.finish_parts(table.view(_MERGED_PARTS))


# --- landed matrix lines ----------------------------------------------------------------


def _new_first_deliveries(batch: DataFrame, paths: EpochTable, epoch_id: int) -> DataFrame:
    """Lines of the first delivery of each path not processed by an earlier epoch."""
    first = batch.groupBy("path").agg(F.min("landed_at").alias("landed_at"))
    if paths.exists():
        first = first.join(paths.rows(before_epoch=epoch_id).select("path"), "path", "left_anti")
    return first


def run_ingest_lines(landed: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Parse landed lines into typed entries as they arrive.

    Each path is processed once, at its first delivery; later deliveries of
    it are ignored. A delivery is expected to arrive whole within one
    trigger (one file). Well-formed lines are appended to
    ``<table_path>/entries``, malformed ones to ``<table_path>/quarantine``,
    and processed paths to ``<table_path>/paths``. Returns the entries.
    """
    spark = landed.sparkSession
    entries = EpochTable(spark, f"{table_path}/entries")
    quarantined = EpochTable(spark, f"{table_path}/quarantine")
    paths = EpochTable(spark, f"{table_path}/paths")

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        first = _new_first_deliveries(batch, paths, epoch_id)
        checked = ld.validate(batch.join(first, ld.DELIVERY, "left_semi"))
        run = f"r{uuid.uuid4().hex}"
        entries.write(ld.typed_entries(checked), epoch_id, run)
        quarantined.write(ld.quarantine(checked), epoch_id, run)
        paths.write(first, epoch_id, run)
        batch.unpersist()

    run_batches(landed, per_batch, checkpoint)
    return entries.rows().drop("epoch")


# Buckets of the inner index that lay out the entries of the lines product.
INNER_BUCKETS = 16


def _inner_bucket(inner, buckets: int = INNER_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(inner), F.lit(buckets)).cast("int")


def _inner_keys(entries: DataFrame, column: str, as_name: str, buckets: int = INNER_BUCKETS) -> DataFrame:
    """The distinct inner indices of ``entries`` (in ``column``), named ``as_name``, with their bucket."""
    keys = entries.select(F.col(column).alias(as_name)).distinct()
    return keys.withColumn("bucket", _inner_bucket(F.col(as_name), buckets))


def run_lines_product(
    landed: DataFrame, table_path: str, checkpoint: str, inner_buckets: int = INNER_BUCKETS
) -> DataFrame:
    """Keep the sparse product of all accepted deliveries current as files land.

    Each path is processed once, at its first delivery; a delivery holding a
    malformed line is rejected whole and listed in ``<table_path>/rejected``.
    Accepted entries are appended to ``<table_path>/entries``. For new
    entries ``dM``, ``dN`` and the entries ``M``, ``N`` of earlier triggers,
    the product grows by ``dM x (N + dN) + M x dN``; those increments are
    appended to ``<table_path>/product`` as mergeable cell parts, and the
    current product merges them. Entries are laid out by matrix and
    ``inner_buckets`` hash buckets of the inner index, so a trigger reads only
    the earlier entries in buckets its new entries touch (more buckets prune
    more as history grows, at the cost of more files per trigger). Returns
    the current product.
    """
    spark = landed.sparkSession
    rejected = EpochTable(spark, f"{table_path}/rejected")
    paths = EpochTable(spark, f"{table_path}/paths")
    product = EpochTable(spark, f"{table_path}/product")

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id > 0 and epoch_id % COMPACT_EVERY == 0:
            product.compact(_MERGED_PARTS, before_epoch=epoch_id)
        batch = batch.persist()
        run = f"r{uuid.uuid4().hex}"
        first = _new_first_deliveries(batch, paths, epoch_id)
        checked = ld.validate(batch.join(first, ld.DELIVERY, "left_semi"))
        accepted, refused = ld.accepted_only(checked)
        # The new entries are written first, laid out by matrix and inner-index
        # bucket, and read back for the product, so the increment starts from
        # files rather than a recomputed plan.
        typed = ld.typed_entries(accepted)
        inner = F.when(F.col("matrix") == "m", F.col("j")).otherwise(F.col("i"))
        laid_out = typed.withColumn("bucket", _inner_bucket(inner, inner_buckets))
        entries = EpochTable(spark, f"{table_path}/entries", laid_out.schema)
        entries.write_uncommitted(laid_out, epoch_id, run, ["matrix", "bucket"])
        new_entries = entries.read_run(epoch_id, run)
        d_m, d_n = ld.split_matrices(new_entries)
        if entries.exists():
            old = entries.rows(before_epoch=epoch_id)
            # Earlier entries matter only where they meet this batch's inner
            # indices; joining on the bucket folder column as well lets dynamic
            # partition pruning skip the files of other buckets.
            m_keys = _inner_keys(d_m, "j", "i", inner_buckets)
            n_keys = _inner_keys(d_n, "i", "j", inner_buckets)
            n_old = old.where(F.col("matrix") == "n").join(m_keys, ["bucket", "i"], "left_semi")
            m_old = old.where(F.col("matrix") == "m").join(n_keys, ["bucket", "j"], "left_semi")
            columns = ["i", "j", "value"]
            increment = mx.product_parts(d_m, n_old.select(*columns).unionByName(d_n)).unionByName(
                mx.product_parts(m_old.select(*columns), d_n)
            )
        else:
            increment = mx.product_parts(d_m, d_n)
        for table, rows in (
            (product, increment),
            (rejected, refused),
            (paths, first),
        ):
            table.write_uncommitted(rows, epoch_id, run)
        for table in (product, entries, rejected, paths):
            table.commit(epoch_id, run)
        batch.unpersist()

    run_batches(landed, per_batch, checkpoint)
    return mx.finish_parts(product.view(_MERGED_PARTS))
