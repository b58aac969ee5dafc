"""Web archives: writing records, and reading them back by verified boundaries.

An archive is a chain: each record's header tells its length, and so where the next one
starts. Readers that split a file look for the magic line instead, but page content may hold
that line too, even a whole record. So every task emits its candidates, each with the offset
of its successor, and only candidates that the chain reaches from the start of the file are records.

Following a chain record by record would take as many steps as there are records. Candidates
that directly follow each other form runs, and pointers between runs are doubled in each
round, so ordinary files need none and others few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.llm.text import bind
from tessella.session import fresh_folder
from tessella.sources.sinks import stage

MAGIC = "WARC/1.1\r\n"
LINE, END = "\r\n", "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as archives write it."""
    digits = F.sha1(data)
    # Five hexadecimal digits are four base32 digits.
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write one record per page to new archives in the folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html counts as empty, a null url is left
    out, other columns are ignored. Of pages with equal content of at least ``least_bytes`` bytes,
    the one with the largest id is a response, the others are revisits that refer to it.
    Pages that share an id are written each. Rows without an id are left out.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.where("page_id is not null").select(
        "page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), html.alias("html"),
        F.octet_length(html).alias("bytes"), base32_sha1(html.cast("binary")).alias("digest"),
    )
    # Only content that occurs again needs a reference. The list is written first, so Spark knows
    # its size and moves the pages only when it is too long to send around.
    repeated = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")
    )
    latest = stage(repeated.where("_n > 1").drop("_n"), fresh_folder(pages.sparkSession, "repeated-pages"))
    linked = rows.join(latest, "digest", "left")
    revisit = F.col("refers_to") > F.col("page_id")
    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("bytes").cast("string"), F.lit(END)
    )

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    head = F.concat_ws(
        LINE,
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}{LINE}WARC-Refers-To: "), name("refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(answer) + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string")),
    )
    record = F.concat(F.lit(MAGIC), head, F.lit(END), answer, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    # The line separator of the text writer is what ends a record.
    linked.select(record.alias("value")).write.mode("errorifexists").option("lineSep", END).text(path)


def _field(head: Column, name: str) -> Column:
    value = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t\r]*$", 1)
    return F.when(value != "", value)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place behind a magic line: file, block of the file, position and text up to the next one."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("text"),
    )


def _text_key() -> Column:
    """What tells the texts of a file apart, however the file is split between tasks."""
    return F.struct(F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("long"), F.hash("text").alias("short"))


def _parsed(candidates: DataFrame) -> DataFrame:
    """Header fields and payload facts of candidates, as far as their own text goes."""
    at = F.instr("text", END)
    head = F.when(at > 0, F.left(F.col("text"), at - 1)).otherwise(F.lit(""))

    def facts(head: Column) -> Column:
        body = F.when(at > 0, F.substring("text", at + 4, F.length("text"))).otherwise(F.lit(""))
        length = _field(head, "Content-Length").try_cast("bigint")

        def inside(body: Column) -> Column:
            # Without the line breaks that end a record, the body must have exactly the length told.
            content = F.when(F.octet_length(body) == length + 4, F.left(body, F.length(body) - 4)).otherwise(
                F.when(F.octet_length(body) == length, body)
            )
            return bind(content, lambda content: bind(F.instr(content, END), lambda cut: F.struct(
                _field(F.left(content, cut - 1), "Content-Length").try_cast("bigint").alias("told_bytes"),
                F.octet_length(F.substring(content, cut + 4, F.length(content))).cast("bigint").alias("payload_bytes"),
                base32_sha1(F.substring(content, cut + 4, F.length(content)).cast("binary")).alias("computed"),
            )))

        return F.struct(
            (F.octet_length(head) + 4 + length).alias("reach"), _field(head, "WARC-Type").alias("record_type"),
            F.regexp_extract(head, r"WARC-Record-ID: <urn:page:(-?\d+)>", 1).try_cast("bigint").alias("page_id"),
            F.regexp_extract(head, r"WARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("bigint").alias("refers_to"),
            F.regexp_extract(head, r"WARC-Payload-Digest: sha1:(\w+)", 1).alias("told_digest"), bind(body, inside).alias("content"),
        )

    size = F.octet_length("text").cast("bigint").alias("size")
    return candidates.select("file", "block", "place", size, _text_key().alias("key"), bind(head, facts).alias("_f")).select(
        "file", "block", "place", "size", "key", "_f.*"
    ).select("*", "content.*").drop("content")


def record_offsets(found: DataFrame) -> DataFrame:
    """Add to candidates ``offset``, behind their magic line, and ``successor``, where the next record's would be.

    A block's texts are summed in order, and blocks follow each other in a file, so the
    windows never hold more than one block's rows or one row per block.
    """
    length = F.col("size") + len(MAGIC)
    inside = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.groupBy("file", "block").agg(F.sum(length).alias("_bytes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_start"))
    placed = found.withColumn("_before", F.coalesce(F.sum(length).over(inside), F.lit(0))).join(starts, ["file", "block"])
    offset = F.col("_start") + F.col("_before")
    # Behind the content come the four bytes that end a record and the next magic line.
    return placed.withColumns({"offset": offset, "successor": offset + F.col("reach") + 4 + len(MAGIC)}).drop("_before", "_start")


def reachable(candidates: DataFrame) -> DataFrame:
    """The candidates that the chain from the start of their file visits.

    ``candidates`` has ``file``, ``offset`` and ``successor``. The first offset of a file is where
    its first magic line ends; text before that makes the file no archive.
    """
    spark = candidates.sparkSession
    order = Window.partitionBy("file").orderBy("offset")
    broken = F.coalesce(F.lag("successor").over(order) != F.col("offset"), F.lit(True))
    runs = stage(
        candidates.withColumn("_new", broken.cast("int")).withColumn("run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_new"),
        fresh_folder(spark, "record-runs"),
    )
    ends = runs.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("offset"))
    jumps = ends.join(runs.select("file", "offset", F.col("run").alias("to")), ["file", "offset"]).select(
        "file", "run", "to", F.col("offset").alias("entry")
    )
    jumps = stage(jumps, fresh_folder(spark, "record-jumps"))
    visited = runs.where(F.col("offset") == len(MAGIC)).select("file", "run", F.col("offset").alias("entry"))
    while not jumps.isEmpty():
        ahead = visited.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        visited = stage(visited.unionByName(ahead).distinct(), fresh_folder(spark, "visited-runs"))
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("_to"), F.col("entry").alias("_entry"))
        jumps = stage(
            jumps.join(onward, ["file", "to"]).select("file", "run", F.col("_to").alias("to"), F.col("_entry").alias("entry")),
            fresh_folder(spark, "record-jumps"),
        )
    return runs.join(visited, ["file", "run"]).where("offset >= entry").drop("run", "entry")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of every record.

    Size and digest of responses are computed from the payload, those of revisits are what their
    headers tell. Payloads that contain magic lines are put together again from their pieces, and
    a piece that is gone by then fails the job.
    """
    found = _parsed(_candidates(spark, path))
    # The text before a file's first magic line is empty and no candidate.
    placed = stage(record_offsets(found), fresh_folder(spark, "record-candidates"))
    records = stage(
        reachable(placed.where(F.col("offset") > 0)).withColumn("whole", F.col("payload_bytes").isNotNull()), fresh_folder(spark, "records")
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisit = F.col("record_type") == "revisit"
    whole = records.where("whole").select(
        "page_id", F.when(revisit, F.col("told_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("told_digest")).otherwise(F.col("computed")).alias("payload_digest"), "record_type", "refers_to",
    )
    split = records.where(~F.col("whole"))
    if split.isEmpty():
        return whole.select(*columns)
    # Each candidate belongs to the last record that starts at or before it.
    heads = records.select("file", "offset", F.struct(F.col("offset").alias("start"), "whole").alias("_record"))
    owner = F.last("_record", ignorenulls=True).over(Window.partitionBy("file").orderBy("offset"))
    pieces = placed.join(heads, ["file", "offset"], "left").withColumn("_record", owner).where(~F.col("_record.whole"))
    pieces = pieces.select("file", "key", "offset", "_record.start")
    # The second read may split the files in another way, so pieces find their texts by content. Equal texts serve alike.
    texts = _candidates(spark, path).select("file", _text_key().alias("key"), "text").join(pieces, ["file", "key"], "left_semi")
    texts = texts.groupBy("file", "key").agg(F.first("text").alias("text"))
    text = F.coalesce("text", F.raise_error(F.concat(F.lit("an archive changed while it was read: "), F.col("file"))).cast("string"))
    joined = pieces.join(texts, ["file", "key"], "left").groupBy("file", "start").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", text.alias("text")))), lambda p: p["text"]), MAGIC).alias("text")
    )
    again = _parsed(joined.select("file", F.lit(0).alias("block"), F.lit(0).alias("place"), "text"))
    return whole.select(*columns).unionByName(
        again.select("page_id", "payload_bytes", F.col("computed").alias("payload_digest"), "record_type", "refers_to")
    )
