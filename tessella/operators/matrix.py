"""Operators on sparse matrices stored as coordinate entries ``(i, j, value)``.

Conventions shared by every operator:

* a missing cell is zero; a stored ``0.0`` is a real entry and is kept;
* entries with a null index take no part in products or cell sums;
* null values are skipped by sums, and a cell whose every product is null has
  a null value (SQL ``SUM`` rules);
* repeated coordinates add up, every copy counts;
* indices are 64-bit and may be negative.

The product pre-aggregates both inputs per coordinate before joining. Because
multiplication distributes over addition, ``sum(a) * sum(b)`` over the copies of
``(i, k)`` and ``(k, j)`` equals the sum over every pair of copies, so the join
never multiplies a group of copies out, and the map-side partial aggregation
collapses even a coordinate repeated millions of times before it is shuffled.
Next to each finite sum the groups carry a bitmask of the value classes they
hold (signs, zero, infinities, NaN), so NaN and infinite results come out
exactly as a pair-by-pair sum would give them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.operators.skew import DEFAULT_PAIRS_PER_TASK, SUMS_PER_TASK, TASK, balanced_join, grid_parts, numbered_pairs, tasks_for
from tessella.session import fresh_folder
from tessella.sources.sinks import in_order, stage

MATRIX_SCHEMA = T.StructType(
    [
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def from_entries(spark: SparkSession, triples) -> DataFrame:
    """A small matrix from in-program ``(i, j, value)`` triples."""
    rows = [(int(i), int(j), None if v is None else float(v)) for i, j, v in triples]
    return spark.createDataFrame(rows, MATRIX_SCHEMA)


def transpose(m: DataFrame) -> DataFrame:
    """Swap row and column index of every entry; nulls and copies are kept."""
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def sum_cells(m: DataFrame) -> DataFrame:
    """One row per distinct non-null ``(i, j)``: the sum of its values.

    The aggregation runs partially on the map side, so a coordinate repeated
    many times is collapsed before the shuffle.
    """
    return (
        m.where(F.col("i").isNotNull() & F.col("j").isNotNull())
        .groupBy("i", "j")
        .agg(F.sum("value").alias("value"))
    )


def clip(m: DataFrame, n_rows: int, n_cols: int) -> DataFrame:
    """Entries with ``0 <= i < n_rows`` and ``0 <= j < n_cols``; null indices are out.

    A plain filter, so it is pushed into the scan of a Parquet table.
    """
    return m.where(
        F.col("i").between(0, n_rows - 1) & F.col("j").between(0, n_cols - 1)
    )


def replicate(m: DataFrame, copies: int, name: str = "k") -> DataFrame:
    """Each entry once per copy number ``0 .. copies-1`` in a new column ``name``."""
    if copies <= 0:
        return m.where(F.lit(False)).withColumn(name, F.lit(None).cast("bigint"))
    numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))
    return m.withColumn(name, F.explode(numbers))


# Value classes tracked next to each pre-aggregated sum, as bits of an int:
# positive finite, negative finite, zero, +Infinity, -Infinity, NaN. Summing
# copies first is exact for finite values, but a non-finite value times the
# sum of its partners is not the sum of the products (inf * (2 + -3) is -inf,
# inf * 2 + inf * -3 is NaN), so the classes present on each side decide the
# non-finite outcome while the finite sums give the rest.
POSITIVE, NEGATIVE, ZERO, PLUS_INFINITY, MINUS_INFINITY, NAN = 1, 2, 4, 8, 16, 32
_POS, _NEG, _ZERO, _PINF, _NINF, _NAN = POSITIVE, NEGATIVE, ZERO, PLUS_INFINITY, MINUS_INFINITY, NAN


def value_class(value) -> Column:
    """The class bit of a value: positive, negative, zero, +Infinity, -Infinity, NaN; 0 for null."""
    return (
        F.when(value.isNull(), F.lit(0))
        .when(F.isnan(value), F.lit(_NAN))
        .when(value == float("inf"), F.lit(_PINF))
        .when(value == float("-inf"), F.lit(_NINF))
        .when(value > 0, F.lit(_POS))
        .when(value < 0, F.lit(_NEG))
        .otherwise(F.lit(_ZERO))
    )


def finite_value(value) -> Column:
    """The value when finite, otherwise null."""
    return F.when(
        ~F.isnan(value) & (F.abs(value) != float("inf")), value
    )


def value_summary(value: str, total: str, classes: str) -> list:
    """Aggregates of one side's group: sum of finite values and the classes present."""
    v = F.col(value)
    return [F.sum(finite_value(v)).alias(total), F.bit_or(value_class(v)).alias(classes)]


def _has(mask: str, bits: int) -> Column:
    return F.col(mask).bitwiseAND(F.lit(bits)) != 0


def _pair_flags(ma: str, mb: str) -> dict:
    """Per pair of groups: whether some product is NaN, +Infinity, -Infinity, non-null.

    The infinity and NaN tests sit behind one check for any special class,
    and ``&`` short-circuits, so all-finite pairs pay for a single test.
    """
    special = _has(ma, _PINF | _NINF | _NAN) | _has(mb, _PINF | _NINF | _NAN)
    inf_a, inf_b = _has(ma, _PINF | _NINF), _has(mb, _PINF | _NINF)
    # A NaN only reaches a product when the other side holds a non-null value.
    nan = special & (
        (_has(ma, _NAN) & (F.col(mb) != 0)) | (_has(mb, _NAN) & (F.col(ma) != 0))
        | (inf_a & _has(mb, _ZERO)) | (_has(ma, _ZERO) & inf_b)
    )
    pos_b, neg_b = _has(mb, _POS | _PINF), _has(mb, _NEG | _NINF)
    pinf = special & (
        (_has(ma, _PINF) & pos_b) | (_has(ma, _NINF) & neg_b)
        | (_has(ma, _POS) & _has(mb, _PINF)) | (_has(ma, _NEG) & _has(mb, _NINF))
    )
    ninf = special & (
        (_has(ma, _PINF) & neg_b) | (_has(ma, _NINF) & pos_b)
        | (_has(ma, _POS) & _has(mb, _NINF)) | (_has(ma, _NEG) & _has(mb, _PINF))
    )
    nonnull = (F.col(ma) != 0) & (F.col(mb) != 0)
    return {"nan": nan, "pinf": pinf, "ninf": ninf, "nonnull": nonnull}


def product_sum(ta: str, ma: str, tb: str, mb: str) -> list:
    """Aggregates over pairs of groups giving ``sum(a * b)`` over all underlying pairs.

    Null products are skipped (null when all are); NaN and infinities come
    out as a pairwise sum would give them. Returns the aggregate columns
    ``_finite, _nan, _pinf, _ninf, _nonnull``; finish with :func:`product_value`.
    """
    flags = _pair_flags(ma, mb)
    return [
        F.sum(F.col(ta) * F.col(tb)).alias("_finite"),
        F.bool_or(flags["nan"]).alias("_nan"),
        F.bool_or(flags["pinf"]).alias("_pinf"),
        F.bool_or(flags["ninf"]).alias("_ninf"),
        F.bool_or(flags["nonnull"]).alias("_nonnull"),
    ]


def product_value(name: str = "value") -> Column:
    """The cell value from the aggregates of :func:`product_sum`."""
    return (
        F.when(~F.col("_nonnull"), F.lit(None).cast("double"))
        .when(F.col("_nan") | (F.col("_pinf") & F.col("_ninf")), F.lit(float("nan")))
        .when(F.col("_pinf"), F.lit(float("inf")))
        .when(F.col("_ninf"), F.lit(float("-inf")))
        .otherwise(F.coalesce(F.col("_finite"), F.lit(0.0)))
        .alias(name)
    )


def left_coordinate_sums(m: DataFrame) -> DataFrame:
    """M's entries as ``(i, k, ta, ma)``: copies of a coordinate summarised."""
    return (
        m.where(F.col("i").isNotNull() & F.col("j").isNotNull())
        .groupBy(F.col("i"), F.col("j").alias("k"))
        .agg(*value_summary("value", "ta", "ma"))
    )


def right_coordinate_sums(n: DataFrame) -> DataFrame:
    """N's entries as ``(k, j, tb, mb)``: copies of a coordinate summarised."""
    return (
        n.where(F.col("i").isNotNull() & F.col("j").isNotNull())
        .groupBy(F.col("i").alias("k"), F.col("j"))
        .agg(*value_summary("value", "tb", "mb"))
    )


def product_parts(
    m: DataFrame,
    n: DataFrame | None,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    right_sums: DataFrame | None = None,
) -> DataFrame:
    """Per reached cell, the mergeable aggregates of ``M x N``:
    ``(i, j, _finite, _nan, _pinf, _ninf, _nonnull)``.

    Parts of the product computed from disjoint pieces of M or N (for example
    the increments of a stream) merge with :func:`merge_parts`; the cell
    values come from :func:`finish_parts`. ``right_sums`` may give N's
    per-coordinate sums (:func:`right_coordinate_sums`) computed beforehand,
    in place of ``n``.

    There may be nearly as many cells as pairs, so they are summed by as many tasks as the pairs need.
    """
    parts, tasks = _parts_where_paired(m, n, pairs_per_task, right_sums)
    return parts if tasks is None else merge_parts(parts.repartition(tasks, "i", "j"))


def _parts_where_paired(
    m: DataFrame, n: DataFrame | None, pairs_per_task: int, right_sums: DataFrame | None = None
) -> tuple[DataFrame, int | None]:
    """:func:`product_parts` and the number of tasks that the pairs need, None if one can make them all.

    With several tasks each sums only its own pairs, so one row for each of its cells is left to move and merge.
    """
    a = left_coordinate_sums(m)
    b = right_sums if right_sums is not None else right_coordinate_sums(n)
    pairs, tasks = numbered_pairs(a, b, "k", ["i"], ["j"], pairs_per_task)
    sums = product_sum("ta", "ma", "tb", "mb")
    if tasks is None:
        return pairs.groupBy("i", "j").agg(*sums), None
    return pairs.groupBy("i", "j", TASK).agg(*sums).drop(TASK), tasks


def merge_stored_parts(parts: DataFrame, parts_per_task: int = SUMS_PER_TASK) -> DataFrame:
    """:func:`merge_parts` for parts read from files: they are counted, and merged by as many tasks as they need."""
    tasks = tasks_for(parts.sparkSession, parts.count(), parts_per_task)
    keys = [c for c in ("i", "j") if c in parts.columns]
    return merge_parts(parts if tasks is None else parts.repartition(tasks, *keys))


def _part_keys(parts: DataFrame) -> list[str]:
    return [c for c in ("i", "j", TASK) if c in parts.columns]


def merge_parts(parts: DataFrame) -> DataFrame:
    """Combine parts of the same cells or rows (a union of :func:`product_parts` or :func:`row_total_parts`)."""
    return parts.groupBy(*_part_keys(parts)).agg(
        F.sum("_finite").alias("_finite"),
        *[F.bool_or(c).alias(c) for c in ("_nan", "_pinf", "_ninf", "_nonnull")],
    )


def finish_parts(parts: DataFrame) -> DataFrame:
    """Values of cells ``(i, j, value)`` or rows ``(i, value)`` from merged parts."""
    return parts.select(*_part_keys(parts), product_value())


def multiply(
    m: DataFrame,
    n: DataFrame,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
) -> DataFrame:
    """Sparse product ``M x N``: one row per cell reached by at least one pair.

    ``value`` is the sum of ``a * b`` over all pairs of an M entry ``(i, k, a)``
    and an N entry ``(k, j, b)``. Zero sums are kept; cells no pair reaches are
    absent; inner indices on one side only contribute nothing.
    """
    return finish_parts(product_parts(m, n, pairs_per_task))


def numbered_cells(m: DataFrame, n: DataFrame, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> tuple[DataFrame, int | None]:
    """The cells of :func:`multiply` and the number of tasks that sum them, None if one can sum them all.

    With several tasks the column ``_task`` tells where a cell is summed. Grouping by it and others moves no cell.
    """
    parts, tasks = _parts_where_paired(m, n, pairs_per_task)
    if tasks is not None:
        task = F.pmod(F.xxhash64("i", "j"), F.lit(tasks)).cast("int")
        parts = merge_parts(parts.withColumn(TASK, task).repartitionById(tasks, TASK))
    return finish_parts(parts), tasks


def partial_products(
    m: DataFrame,
    n: DataFrame,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
) -> DataFrame:
    """Every matching pair, unsummed: ``(i, k, j, a * b)``; copies pair again."""
    left = m.where(F.col("i").isNotNull() & F.col("j").isNotNull()).select(
        "i", F.col("j").alias("k"), F.col("value").alias("a")
    )
    right = n.where(F.col("i").isNotNull() & F.col("j").isNotNull()).select(
        F.col("i").alias("k"), "j", F.col("value").alias("b")
    )
    pairs = balanced_join(
        left, right, "k", ["i", "a"], ["j", "b"], pairs_per_task
    )
    return pairs.select("i", "k", "j", (F.col("a") * F.col("b")).alias("value"))


def gram(n: DataFrame, nulls_as_zero: bool = False, **join_options) -> DataFrame:
    """``N^T x N``: cell ``(p, q)`` sums ``a * b`` over rows ``(k, p, a)``, ``(k, q, b)``.

    With ``nulls_as_zero`` a null value counts as ``0.0``, so a cell reached
    only by null values holds ``0.0`` instead of null.
    """
    if nulls_as_zero:
        n = n.withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))
    return multiply(transpose(n), n, **join_options)


def right_row_sums(n: DataFrame) -> DataFrame:
    """N's rows as ``(k, tb, mb)``: all entries of a row summarised."""
    return (
        n.where(F.col("i").isNotNull() & F.col("j").isNotNull())
        .groupBy(F.col("i").alias("k"))
        .agg(*value_summary("value", "tb", "mb"))
    )


def row_total_parts(m: DataFrame, row_sums: DataFrame) -> DataFrame:
    """Per reached row, the mergeable aggregates of its total, from N's :func:`right_row_sums`."""
    return left_coordinate_sums(m).join(row_sums, "k").groupBy("i").agg(*product_sum("ta", "ma", "tb", "mb"))


def row_totals(m: DataFrame, n: DataFrame) -> DataFrame:
    """Row sums of ``M x N`` without forming the product.

    ``sum_j (M N)[i, j] = sum_k M[i, k] * (sum_j N[k, j])``: N is reduced to one
    total per row ``k`` first, so the join produces one row per M coordinate
    instead of one per pair. A row exists when it has at least one pair; its
    value is null when every product in it is null.
    """
    return finish_parts(row_total_parts(m, right_row_sums(n)))


def multiply_vector(m: DataFrame, x: DataFrame) -> DataFrame:
    """``M x`` as ``(i, value)`` for a vector ``x`` of ``(j, value)`` with one row per index.

    A row exists when one of its entries meets an entry of the vector. The vector is a matrix
    with a single column, so nulls, NaN and infinities follow :func:`row_totals`.
    """
    return row_totals(m, x.select(F.col("j").alias("i"), F.lit(0).cast("bigint").alias("j"), "value"))


def skewed_inner_indices(m: DataFrame, n: DataFrame, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Inner indices whose pairs exceed one task's share, and how the product divides them.

    Copies of a coordinate count once, as they are summed before the join. ``left_salts`` and
    ``right_salts`` are the parts of M's and N's entries; every pair of parts is a task's work.
    """
    present = F.col("i").isNotNull() & F.col("j").isNotNull()
    left = m.where(present).select("i", F.col("j").alias("k")).distinct()
    right = n.where(present).select(F.col("i").alias("k"), "j").distinct()
    n_left, n_right = F.col("_n_left").cast("bigint"), F.col("_n_right").cast("bigint")
    return grid_parts(left, right, "k", pairs_per_task).select(
        "k", n_left.alias("n_left"), n_right.alias("n_right"), (n_left * n_right).alias("n_pairs"),
        F.col("_left_parts").alias("left_salts"), F.col("_right_parts").alias("right_salts"),
    )


def column_totals(m: DataFrame, n: DataFrame) -> DataFrame:
    """Column sums of ``M x N`` without forming the product.

    ``sum_i (M N)[i, j] = sum_k (sum_i M[i, k]) * N[k, j]``: M is reduced to
    one total per column ``k`` first, so the join produces one row per N
    coordinate. A column exists when it has at least one pair; its value is
    null when every product in it is null. NaN and infinities follow the
    pair-by-pair sum, as in :func:`multiply`.
    """
    col_sums = (
        m.where(F.col("i").isNotNull() & F.col("j").isNotNull())
        .groupBy(F.col("j").alias("k"))
        .agg(*value_summary("value", "ta", "ma"))
    )
    b = right_coordinate_sums(n)
    return (
        col_sums.join(b, "k")
        .groupBy("j")
        .agg(*product_sum("ta", "ma", "tb", "mb"))
        .select("j", product_value())
    )


def dot_cells(
    m: DataFrame,
    n: DataFrame,
    cells: DataFrame,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
) -> DataFrame:
    """The product's value at each requested cell ``(i, j)``, ``0.0`` where no pair meets.

    Only pairs that land on a requested cell are formed: each M coordinate is
    paired with the requested columns of its row, then joined to N on the
    inner index *and* the column. Entries with a null index or null value are
    treated as absent.
    """
    present = [F.col(c).isNotNull() for c in ("i", "j", "value")]
    m = m.where(present[0] & present[1] & present[2])
    n = n.where(present[0] & present[1] & present[2])
    targets = cells.select("i", "j").where(
        F.col("i").isNotNull() & F.col("j").isNotNull()
    ).distinct()
    a = left_coordinate_sums(m)
    b = right_coordinate_sums(n)
    aimed = balanced_join(
        a, targets, "i", ["k"], ["j"], pairs_per_task
    )
    dots = (
        aimed.join(b, ["k", "j"])
        .groupBy("i", "j")
        .agg(*product_sum("ta", "ma", "tb", "mb"))
        .select("i", "j", product_value())
    )
    return targets.join(dots, ["i", "j"], "left").select(
        "i", "j", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
    )


def multiply_filled(m: DataFrame, n: DataFrame, n_rows: int, n_cols: int, **join_options) -> DataFrame:
    """Bounded product with zeros: every in-bounds cell whose row occurs in M or
    whose column occurs in N, holding the product's value or ``0.0``.

    Entries with a null index or value are absent; negative indices are out
    of bounds. The output is at most ``n_rows * n_cols`` cells by definition.
    The grid is generated per occupied row and per occupied column with
    ``sequence``, never by a cross join.
    """
    present = F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("value").isNotNull()
    m_in = m.where(present & F.col("i").between(0, n_rows - 1))
    n_in = n.where(present & F.col("j").between(0, n_cols - 1))
    rows = m_in.select("i").distinct()
    cols = n_in.select("j").distinct()
    full_rows = rows.select(
        "i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_cols - 1).cast("bigint"))).alias("j")
    )
    # Cells of occupied columns in rows that M does not occupy: the rows are at
    # most n_rows, so the anti-join side is bounded and broadcast.
    other_rows = cols.select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_rows - 1).cast("bigint"))).alias("i"),
        "j",
    ).join(F.broadcast(rows), "i", "left_anti")
    grid = full_rows.unionByName(other_rows)
    product = multiply(m_in, n_in, **join_options)
    return grid.join(product, ["i", "j"], "left").select(
        "i", "j", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
    )


def number_cells(cells: DataFrame, cells_per_task: int = SUMS_PER_TASK) -> DataFrame:
    """Add ``idx``: each cell's zero-based position in ascending ``(i, j)`` order.

    The cells are staged first: they are computed once, though sorting reads them twice, and their
    count gives the number of tasks that sort them.

    A cell's position is its rank inside its partition of :func:`in_order` plus the
    sizes of all earlier partitions; only these, one row per partition,
    pass through a global window.
    """
    spark = cells.sparkSession
    cells = stage(cells, fresh_folder(spark, "cells"))
    ordered = in_order(cells, ["i", "j"], tasks_for(spark, cells.count(), cells_per_task))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    return ordered.join(F.broadcast(starts), "_part").select(
        *[c for c in cells.columns],
        (F.col("_start") + F.col("_at")).alias("idx"),
    )


# Entries in one chunk of a row.
CHUNK_ENTRIES = 10_000


def row_chunks(m: DataFrame, size: int = CHUNK_ENTRIES) -> DataFrame:
    """``(i, chunk, n, entries)``: each row's ``(j, value)`` entries in order, in numbered chunks of at most ``size``.

    Entries ascend by ``j`` then ``value``, nulls first, within a chunk and from one chunk, counted
    from 0, to the next; ``-0.0`` is written as ``0.0``. A row of any length is sorted by many tasks. Entries without a row index
    take no part.
    """
    value = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value")).alias("value")
    ordered = in_order(m.where("i is not null").select("i", "j", value), ["i", "j", "value"])
    entry = F.struct("_at", "j", "value")
    chunks = ordered.groupBy("i", "_part", F.floor(F.col("_at") / size).alias("_block")).agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    # A row has few chunks, and only their places are numbered.
    number = F.row_number().over(Window.partitionBy("i").orderBy("_part", "_block")) - 1
    places = chunks.select("i", "_part", "_block").withColumn("chunk", number)
    return chunks.join(places, ["i", "_part", "_block"]).select(
        "i", "chunk", F.size("_entries").cast("bigint").alias("n"), F.transform("_entries", lambda e: F.struct(e["j"], e["value"])).alias("entries")
    )


def group_rows(m: DataFrame, size: int = CHUNK_ENTRIES) -> DataFrame:
    """Each non-null row index with its entry count and its ``(j, value)`` entries,
    sorted by ``j`` then ``value`` (nulls first); ``-0.0`` is written as ``0.0``.

    Rows are sorted in chunks (:func:`row_chunks`), and the task that ends up with a row only puts
    its chunks together. The array must fit in that task's memory; the chunks themselves need not.
    """
    chunks = F.array_sort(F.collect_list(F.struct("chunk", "entries")))
    return row_chunks(m, size).groupBy("i").agg(
        F.sum("n").alias("n"), F.flatten(F.transform(chunks, lambda c: c["entries"])).alias("entries")
    )


def sorted_entries(m: DataFrame) -> DataFrame:
    """Entries clustered by row and ordered by column inside each partition.

    The scalable form of :func:`group_rows`: range partitioning on ``(i, j)``
    splits a dense row across partitions instead of nesting it in one value.
    """
    return m.where(F.col("i").isNotNull()).repartitionByRange("i", "j").sortWithinPartitions(
        "i", F.col("j").asc_nulls_first(), F.col("value").asc_nulls_first()
    )


def row_stats(m: DataFrame) -> DataFrame:
    """Per non-null row: entries (copies counted), null values, sum of values."""
    return (
        m.where(F.col("i").isNotNull())
        .groupBy("i")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.count_if(F.col("value").isNull()).alias("n_null_values"),
            F.sum("value").alias("value_sum"),
        )
    )


def tagged_union(m: DataFrame, n: DataFrame) -> DataFrame:
    """Both matrices keyed by the inner index: ``(k, tag, idx, value)``.

    M's entry ``(i, j, v)`` becomes ``(j, 0, i, v)`` and N's ``(i, j, v)``
    becomes ``(i, 1, j, v)``; every row is kept, nulls and copies included.
    """
    left = m.select(F.col("j").alias("k"), F.lit(0).alias("tag"), F.col("i").alias("idx"), "value")
    right = n.select(F.col("i").alias("k"), F.lit(1).alias("tag"), F.col("j").alias("idx"), "value")
    return left.unionByName(right)


def inner_index_profile(m: DataFrame, n: DataFrame) -> DataFrame:
    """Per inner index ``k``: entries of M in column ``k``, of N in row ``k``,
    and the pairs a join makes there (for skew planning).

    Each side is counted with a partial aggregation; the two count tables are
    joined with a full outer join, so indices on one side only appear with a
    zero on the other.
    """
    left = m.where(F.col("j").isNotNull()).groupBy(F.col("j").alias("k")).agg(
        F.count(F.lit(1)).alias("n_left")
    )
    right = n.where(F.col("i").isNotNull()).groupBy(F.col("i").alias("k")).agg(
        F.count(F.lit(1)).alias("n_right")
    )
    both = left.join(right, "k", "full")
    n_left = F.coalesce(F.col("n_left"), F.lit(0)).cast("bigint")
    n_right = F.coalesce(F.col("n_right"), F.lit(0)).cast("bigint")
    return both.select(
        "k", n_left.alias("n_left"), n_right.alias("n_right"), (n_left * n_right).alias("n_pairs")
    )


def product_summary(m: DataFrame, n: DataFrame, **join_options) -> DataFrame:
    """One-row size report of ``M x N``: pairs, cells, zero and null cells,
    distinct rows and columns. Pairs are counted from per-index counts, never
    by forming them.
    """
    profile = inner_index_profile(
        m.where(F.col("i").isNotNull()), n.where(F.col("j").isNotNull())
    )
    pairs = profile.agg(F.sum("n_pairs").cast("bigint").alias("n_pairs"))
    cells = multiply(m, n, **join_options).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.col("value") == 0).alias("n_zero_cells"),
        F.count_if(F.col("value").isNull()).alias("n_null_cells"),
        F.count_distinct("i").alias("n_rows"),
        F.count_distinct("j").alias("n_cols"),
    )
    # Two single-row aggregates side by side: stack them and take each column's one value.
    stacked = pairs.unionByName(cells, allowMissingColumns=True)
    names = ["n_pairs", "n_cells", "n_zero_cells", "n_null_cells", "n_rows", "n_cols"]
    return stacked.agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in names]
    )
