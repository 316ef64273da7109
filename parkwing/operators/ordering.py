"""Operators that need a row order, written so no group lands in one task.

* ``dense_row_index`` numbers rows 0..n-1 in a total order: rows are range
  partitioned on the order, each partition is sorted, stamped and written
  once, counted, and the small table of partition offsets is broadcast back.
  No single-partition window is used.
* ``group_row_index``, ``running_total``, ``with_previous`` and
  ``with_prior_max`` look back inside a group: each range partition works on its
  own rows and a small table carries over what came before.
* ``group_order_statistic`` picks the k-th value of each group exactly from a
  globally indexed sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwing.operators.layout import materialize

_POS_BITS = 33


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def dense_row_index(df: DataFrame, order_by: Sequence[str | Column], name: str = "row_index",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` order.

    The order should be total; tied rows get distinct, arbitrary positions.
    Ties also stay in one range partition, so break large groups of ties
    with an extra order column (a copy number, or the row's file position)."""
    order = [_col(c) for c in order_by]
    # Without an explicit count the range shuffle uses the session's shuffle
    # partitions and AQE may merge small ones; merged ranges stay in order.
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = spread.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.withColumns({
        "_pid": F.shiftright(F.col("_mid"), _POS_BITS),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
    })
    # Positions and partition counts must come from one run of the range
    # shuffle (its sample bounds can differ between runs), so the stamped rows
    # are written once to the shared folder and both branches read them.
    ranged = materialize(ranged, "ordered")
    # One row per range partition: a size bounded by the partition count.
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint"))
            .drop("_mid", "_pid", "_pos", "_off"))


def group_row_index(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column],
                    name: str = "group_index", partitions: int | None = None) -> DataFrame:
    """0-based position of each row inside its group (null keys form a group).

    Rows are range partitioned on group and order; a small table with a row per
    (range partition, group) says how many rows of the group come before."""
    order = [*map(_col, group_by), *map(_col, order_by)]
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = materialize(spread.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id()), "ordered")
    pid = F.shiftright("_mid", _POS_BITS)
    parts = ranged.groupBy(pid.alias("_pid"), *group_by).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_p")
    rows = ranged.withColumn("_pid", pid).alias("_d")
    joined = rows.join(parts, _null_safe_on(rows, parts, group_by) & (F.col("_d._pid") == F.col("_p._pid")))
    return joined.select(*[F.col(f"_d.`{c}`") for c in df.columns], (F.col("_d._mid") + F.col("_p._off")).alias(name))


def _carried(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], value: str, name: str,
             over: Callable[[str], Column], merge: Callable[[Column, Column], Column],
             partitions: int | None) -> DataFrame:
    """Add an aggregate of ``value`` over the earlier rows of each row's group.

    Each range partition aggregates its own rows; a small table with a row per
    (range partition, group) adds what came before, so a large group is spread
    however its order values lie."""
    order = [*map(_col, group_by), *map(_col, order_by)]
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = materialize(spread.withColumn("_pid", F.spark_partition_id()), "ordered")
    before = (Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_pid", *group_by).agg(over(value).alias("_all"))
    parts = parts.withColumn("_early", over("_all").over(
        Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(*before))).alias("_p")
    rows = ranged.withColumn("_late", over(value).over(
        Window.partitionBy("_pid", *group_by).orderBy(*map(_col, order_by)).rowsBetween(*before))).alias("_d")
    joined = rows.join(parts, _null_safe_on(rows, parts, group_by) & (F.col("_d._pid") == F.col("_p._pid")))
    return joined.select(*[F.col(f"_d.`{c}`") for c in df.columns],
                         merge(F.col("_d._late"), F.col("_p._early")).alias(name))


def running_total(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], value: str,
                  name: str = "before", partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of each row's group (null keys form a group)."""
    zero = F.lit(0)
    return _carried(df, group_by, order_by, value, name, F.sum,
                    lambda late, early: F.coalesce(late, zero) + F.coalesce(early, zero), partitions)


def with_prior_max(df: DataFrame, group_by: Sequence[str], order: str, value: str, name: str = "prior_max",
                   partitions: int | None = None) -> DataFrame:
    """Add the largest ``value`` among earlier rows (smaller ``order``) of the group."""
    return _carried(df, group_by, [order], value, name, F.max, F.greatest, partitions)


def with_previous(df: DataFrame, group_by: Sequence[str], order: str, name: str = "previous",
                  partitions: int | None = None) -> DataFrame:
    """Add the previous ``order`` value in the group (null for the first row)."""
    return with_prior_max(df, group_by, order, order, name, partitions)


def group_order_statistic(df: DataFrame, group_by: Sequence[str], value: str,
                          tiebreak: Sequence[str], rank_of: Callable[[Column], Column],
                          name: str = "value", partitions: int | None = None) -> DataFrame:
    """Per group, the value at 0-based rank ``rank_of(count)`` in ascending order.

    Exact; rows are sorted globally with range partitioning, so a group
    larger than one task is still handled."""
    indexed = dense_row_index(df.select(*group_by, value, *tiebreak),
                              [*group_by, value, *tiebreak], "_gi", partitions)
    stats = indexed.groupBy(*group_by).agg(F.min("_gi").alias("_start"), F.count(F.lit(1)).alias("_g"))
    target = stats.select(*group_by, (F.col("_start") + rank_of(F.col("_g"))).alias("_t"))
    d, t = indexed.alias("_d"), target.alias("_t2")
    cond = _null_safe_on(d, t, group_by) & (F.col("_d._gi") == F.col("_t2._t"))
    return d.join(t, cond).select(*[F.col(f"_d.`{c}`") for c in group_by],
                                  F.col(f"_d.`{value}`").alias(name))


def positional_join(left: DataFrame, right: DataFrame, left_order: Sequence[str | Column],
                    right_order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Inner one-to-one join of the k-th left row with the k-th right row."""
    li = dense_row_index(left, left_order, name)
    ri = dense_row_index(right, right_order, name)
    return li.join(ri, name, "inner")


def preview_rows(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in order (a top-n, merged from per-partition top-n)."""
    return df.orderBy(*[_col(c) for c in order_by]).limit(int(n))


def replay_schedule(df: DataFrame, devices: DataFrame, key: str = "drone_id",
                    order_by: Sequence[str] = ("row_id",), interval_col: str = "send_interval_ms",
                    start: str | None = None, begun: DataFrame | None = None) -> DataFrame:
    """When each listed device emits each of its rows: the first at once, then one per interval.

    Adds ``emit_offset_ms`` (and ``emit_at`` when ``start`` is given; give it
    with a zone offset, such as ``2024-03-01T00:00:00Z``, or it is read in the
    session time zone).  Rows of unlisted devices are dropped; feeds of
    different devices are independent.  ``begun`` (``drone_id, next_offset_ms``, a
    row per device) lets schedules go on from there instead of from 0."""
    reg = devices.select(F.col("drone_id").alias("_dev"), F.col(interval_col).alias("_iv"))
    if begun is not None:
        reg = reg.join(begun.select(F.col("drone_id").alias("_dev"), F.col("next_offset_ms").alias("_from")), "_dev", "left")
    else:
        reg = reg.withColumn("_from", F.lit(0))
    listed = df.join(reg, F.col(key) == F.col("_dev"), "inner").drop("_dev")
    indexed = group_row_index(listed, [key], list(order_by), "_k")
    out = indexed.withColumn("emit_offset_ms", (
        F.coalesce("_from", F.lit(0)) + F.col("_k") * F.col("_iv")).cast("bigint")).drop("_k", "_iv", "_from")
    if start is not None:
        out = out.withColumn("emit_at", F.timestamp_millis(
            F.unix_millis(F.lit(start).cast("timestamp")) + F.col("emit_offset_ms")))
    return out
