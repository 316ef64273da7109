"""Mixing sources to target weights with Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwing.functions.draws import uniform
from parkwing.operators.layout import materialize
from parkwing.operators.ordering import running_total


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float, total: float = 1.0) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total`` times all sizes.  No target exceeds ``most`` times its source's
    size; what is left over goes to the others by weight.  The table has a row
    per source, so it may be ranked in one task."""
    whole = Window.orderBy("_full", "_place")
    upto, after = whole.rowsBetween(Window.unboundedPreceding, -1), whole.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    t = sizes.withColumn("_place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    t = t.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                             (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int")))
    # Sources fill up in order of capacity per weight.  Supposing that all before a source are full gives
    # a level for the rest; it rises up to the first source that doesn't fill up, and falls from there.
    t = t.withColumn("_room", F.col("source_size") * most).withColumn("_full", F.col("_room") / F.col("_weight"))
    left = F.sum("source_size").over(everything) * total - F.coalesce(F.sum("_room").over(upto), F.lit(0.0))
    t = t.withColumn("_level", left / F.sum("_weight").over(after))
    t = t.withColumn("_level", F.max("_level").over(everything))
    return t.withColumn("target", F.least("_room", F.col("_level") * F.col("_weight"))).drop(
        "_place", "_weight", "_room", "_full", "_level")


def mix(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, seed: int = 11,
        id_col: str = "doc_id", source_col: str = "source", appeal: Column | None = None,
        row_col: str | None = None) -> DataFrame:
    """How often each document enters a mix whose sources meet their targets.

    Every document gets the whole copies that its source's ratio of target to
    size holds.  The rest of the target is a sample without replacement: each
    document has an inclusion probability in proportion to its ``appeal``, such that
    the sizes expected of a source add up to what it misses.  Appeal is a positive
    number, by default the logarithm of 1 + size, as long texts teach more context.
    Documents are ranked by the odds of a uniform draw over the odds of inclusion,
    and each in turn is taken if it fits into the size that is still missing.  At last one document too many is taken where that brings
    its source closer, so no document left out would.

    Returns one row per input row: the id column, ``size``, ``source``,
    ``source_size``, ``target`` and ``copies``; also ``row_col``, if given, a column
    of numbers that tell rows apart where ids may not.  Null sources are one
    source; null sizes count 0; reruns draw the same."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       *([appeal.cast("double").alias("appeal")] if appeal is not None else []),
                       *([F.col(row_col).alias("row")] if row_col else []))
    if appeal is None:
        rows = rows.withColumn("appeal", F.log1p("size"))
    rows = materialize(rows if row_col else rows.withColumn("row", F.monotonically_increasing_id()), "sizes")
    plan = source_targets(rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("appeal")).alias("appealing")), weights, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = materialize(plan.withColumn("whole", F.floor(ratio + 1e-12)).withColumn(
        "missing", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))), "targets")
    p = plan.withColumnRenamed("source", "_source")
    drawn = rows.join(p, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    chance = F.when(F.col("appealing") > 0, F.col("missing") * F.col("appeal") / F.col("appealing"))
    chance = F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9))
    u = F.greatest(uniform(seed, "mix", "id", "size", "source"), F.lit(1e-16))
    drawn = materialize(drawn.withColumn("rank", u / (1 - u) * (1 - chance) / chance), "ranked")
    ranked = _closer(materialize(drawn.join(_fitting(drawn), "row", "left").withColumn(
        "extra", F.coalesce("extra", F.lit(False))), "filled"))
    return ranked.select(F.col("id").alias(id_col), "size", "source", "source_size", "target",
                      (F.col("whole") + F.col("extra").cast("int")).alias("copies"),
                      *([F.col("row").alias(row_col)] if row_col else []))


def _fitting(drawn: DataFrame) -> DataFrame:
    """The rows (row, extra) that fit into what their source misses, taken in order of rank.

    A running total finds all rows up to the first that doesn't fit.  That one is
    left out, and the rest is summed up anew for the gap that remains, until
    nothing fits; gaps shrink fast, as each is smaller than the row left out."""
    taken = drawn.select("row", F.lit(True).alias("extra")).limit(0)
    rest = drawn.select("row", "id", "source", "size", "rank", F.col("missing").alias("gap"))
    while not (rest := rest.where("size > 0 AND size <= gap")).isEmpty():
        summed = running_total(rest, ["source"], ["rank", "id", "size", "row"], "size", "before")
        summed = materialize(summed.withColumn("extra", F.col("before") + F.col("size") <= F.col("gap")), "summed")
        taken = taken.union(summed.where("extra").select("row", "extra"))
        filled = summed.where("extra").groupBy(F.col("source").alias("_source")).agg(F.sum("size").alias("_filled"))
        rest = summed.where("NOT extra").join(F.broadcast(filled), F.col("source").eqNullSafe(F.col("_source"))).select(
            "row", "id", "source", "size", "rank", (F.col("gap") - F.col("_filled")).alias("gap"))
    return taken


def _closer(ranked: DataFrame) -> DataFrame:
    """Take, in each source, the document whose size is nearest to what is missing, if that is closer than none."""
    gap = ranked.groupBy("source").agg((F.first("missing") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("gap"))
    gap = gap.withColumnRenamed("source", "_source")
    off = F.abs(F.col("gap") - F.col("size"))
    more = ranked.join(gap, F.col("source").eqNullSafe(F.col("_source"))).where(
        ~F.col("extra") & (off < F.col("gap"))).groupBy("source").agg(
        F.min_by("row", F.struct(off, F.col("rank"), F.col("row"))).alias("row")).select("row", F.lit(True).alias("_more"))
    return ranked.join(more, "row", "left").withColumn(
        "extra", F.col("extra") | F.coalesce("_more", F.lit(False))).drop("_more")
