"""Exact range join of vectors by cosine similarity.

On the unit sphere a cosine bound is a distance bound.  Pivot vectors cut the
sphere into cells; every vector has one home cell, and its search radius may reach
others (the triangle inequality, in its sharper form for the plane halfway between
two pivots).  Partners from two cells reach each other's, so it is enough that the
vectors of one of the two cells visit the other: each pair of vectors from different
cells is compared once.  Cells join on their own; large ones block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwing.llm.components import connected_components, local_roots
from parkwing.operators.layout import materialize

PIVOTS = 64
"""Pivots at most; their coordinates are sent to every task."""
BLOCK = 4096
"""Vectors of each side that one task compares."""


def usable(vector: str) -> str:
    """SQL condition: a vector that isn't null or zero and has only finite components."""
    return (f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
            f" AND exists({vector}, x -> x <> 0)")


def units(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, scaled to length one, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def near_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``least`` (above 0), and follow the links.

    Returns one row per input row: the id column, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (whether that is its own id).  Vectors that are null, zero or hold
    null or non-finite components have no links.  Rows that repeat an id or a
    vector count as rows of their own.  All usable vectors have one length."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("point", F.when(F.expr(usable("vector")), F.xxhash64("vector")))
    points = materialize(rows.where("point IS NOT NULL").groupBy("point").agg(
        F.count("*").alias("copies"), F.min("vector").alias("vector"), F.min("id").alias("first")), "vector-points")
    found = _compare(points, least)
    roots = connected_components(found.where("link IS NOT NULL").select(F.col("point").alias("a"), F.col("link").alias("b")))
    named = materialize(points.select("point", "copies", "first").join(
        found.groupBy("point").agg(F.sum("n").alias("n")), "point", "left").join(
        roots.withColumnRenamed("id", "point"), "point", "left").withColumn("root", F.coalesce("root", "point")), "vector-classes")
    least_id = named.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = named.join(least_id, "root").select(
        "point", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.select("id", "point").join(classes, "point", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _compare(points: DataFrame, least: float) -> DataFrame:
    """Rows (point, n, link): partners found in one block, and links that connect what all links connect."""
    sample = points.orderBy(F.xxhash64("point"), "point").limit(PIVOTS).select("vector").toArrow()["vector"].combine_chunks()
    count = points.count()
    used = int(np.clip(count // BLOCK, 1, PIVOTS))
    pivots = units(sample)[:used] if count else np.zeros((1, 1))
    radius = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    # Which cells the vectors of a cell (row) may visit: their own, and about half of the others.
    a, b = np.indices(between.shape)
    allowed = (a == b) | ((a < b) ^ ((a + b) % 2 == 1))

    @F.arrow_udf("struct<home: int, visits: array<int>>")
    def place(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.struct([("home", pa.int32()), ("visits", pa.list_(pa.int32()))]))
        near = units(column) @ pivots.T
        home = near.argmax(axis=1)
        # Distance to the plane halfway between the home pivot and another one.
        gap = near[np.arange(len(near)), home][:, None] - near
        reached = (gap <= radius * between[home]) & allowed[home]
        return pa.StructArray.from_arrays([pa.array(home.astype(np.int32)), pa.array(
            [np.flatnonzero(r).astype(np.int32) for r in reached], pa.list_(pa.int32()))], ["home", "visits"])

    placed = materialize(points.select("point", "copies", "vector", place("vector").alias("cell")).select(
        "point", "copies", "vector", "cell.*"), "vector-cells")
    visits = placed.withColumn("cell", F.explode("visits"))
    # Rows of a cell are dealt to blocks; every home block meets every visiting block.
    blocks = visits.groupBy("cell").agg(F.ceil(F.sum((F.col("home") == F.col("cell")).cast("int")) / BLOCK).cast("int").alias("homes"),
                                        F.ceil(F.count("*") / BLOCK).cast("int").alias("guests")).where("homes > 0")
    deal = F.xxhash64("point", F.lit(1))
    row = ["cell", "i", "j", "point", "copies", "vector", (F.col("home") != F.col("cell")).alias("away")]
    home = placed.withColumn("cell", F.col("home")).join(blocks, "cell").withColumn("i", F.pmod(deal, "homes").cast("int")).withColumn(
        "j", F.explode(F.sequence(F.lit(0), F.col("guests") - 1))).select(*row, F.lit(True).alias("at_home"))
    guest = visits.join(blocks, "cell").withColumn("j", F.pmod(deal, "guests").cast("int")).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.col("homes") - 1))).select(*row, F.lit(False).alias("at_home"))

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        at_home, away = (table[c].to_numpy(zero_copy_only=False) for c in ("at_home", "away"))
        point, copies = table["point"].to_numpy(), table["copies"].to_numpy()
        unit = units(table["vector"].chunk(0))
        rough = unit.astype(np.float32)
        homes, guests = np.flatnonzero(at_home), np.flatnonzero(~at_home)
        n, root = np.zeros(len(point), np.int64), np.arange(len(point))
        same = dict(zip(point[guests].tolist(), guests.tolist()))
        a0 = np.array([h for h in homes.tolist() if point[h] in same], np.int64)
        pairs = [(a0, np.array([same[p] for p in point[a0].tolist()], np.int64))]
        for at in range(0, len(homes), 512):
            part = homes[at: at + 512]
            close = rough[part] @ rough[guests].T
            i, j = np.nonzero(close >= least - 1e-5)
            unsure = np.flatnonzero(close[i, j] < least + 1e-5)
            keep = np.ones(len(i), bool)
            keep[unsure] = (unit[part[i[unsure]]] * unit[guests[j[unsure]]]).sum(axis=1) >= least
            i, j = i[keep], j[keep]
            other = point[part[i]] != point[guests[j]]
            i, j = i[other], j[other]
            n[part] = np.bincount(i, copies[guests[j]], len(part)).astype(np.int64)
            # Guests from other cells meet these partners nowhere else.
            n[guests] += np.bincount(j, copies[part[i]], len(guests)).astype(np.int64) * away[guests]
            # Only links that connect something new are remembered.
            step = local_roots(len(point), np.concatenate([part[i], np.arange(len(root))]), np.concatenate([guests[j], root]))
            root = step
        root = local_roots(len(point), np.concatenate([pairs[0][0], np.arange(len(root))]), np.concatenate([pairs[0][1], root]))
        linked = np.flatnonzero(point[root] != point)
        some = np.flatnonzero(n)
        return pa.table({"point": np.concatenate([point[some], point[linked]]),
                         "n": np.concatenate([n[some], np.zeros(len(linked), np.int64)]),
                         "link": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(point[root[linked]], pa.int64())])})

    return materialize(home.union(guest).groupBy("cell", "i", "j").applyInArrow(join, "point long, n long, link long"), "vector-links")
