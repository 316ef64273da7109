"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs after rotations that are learned to
lose little (iterative quantization).  Each code is cut into substrings with an
index each.  Codes within a Hamming radius r differ by at most r / m bits in one
of m substrings, so probing the indexes up to that distance finds them all; the
vectors found are ranked by their exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwing.llm.vector_join import units, usable

SAMPLE_ROWS = 4096
"""Vectors that rotations and radius are learned from, at most; all are indexed."""
CODE_BITS = 256
BLOCK = 16_384
"""Indexed vectors, and queries, that one task holds of each."""


@dataclass
class Coder:
    """Learned rotations and the radius that held nearly all neighbours of the sample."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """Codes as 32-bit substrings, one row per vector."""
        bits = (unit - self.mean) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint32)


def learn_codes(unit: np.ndarray, nearest: int, bits: int = CODE_BITS, seed: int = 5) -> Coder:
    """Fit rotations on unit vectors, and the radius on the sample's own neighbours.

    Neighbours in all data are nearer than in a sample, so the radius errs on
    the wide side."""
    rng, (rows, width) = np.random.default_rng(seed), unit.shape
    mean = unit.mean(axis=0)
    x, parts = unit - mean, []
    for _ in range(-(-bits // width)):
        r = np.linalg.qr(rng.standard_normal((width, width)))[0]
        for _ in range(15):
            left, _, right = np.linalg.svd(np.where(x @ r > 0, 1.0, -1.0).T @ x)
            r = (left @ right).T
        parts.append(r)
    coder = Coder(mean, np.hstack(parts)[:, :bits], bits)
    codes, asked = coder.codes(unit), np.arange(min(400, rows))
    close = unit[asked] @ unit.T
    close[asked, asked] = -2
    found = np.argsort(-close, axis=1)[:, :nearest]
    apart = np.bitwise_count(codes[asked][:, None] ^ codes[found]).sum(axis=2)
    coder.radius = int(np.quantile(apart, 0.98)) if apart.size else bits
    return coder


def search(coder: Coder, unit: np.ndarray, ids: np.ndarray, asked: np.ndarray, asked_ids: np.ndarray,
           nearest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``nearest`` vectors for each asked one: positions of the query, ids and cosines.

    A query with fewer codes inside the radius widens it until there are enough."""
    codes, wanted = coder.codes(unit), coder.codes(asked)
    parts = codes.shape[1]
    index = [np.unique(codes[:, k], return_inverse=True) for k in range(parts)]
    out = []
    for at in range(0, len(asked), 64):
        q = wanted[at: at + 64]
        apart, probed = np.zeros((len(q), len(codes)), np.uint16), np.zeros((len(q), len(codes)), bool)
        for k, (keys, where) in enumerate(index):
            bits = np.bitwise_count(q[:, k, None] ^ keys)
            probed |= (bits <= coder.radius // parts)[:, where]
            apart += bits[:, where]
        other = asked_ids[at: at + 64, None] != ids
        same, own = np.nonzero(~other)  # rows of one id may hold different vectors
        other[same, own] = (asked[at + same] != unit[own]).any(axis=1)
        hits = probed & (apart <= coder.radius) & other
        for row in range(len(q)):
            found = np.flatnonzero(hits[row])
            if len(found) < nearest:
                rest = np.flatnonzero(other[row])
                reach = np.sort(apart[row, rest])[min(nearest, len(rest)) - 1] if len(rest) else 0
                found = rest[apart[row, rest] <= reach]
            score = (unit[found] * asked[at + row]).sum(axis=1)  # unlike a matrix product, the same for equal vectors
            best = np.lexsort((ids[found], -score))[:nearest]
            out.append((np.full(len(best), at + row), ids[found[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, int), np.empty(0, int), np.empty(0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """For each row of ``queries`` its nearest rows of ``vectors`` by cosine, itself left out.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), the id column
    and ``score``.  Rows with a null id, and vectors that are null, zero or hold
    null or non-finite components, take no part.  Rows that repeat an id with
    another vector count as rows of their own; those that repeat both are the
    query itself.  Other columns are ignored.  Queries and vectors meet in blocks of fixed size."""
    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
            f"id IS NOT NULL AND {usable('vector')}")

    index, asked = clean(vectors), clean(queries).distinct().withColumn("query", F.xxhash64("id", "vector"))
    sample = index.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    result = "query_id long, query long, id long, score double"
    if not len(sample):
        found = vectors.sparkSession.createDataFrame([], result)
    else:
        coder = learn_codes(units(sample), nearest)
        blocks, sets = max(1, -(-index.count() // BLOCK)), max(1, -(-asked.count() // BLOCK))
        deal = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 20))
        a = index.withColumn("i", (deal % blocks).cast("int")).withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(sets - 1))))
        b = asked.withColumn("j", (deal % sets).cast("int")).withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            if not len(left) or not len(right):
                return pa.table({"query_id": pa.array([], pa.int64()), "query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
            (u, ids), (v, asked_ids) = ((units(t["vector"].combine_chunks()), t["id"].to_numpy()) for t in (left, right))
            row, found, score = search(coder, u, ids, v, asked_ids, nearest)
            return pa.table({"query_id": asked_ids[row], "query": right["query"].to_numpy()[row], "id": found, "score": score})
        found = a.groupBy("i", "j").cogroup(b.groupBy("i", "j")).applyInArrow(run, result)
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
