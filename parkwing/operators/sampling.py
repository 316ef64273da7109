"""Reproducible sampling and enrichment.

All randomness comes from ``parkwing.functions.draws``: a draw is a hash of
the seed, a salt and the row's key, so results do not depend on partitioning,
file layout or row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwing.functions.draws import between, choice, uniform
from parkwing.operators.layout import materialize
from parkwing.operators.ordering import dense_row_index
from parkwing.session import shuffle_partitions

DEFAULT_BOX = {"latitude": (40.5, 41.0), "longitude": (-74.5, -74.0)}
DEFAULT_DRONES = ["Drone1", "Drone2", "Drone3", "Drone4"]


def content_key(columns: Sequence[str]) -> list[Column]:
    """Hash inputs that identify a row by content, telling null from any text."""
    out: list[Column] = []
    for c in columns:
        col = F.col(f"`{c}`")
        out += [col.isNull(), F.coalesce(col.cast("string"), F.lit(""))]
    return out


def collapse_copies(df: DataFrame, name: str = "_copies") -> DataFrame:
    """One row per distinct row with its number of copies (partial aggregation
    folds copies before the shuffle, so a hot group of copies stays cheap)."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, count_col: str = "_copies", name: str = "_copy",
                  chunk: int = 100_000) -> DataFrame:
    """Turn ``(row, count)`` back into ``count`` rows numbered 0..count-1.

    Rows with more than ``chunk`` copies are first cut into chunks that are
    spread over the cluster, so one huge group is expanded by many tasks."""
    cnt = F.col(count_col)
    small = (df.where(cnt <= chunk)
             .withColumn(name, F.explode(F.sequence(F.lit(0).cast("bigint"), cnt - 1)))
             .drop(count_col))
    big = (df.where(cnt > chunk)
           .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((cnt - 1) / chunk).cast("bigint")))))
    others = [c for c in df.columns if c != count_col]
    big = (big.repartition(shuffle_partitions(df.sparkSession), F.xxhash64(*content_key(others), F.col("_chunk")))
           .withColumn(name, F.explode(F.sequence(
               F.col("_chunk") * chunk, F.least(cnt, (F.col("_chunk") + 1) * chunk) - 1)))
           .drop("_chunk", count_col))
    return small.unionByName(big)


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row's content (128 bits in all), so
    equal rows share a fingerprint and different rows practically never do."""
    key = content_key(columns)
    return [F.xxhash64(F.lit("fp1"), *key).alias("_fp1"), F.xxhash64(F.lit("fp2"), *key).alias("_fp2")]


def sample_exact(df: DataFrame, seed: int, n: int = 10_000, rank: str | None = None,
                 strict: bool = False) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement.

    Identical rows count separately: copy k of a row gets its own draw, keyed
    by the row's content fingerprint and k, and the ``n`` smallest draws win.
    Only fingerprints and their copy counts are shuffled (partial aggregation
    folds copies map-side); draws under a threshold sized for ``n`` (plus six
    standard deviations) are ranked, the threshold widening if too few pass;
    finally one representative row per chosen fingerprint is fetched and
    repeated for each of its chosen copies.  With ``rank`` the output carries
    each row's 0-based rank in draw order."""
    columns = df.columns
    keyed = df.select("*", *fingerprint(columns))
    # The copy counts feed the total, the threshold check and the ranking;
    # writing them once keeps the input from being scanned for each.
    counts = materialize(keyed.groupBy("_fp1", "_fp2").agg(F.count(F.lit(1)).alias("_copies")),
                         "sample-fingerprints")
    total = counts.agg(F.sum("_copies")).first()[0] or 0
    if strict and total < n:
        raise ValueError(f"table has {total} rows, fewer than n={n}")
    want = min(int(n), int(total))
    keep = [F.col(f"`{c}`") for c in columns]
    if want == 0:
        out = df.limit(0).select(*keep, F.lit(None).cast("bigint").alias("_rank"))
        return out.select(*keep, *([F.col("_rank").alias(rank)] if rank else []))
    copies = expand_copies(counts, "_copies", "_copy")
    drawn = copies.withColumn("_u", uniform(seed, "sample", F.col("_fp1"), F.col("_fp2"), F.col("_copy")))
    t = min(1.0, (want + 6.0 * math.sqrt(want) + 50.0) / total)
    while True:
        cand = drawn.where(F.col("_u") < F.lit(t))
        if t >= 1.0 or cand.count() >= want:
            break
        t = min(1.0, t * 2.0)
    ranked = dense_row_index(cand, ["_u", "_fp1", "_fp2", "_copy"], "_rank").where(F.col("_rank") < want)
    chosen = ranked.select("_fp1", "_fp2", "_rank")
    reps = (keyed.join(chosen.select("_fp1", "_fp2").distinct(), ["_fp1", "_fp2"], "left_semi")
            .dropDuplicates(["_fp1", "_fp2"]))
    out = reps.join(chosen, ["_fp1", "_fp2"])
    return out.select(*keep, *([F.col("_rank").alias(rank)] if rank else []))


def bernoulli_flag(df: DataFrame, key: str, seed: int, p: float = 0.01, name: str = "flag",
                   salt: str = "alert") -> DataFrame:
    """1 when a uniform draw exceeds ``1 - p``, else 0."""
    return df.withColumn(name, (uniform(seed, salt, F.col(key)) > F.lit(1.0 - float(p))).cast("int"))


def assign_category(df: DataFrame, name: str, choices: Sequence[str], key: str, seed: int,
                    salt: str | None = None) -> DataFrame:
    """Each row gets one of ``choices``, uniformly, keyed by ``key``."""
    return df.withColumn(name, choice(seed, salt or name, list(choices), F.col(key)))


def uniform_coordinates(df: DataFrame, key: str, seed: int, box: dict | None = None) -> DataFrame:
    """Overwrite every coordinate with an independent uniform value inside ``box``."""
    box = box or DEFAULT_BOX
    return df.withColumns({
        axis: between(seed, axis, lo, hi, F.col(key)) for axis, (lo, hi) in box.items()
    })
