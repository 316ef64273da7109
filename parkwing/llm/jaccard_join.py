"""Exact similarity join of documents by the Jaccard index of their word shingles.

Documents are points of a metric space: the distance of two shingle sets is one
minus their Jaccard index.  Pivot documents cut a region into Voronoi cells; a
document near a border is copied to every cell whose pivot is at most twice the
search radius farther than its own (the triangle inequality allows no partner
beyond), and cells are cut again until they are small enough to compare.

Pivots only tell documents apart that share text with them, and most documents
share text with none.  So the regions that enter this join are made first,
without losing a pair:

1. Equal shingle sets become one point, so copies are never compared.
2. Each set is cut into pieces by ranges of hash values, into more of them than
   partners have differences.  So partners have some pieces in common, and a
   document with fewer pieces that occur in other sets is alone.
3. The rest, mostly true near copies, are put into one region when they share
   one of their rarest shingles; partners always do (prefix principle).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwing.llm.components import connected_components, local_roots
from parkwing.llm.shingles import mix, shingle_hashes, texts_of
from parkwing.operators.layout import materialize, numbered_in

REGION_ROWS = 1500
"""Documents per block of a region; a larger region is compared block by block."""
_PIVOTS = 12
_LEVELS = np.unique((1.6 ** np.arange(60)).astype(np.int64))
"""Set sizes; sets up to the same one are cut into equally many pieces."""


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard index
    of at least ``percent`` / 100, and follow the links.

    Returns one row per input row: the id column, ``n_shingles`` (set size) and
    ``component_id``, the smallest id reachable by links, itself included.
    Other columns of ``docs`` are ignored.  A null or empty text has no
    shingles and no links; a text of fewer words has one shingle of all its
    words.  Rows that repeat an id count as documents of their own.  A null id
    keeps its row; its component is the smallest id among its links, else null."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Texts are fetched again by id, those without one by their hash.
    docs = docs.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    points = materialize(docs.mapInArrow(_pointer(words, percent), "doc_id long, key long, point long, n int, sure boolean, "
                                         "pieces array<long>, goals array<long>"), "shingle-points")
    sets = _suspects(docs, points, words, percent)
    links = _join_regions(sets, _regions(sets, percent), percent)
    roots = connected_components(links)
    named = materialize(points.groupBy("point").agg(F.min("doc_id").alias("first")).join(
        roots.withColumnRenamed("id", "point"), "point", "left").withColumn("root", F.coalesce("root", "point")),
        "shingle-classes")
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = named.join(least, "root").select("point", "component_id")
    out = points.select("doc_id", "point", F.col("n").cast("long").alias("n_shingles")).join(classes, "point", "left")
    return out.select(F.col("doc_id").alias(id_col), "n_shingles",
                      F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
                      .alias("component_id"))


def _pieces(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Marks of a set's pieces, and for each its goal: the level (upper 32 bits) and how
    many pieces of that level a partner has in common at least.

    Sets of similar size are cut alike; a set takes part in every level that the
    larger of it and a partner may have.  True if pieces can't rule out a partner."""
    n, marks, goals, sure = len(hashes), [], [], False
    most = n * 100 // percent
    scrambled = mix(hashes ^ np.uint64(0xA0761D6478BD642F))
    for level in range(int(np.searchsorted(_LEVELS, n)), int(np.searchsorted(_LEVELS, most)) + 1):
        size = int(_LEVELS[level])
        count = _differences(2 * size, percent) * 7 // 6 + 1
        piece = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(piece, prepend=~piece[:1]))
        # Pieces that are empty in both sets are in common as well.
        least = len(starts) - _differences(n + min(size, most), percent)
        sure |= least <= 0
        marks.append(mix(np.add.reduceat(scrambled, starts) + mix(piece[starts] + np.uint64(level << 40))))
        goals.append(np.full(len(starts), (level << 32) + max(0, least), np.uint64))
    return np.concatenate(marks), np.concatenate(goals), sure


def _differences(total: int, percent: int) -> int:
    """The most shingles that only one of two partners has, if their sizes add up to ``total``."""
    return total * (100 - percent) // (100 + percent)


def _pointer(words: int, percent: int):
    """Per document: its set's fingerprint and size, and its pieces unless the task met an equal set before."""
    none = np.empty(0, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            points, sizes, found = [], [], []
            for text in texts_of(batch.column(1)):
                h = shingle_hashes(text, words)
                points.append(fingerprint(h))
                sizes.append(len(h))
                found.append(_pieces(h, percent) if len(h) and points[-1] not in met else (none, none, False))
                met.add(points[-1])
            pieces, goals, sure = zip(*found) if found else ((), (), ())
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(points, pa.int64()), pa.array(sizes, pa.int32()),
                                   pa.array(sure, pa.bool_()), _lists(pieces), _lists(goals)],
                                  ["doc_id", "key", "point", "n", "sure", "pieces", "goals"])
    return run


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def fingerprint(hashes: np.ndarray) -> int:
    """One signed 64-bit number for a set of hashes."""
    total = mix(hashes ^ np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64) + np.uint64(len(hashes))
    return int(np.asarray([total], np.uint64).view(np.int64)[0])


def _suspects(docs: DataFrame, points: DataFrame, words: int, percent: int) -> DataFrame:
    """The shingle sets (point, n, hashes) that may have a partner, by their pieces."""
    seen = points.select("point", F.explode(F.arrays_zip("pieces", "goals")).alias("p")).select("point", "p.pieces", "p.goals")
    alike = Window.partitionBy("pieces")
    shared = seen.withColumns({"least": F.min("point").over(alike), "most": F.max("point").over(alike)}).where("least < most")
    near = shared.groupBy("point", "goals").agg(F.count_distinct("pieces").alias("common")).where(
        F.col("common") >= F.col("goals").bitwiseAND(F.lit(2**32 - 1))).select("point")
    near = materialize(near.union(points.where("sure").select("point")).distinct(), "shingle-suspects")
    picked = materialize(points.join(near, "point").groupBy("point").agg(F.min("key").alias("key")), "shingle-suspects")
    # Texts are looked up by the hashes of their keys first, so that the join moves few of them.
    hashed = F.pmod(F.xxhash64("key"), F.lit(min(2**27, 16 * picked.count() + 2**15)))
    texts = numbered_in(docs, picked, hashed).join(picked, "key").select("point", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                all_ = [shingle_hashes(t, words) for t in texts_of(part.column(1))]
                # A repeated key may bring texts other than the one that was picked.
                mine = [h for h, p in zip(all_, part.column(0).to_pylist()) if fingerprint(h) == p]
                yield pa.record_batch([pa.array([fingerprint(h) for h in mine], pa.int64()),
                                       pa.array([len(h) for h in mine], pa.int32()),
                                       _lists(mine)],
                                      ["point", "n", "hashes"])
    return materialize(texts.mapInArrow(sets, "point long, n int, hashes array<long>"), "shingle-sets")


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """Regions (point, region) that hold both sides of every link.

    With shingles in order of their frequency, partners share one of their first
    (100 - percent) % + 1 shingles.  Those that no other set has come first and
    are only counted."""
    seen = sets.select("point", "n", F.explode("hashes").alias("shingle"))
    counts = seen.groupBy("shingle").agg(F.count("*").alias("count")).where("count > 1")
    by_point = Window.partitionBy("point")
    ranked = seen.join(counts, "shingle").withColumns({
        "own": F.col("n") - F.count("*").over(by_point),
        "rank": F.row_number().over(by_point.orderBy("count", "shingle"))})
    shared = materialize(ranked.where(f"rank + own <= floor(n * {100 - percent} / 100) + 1").select("point", "shingle"),
                         "shingle-heads")
    hubs = shared.groupBy("shingle").agg(F.min("point").alias("hub"))
    cells = connected_components(shared.join(hubs, "shingle").select(F.col("point").alias("a"), F.col("hub").alias("b")))
    return cells.select(F.col("id").alias("point"), F.col("root").alias("region"))


def _join_regions(sets: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what all links connect; large regions are met block by block."""
    placed = sets.join(regions, "point")
    sizes = placed.groupBy("region").agg(
        F.greatest(F.ceil(F.count("*") / REGION_ROWS), F.ceil(F.sum("n") / (1000 * REGION_ROWS))).cast("int").alias("blocks"),
        F.count("*").alias("members")).where("members > 1")
    block = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    met = placed.join(sizes, "region").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("region", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "point", "hashes").where("i <> j OR blocks = 1 OR block = other")
    met = met.repartition("region", "i", "j").sortWithinPartitions("region", "i", "j")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points, hashes in _groups(batches):
            a, b = link_sets(hashes, percent)
            if len(a):
                yield pa.record_batch([pa.array(points[a]), pa.array(points[b])], ["a", "b"])
    return materialize(met.mapInArrow(run, "a long, b long"), "shingle-links")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The points and hash sets of each run of rows with the same region, i and j."""
    key, points, hashes = None, [], []
    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
        ids, lists = batch.column(3).to_numpy(), batch.column(4)
        flat = lists.values.to_numpy().view(np.uint64)
        ends = lists.offsets.to_numpy()
        for k, now in enumerate(keys):
            if now != key:
                if len(points) > 1:
                    yield np.array(points), hashes
                key, points, hashes = now, [], []
            points.append(ids[k])
            hashes.append(flat[ends[k]: ends[k + 1]].copy())
    if len(points) > 1:
        yield np.array(points), hashes


def link_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets, each from a member to the first member of its group.

    Cuts the sets into Voronoi cells of pivot sets, with copies of the sets near
    a border, as long as that halves the pairs to compare; then compares.  A cell
    with no more sets than there are pivots is compared at once."""
    sizes = np.array([len(s) for s in sets])
    radius = 1 - percent / 100 + 1e-9
    found, todo = [], [np.arange(len(sets))]
    while todo:
        cell = todo.pop()
        if len(cell) > _PIVOTS:
            n, flat = sizes[cell], np.concatenate([sets[i] for i in cell])
            owner = np.repeat(np.arange(len(cell)), n)
            far = np.ones((_PIVOTS, len(cell)))
            for k, p in enumerate(np.linspace(0, len(cell) - 1, _PIVOTS).astype(int)):
                pivot = sets[cell[p]]
                at = np.minimum(np.searchsorted(pivot, flat), len(pivot) - 1)
                common = np.bincount(owner[pivot[at] == flat], minlength=len(cell))
                far[k] = 1 - common / (n + len(pivot) - common)
            inside = far <= far.min(axis=0) + 2 * radius
            if 2 * (inside.sum(axis=1) ** 2).sum() <= len(cell) ** 2:
                todo += [cell[x] for x in inside if x.sum() > 1]
                continue
        found.append(_compare(sets, sizes, cell, percent))
    if not found:
        return np.empty(0, int), np.empty(0, int)
    a, b = (np.concatenate(x) for x in zip(*found))
    root = local_roots(len(sets), a, b)
    moved = np.flatnonzero(root != np.arange(len(sets)))
    return moved, root[moved]


def _compare(sets: list[np.ndarray], sizes: np.ndarray, cell: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All links within one cell, from counts of common shingles; each set linked to its group's first."""
    m, n = len(cell), sizes[cell]
    flat, owner = np.concatenate([sets[i] for i in cell]), np.repeat(np.arange(m), n)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.diff(flat, prepend=~flat[:1]))
    counts = np.diff(starts, append=len(flat))
    common = np.zeros((m, m), np.int64)  # complete above the diagonal
    often = counts > max(8, m // 32)
    # Frequent shingles by matrix products, a slice of them at a time; rare ones pair by pair.
    wide = np.repeat(np.cumsum(often) - 1, counts)
    picked = np.repeat(often, counts)
    column, row = wide[picked], owner[picked]
    for low in range(0, int(often.sum()), 1024):
        here = slice(*np.searchsorted(column, [low, low + 1024]))
        table = np.zeros((m, min(1024, int(often.sum()) - low)), np.float32)
        table[row[here], column[here] - low] = 1
        common += (table @ table.T).astype(np.int64)
    for size in np.unique(counts[~often & (counts > 1)]):
        runs = starts[~often & (counts == size)]
        members = owner[runs[:, None] + np.arange(size)]
        for i in range(size):
            for j in range(i + 1, size):
                np.add.at(common, (members[:, i], members[:, j]), 1)
    near = 100 * common >= percent * (n[:, None] + n[None, :] - common)
    a, b = np.nonzero(np.triu(near, 1))
    root = local_roots(m, a, b)
    moved = np.flatnonzero(root != np.arange(m))
    return cell[moved], cell[root[moved]]
