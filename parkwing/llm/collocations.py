"""Word phrases that occur together more often than their parts explain.

Texts are cut into shards, and each shard gets an FM-index over word ids: the
words before all suffixes, in suffix order.  The occurrences of a phrase are an
interval of that order.  Putting a word before the phrase gives a new interval,
which lies inside that of the phrase without its last word; so each interval is
reached from its left and its right part, and only phrases whose parts are both
frequent over all shards are looked at.

Counts are summed across shards in buckets of phrases.  A shard sends each bucket
one packed list, sorted so that a phrase takes a few bytes, and is told with one
bit per pair of words which of them are frequent.

Suffixes are ordered by as many words as a phrase may have.  Intervals need no
more, and long repeats cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwing.llm.shingles import mix
from parkwing.operators.layout import materialize

SHARD_BYTES = 12 << 20
"""Text that one index covers; a single longer text is a shard of its own."""
BUCKET_WORDS = 2_000_000
"""Words of the corpus per bucket of phrases, whose counts one task sums up."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE, _CUT = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _CUT


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how firmly they hold together.

    Words are runs of anything but spaces and tabs, with A-Z lower-cased; a phrase
    doesn't reach past ``. , ; : ! ?`` or a line end.  It counts with at least
    ``least`` occurrences (``a``), overlapping ones included.  Cut in two after any
    word, with ``l`` and ``r`` occurrences of the parts, it scores
    floor(2,000,000 a / (l + r)); the weakest cut counts, the first of equal ones.
    A phrase is left out if a longer counted one around it has at least
    ``covered`` % of its occurrences.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and
    score; equal scores go by ``a``, then by phrase.  A null language is ``und``,
    a null text is empty, repeated rows count each time, other columns are
    ignored, and a table without phrases gives no rows."""
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    shards = materialize(rows.mapInArrow(_number_words, "lang string, words array<string>, counts array<long>, tokens binary")
                         .withColumn("shard", F.monotonically_increasing_id()), "phrase-shards")
    seen = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word")).select(
        "shard", "lang", "place", F.col("word.words").alias("word"), F.col("word.counts").alias("count"))
    totals = shards.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    words = materialize(seen.groupBy("lang", "word").agg(F.sum("count").alias("f")).where(F.col("f") >= least)
                        .withColumn("id", F.monotonically_increasing_id()), "phrase-words")
    known = seen.join(words, ["lang", "word"]).groupBy("shard").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    index = materialize(shards.select("shard", "tokens").join(known, "shard").mapInArrow(
        _indexer(longest), "shard long, ids array<long>, size long, bwt binary"), "phrase-index")

    buckets = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS
    pairs = index.select("*", F.lit(None).cast(_OFTEN).alias("often")).mapInArrow(_extender(2, buckets), _FOUND)
    pairs = materialize(pairs.groupBy("length", "bucket").applyInArrow(_adder(least), _SUMMED), "phrase-pairs")
    counts = pairs.where("words IS NOT NULL").select("words", "a")
    if longest > 2:
        often = pairs.where("often IS NOT NULL").groupBy("shard").agg(F.collect_list(F.struct("bucket", "often")).alias("often"))
        longer = index.join(often, "shard").mapInArrow(_extender(longest, buckets), _FOUND)
        longer = longer.groupBy("length", "bucket").applyInArrow(_adder(least), _SUMMED)
        counts = counts.union(longer.where("words IS NOT NULL").select("words", "a"))
    return _ranked(materialize(counts, "phrase-counts"), words, totals, covered, top)


_OFTEN = "array<struct<bucket:int,often:binary>>"
_FOUND = "shard long, length int, bucket int, phrases binary"
_SUMMED = "shard long, bucket int, often binary, words array<long>, a long"
_SUMMED_TYPES = {"shard": pa.int64(), "bucket": pa.int32(), "often": pa.binary(), "words": pa.list_(pa.int64()), "a": pa.int64()}


def _ranked(counts: DataFrame, words: DataFrame, totals: DataFrame, covered: int, top: int) -> DataFrame:
    """Score phrases (word ids and count ``a``), leave out covered ones and name the best."""
    exact = "decimal(38,0)"
    parts = counts.union(words.select(F.array("id"), "f"))
    cuts = counts.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")),
                             "right": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    cuts = cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right")
    score = F.expr(f"CAST(CAST(a AS {exact}) * 2000000 AS {exact}) DIV CAST(l + r AS {exact})")
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase one word longer has at least the count of any phrase around it, so it decides.
    around = counts.where(F.size("words") > 2).select("a", F.explode(F.array(
        F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))).alias("words"))
    around = around.groupBy("words").agg(F.max("a").alias("longer"))
    open_ = scored.join(around, "words", "left").where(
        f"longer IS NULL OR CAST(longer AS {exact}) * 100 < CAST(a AS {exact}) * {int(covered)}")
    named = open_.select("words", "a", "cut", F.posexplode("words").alias("place", "id")).join(words, "id").groupBy("words", "a", "cut").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of one language each: its distinct words with their counts, and all its words by number."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), 500):
            held.append(batch.slice(at, 500))
            size += held[-1].column(1).nbytes
            if size >= SHARD_BYTES:
                yield from _shards(held)
                held, size = [], 0
    if held:
        yield from _shards(held)


def _shards(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang in pc.unique(pa.chunked_array([batch.column(0) for batch in held])):
        # Few texts at a time, as splitting takes many times their size.
        split = [split_words(batch.column(1).filter(pc.equal(batch.column(0), lang))) for batch in held]
        coded = pa.concat_arrays([words for words, _ in split]).dictionary_encode()
        first = np.concatenate([begins for _, begins in split])
        numbers = coded.indices.to_numpy()
        tokens = np.zeros(len(numbers) + int(first.sum()) + 1, np.int32)
        tokens[np.arange(len(numbers), dtype=np.int32) + np.cumsum(first, dtype=np.int32)] = numbers + 1
        counts = np.bincount(numbers, minlength=len(coded.dictionary))
        yield pa.record_batch([pa.array([lang.as_py()]), _one_list(coded.dictionary.cast(pa.string())), _one_list(pa.array(counts)),
                               pa.array([_packed(tokens)], pa.binary())], ["lang", "words", "counts", "tokens"])


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and which of them begin a piece (a run without punctuation)."""
    end, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
    ended = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(nothing), end, nothing)
    data = np.frombuffer(ended.buffers()[2], np.uint8) if len(ended) else np.empty(0, np.uint8)
    kind = _KIND[data]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    piece = np.cumsum(kind == _CUT, dtype=np.int32)[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]]))
    return words, np.diff(piece, prepend=-1) != 0


def _packed(numbers: np.ndarray) -> bytes:
    return len(numbers).to_bytes(8, "little") + pa.compress(numbers.astype("<i4").tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], 4 * int.from_bytes(data[:8], "little"), "zstd"), "<i4")


def _indexer(depth: int):
    """An index per shard over its frequent words; all others end a piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                known = batch.column(2)[k].values
                known = known.take(pc.sort_indices(known.field(1)))  # so phrases come in order of their word ids
                tokens = _unpacked(batch.column(1)[k].as_py())
                number = np.zeros(int(tokens.max()) + 1, np.int32)
                number[known.field(0).to_numpy() + 1] = np.arange(1, len(known) + 1)
                bwt = burrows_wheeler(number[tokens], depth)
                yield pa.record_batch([batch.column(0).slice(k, 1), _one_list(known.field(1)), pa.array([len(bwt)]),
                                       pa.array([_packed(bwt)], pa.binary())], ["shard", "ids", "size", "bwt"])
    return run


def burrows_wheeler(text: np.ndarray, depth: int) -> np.ndarray:
    """The word before each suffix, with suffixes in order of their first ``depth`` words.

    0 ends a piece.  Words that stand alone in their piece are left out."""
    word = np.concatenate([[False], text > 0, [False]])
    paired = word[1:-1] & (word[:-2] | word[2:])
    text = np.where(paired, text, 0)[paired | np.concatenate([[False], paired[:-1]])]
    if not len(text):
        return text.astype(np.int32)
    if text[-1]:
        text = np.append(text, 0)
    rank, ended, width = text.astype(np.int64), text == 0, 1
    while True:
        later = np.zeros_like(rank)
        later[:-width] = rank[width:]
        later[ended] = 0
        key = rank * (int(rank.max()) + 1) + later
        order = np.argsort(key)
        width *= 2
        if width >= depth:
            return text[order - 1].astype(np.int32)
        key = key[order]
        rank[order] = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
        ended = ended | np.concatenate([ended[width // 2:], np.ones(width // 2, bool)])


def _extender(longest: int, buckets: int):
    """Each shard's phrases with their counts, packed by length and bucket.

    Starts from pairs of words; if it is known which pairs are ``often`` found in
    all shards, those are not listed again but lead on to longer phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                shard, ids = batch.column(0)[k].as_py(), batch.column(1)[k].values.to_numpy()
                bwt, told = _unpacked(batch.column(3)[k].as_py()), batch.column(4)[k].as_py()

                def often(words: np.ndarray) -> np.ndarray:
                    kept = np.zeros(len(words), bool)
                    rows = dict(_dealt(ids, words, buckets))
                    for part in told:
                        here = rows[part["bucket"]]
                        kept[here] = np.unpackbits(np.frombuffer(part["often"], np.uint8), count=len(here))
                    return kept

                for size, words in extend_phrases(bwt, longest, often if told else None):
                    parts = [(bucket, pack_phrases(ids[words[rows] - 1], size[rows])) for bucket, rows in _dealt(ids, words, buckets)]
                    yield pa.record_batch([pa.array([shard] * len(parts), pa.int64()), pa.array([words.shape[1]] * len(parts), pa.int32()),
                                           pa.array([bucket for bucket, _ in parts], pa.int32()), pa.array([data for _, data in parts], pa.binary())],
                                          ["shard", "length", "bucket", "phrases"])
    return run


def _dealt(ids: np.ndarray, words: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets that phrases of a shard fall into, by hash of their word ids, with the rows of each in order."""
    key = np.zeros(len(words), np.uint64)
    for column in words.T:
        key = mix(key + ids[column - 1].view(np.uint64))
    key = (key % np.uint64(buckets)).astype(np.int32)
    rows = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[rows], prepend=-1))
    return zip(key[rows[starts]].tolist(), np.split(rows, starts[1:])) if len(rows) else iter(())


def pack_phrases(words: np.ndarray, size: np.ndarray) -> bytes:
    """Phrases (a row of word ids each, in order) and their counts; bytes of one weight lie together."""
    table = np.column_stack([np.diff(words[:, 0], prepend=0), words[:, 1:], size]).astype("<i8")
    data = np.ascontiguousarray(table.T).view(np.uint8).reshape(-1, len(table), 8).transpose(0, 2, 1).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack_phrases(data: bytes, length: int) -> np.ndarray:
    """The table that was packed: ``length`` columns of word ids, then the counts."""
    flat = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    table = np.ascontiguousarray(flat.reshape(length + 1, 8, -1).transpose(0, 2, 1)).view("<i8")[:, :, 0].T.copy()
    np.cumsum(table[:, 0], out=table[:, 0])
    return table


def _adder(least: int):
    """Sum up one bucket: its phrases with ``least`` occurrences, and for each shard which of its pairs are among them."""
    def run(bucket: pa.Table) -> pa.Table:
        length = bucket["length"][0].as_py()
        lists = [unpack_phrases(data.as_py(), length) for data in bucket["phrases"]]
        ends = np.cumsum([len(x) for x in lists])
        table = np.concatenate(lists)
        order = np.lexsort(table[:, length - 1::-1].T)
        table = table[order]
        new = np.flatnonzero(np.concatenate([[True], (table[1:, :length] != table[:-1, :length]).any(axis=1)]))
        total = np.add.reduceat(table[:, length], new)
        good = total >= least
        words = table[new[good], :length]
        found = pa.table({"words": pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1, dtype=np.int32) * length), pa.array(words.ravel())),
                          "a": pa.array(total[good])})
        if length == 2:
            kept = np.empty(len(table), bool)
            kept[order] = np.repeat(good, np.diff(new, append=len(table)))
            told = pa.table({"shard": bucket["shard"], "bucket": bucket["bucket"],
                             "often": pa.array([np.packbits(x).tobytes() for x in np.split(kept, ends[:-1])], pa.binary())})
            found = pa.concat_tables([found, told], promote_options="default")
        return pa.table([found[c] if c in found.column_names else pa.nulls(len(found), t) for c, t in _SUMMED_TYPES.items()],
                        names=list(_SUMMED_TYPES))
    return run


def extend_phrases(bwt: np.ndarray, longest: int, often=None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts and words of all phrases of 2 to ``longest`` words, length by length, in order of their words.

    ``often`` tells which pairs of words to go on from; with it, pairs are not listed."""
    total = np.bincount(bwt) if len(bwt) else np.zeros(1, int)
    first = np.repeat(np.arange(len(total), dtype=np.int32), total)
    behind = np.argsort(bwt, kind="stable").astype(np.int32)  # row of the suffix without its first word
    inside = np.where(first > 0, first, np.int32(-1))
    for length in range(2, longest + 1):
        left = inside[behind]
        new = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(left, prepend=-2) != 0))
        size = np.diff(new, append=len(bwt))
        good = (first[new] > 0) & (left[new] >= 0) & (inside[new] >= 0)
        at, size = new[good], size[good]
        words, row = [], at
        for _ in range(length):
            words.append(first[row])
            row = behind[row]
        words = np.stack(words, axis=1)
        if length == 2 and often:
            kept = often(words)
            at, size = at[kept], size[kept]
        else:
            yield size, words
        inside = _labels(len(bwt), at, size)


def _labels(n: int, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each row the number of the interval that it lies in, or -1; intervals come in order."""
    change = np.zeros(n + 1, np.int32)
    change[at + size] = -1
    change[at] += 1  # an interval may begin where another ends
    inside = np.cumsum(change[:-1], dtype=np.int32) > 0
    label = np.full(n, -1, np.int32)
    label[inside] = np.repeat(np.arange(len(at), dtype=np.int32), size)
    return label
