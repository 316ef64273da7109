"""Language identification: sparse multinomial logistic regression on TF-IDF
character n-grams, trained with follow-the-regularized-leader (FTRL-Proximal)
and calibrated by a temperature."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwing.functions.draws import uniform

SAMPLE_ROWS = 3_000
"""Documents that the weights are fitted on, about; n-gram statistics use all."""
LANGUAGE_ROWS = 300
"""Documents of each language among them, at least, or all it has."""
BINS = 1 << 14
_LETTER = regex.compile(r"\p{L}")


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of one to three letters of the whole text: bins and counts.

    Latin letters and all characters from U+00C0 up form words and are
    lower-cased; a text without a letter has none."""
    if not text or not _LETTER.search(text):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    c = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    c = np.where((c >= 97) & (c <= 122) | (c >= 192), c, np.uint32(32)) * np.uint32(0x9E3779B1)
    two = (c[:-1] ^ (c[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B) + c[1:]
    three = (two[:-1] ^ (c[2:] >> np.uint32(11))) * np.uint32(0xC2B2AE35) + c[2:]
    counts = np.bincount(np.concatenate([c, two, three]) >> np.uint32(18), minlength=BINS)
    bins = np.flatnonzero(counts)
    return bins, counts[bins]


def weigh(bins: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values of unit length."""
    x = (1 + np.log(counts)) * idf[bins]
    return x / max(1e-12, np.sqrt(x @ x))


@dataclass
class LanguageModel:
    """Weights by bin and language; ``names`` are the languages in code-point order."""

    names: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        bins, counts = ngrams(text)
        if not len(bins) or not self.names:
            return "und", 0.0
        p = softmax(weigh(bins, counts, self.idf) @ self.weights[bins] / self.temperature)
        return self.names[int(p.argmax())], float(p.max())


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray, str]], idf: np.ndarray, l1: float = 0.02, l2: float = 0.05,
        rate: float = 3.0, passes: int = 4) -> LanguageModel:
    """Fit the weights on (bins, counts, language) rows; a tenth of each language sets the temperature."""
    names = sorted({name for _, _, name in rows})
    if not names:
        return LanguageModel([], idf, np.zeros((BINS, 1)))
    seen, held, learn = Counter(), [], []
    for row in rows:
        seen[row[2]] += 1
        (learn if seen[row[2]] % 10 else held).append(row)
    held = held or learn
    z, n, w = (np.zeros((BINS, len(names))) for _ in range(3))
    for _ in range(passes):
        for bins, counts, name in learn:
            x = weigh(bins, counts, idf)
            # The leader under elastic-net penalties, for the bins in use only.
            zb, nb = z[bins], n[bins]
            wb = np.where(np.abs(zb) <= l1, 0.0, -(zb - np.sign(zb) * l1) / ((1 + np.sqrt(nb)) / rate + l2))
            p = softmax(x @ wb)
            p[names.index(name)] -= 1
            g = x[:, None] * p
            z[bins] = zb + g - (np.sqrt(nb + g * g) - np.sqrt(nb)) / rate * wb
            n[bins] = nb + g * g
    w = np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))
    logits = np.array([weigh(b, c, idf) @ w[b] for b, c, _ in held])
    truth = np.array([names.index(name) for _, _, name in held])
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
            for t in np.geomspace(0.1, 10, 61)}
    return LanguageModel(names, idf, w, float(min(loss, key=loss.get)))


def _measured(text: Column) -> Column:
    @F.arrow_udf("struct<bins: array<int>, counts: array<int>>")
    def run(texts: pa.Array) -> pa.Array:
        rows = [ngrams(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([r[k].astype(np.int32) for r in rows], pa.list_(pa.int32()))
                                           for k in (0, 1)], ["bins", "counts"])
    return run(text)


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a partition hold each n-gram bin; bin -1 counts the texts."""
    seen = np.zeros(BINS + 1, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen[ngrams(text)[0]] += 1
            seen[-1] += 1
    bins = np.flatnonzero(seen)
    yield pa.record_batch([pa.array(np.where(bins == BINS, -1, bins)), pa.array(seen[bins])], ["bin", "texts"])


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    rows: int = SAMPLE_ROWS, least: int = LANGUAGE_ROWS) -> LanguageModel:
    """Fit a model on documents with a language.

    Inverse document frequencies count all of them; the weights are fitted on
    about ``rows``, the same on every run.  A language with a share below ``least``
    documents gets about that many, or all it has, so that rare ones are learned
    too.  Rows with a null language are ignored; without any language the model
    answers ``und``."""
    known = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                        F.col(lang_col).alias("_lang")).where("_lang IS NOT NULL")
    seen = {r.bin: r.texts for r in known.select("_text").mapInArrow(_seen, "bin long, texts long")
            .groupBy("bin").agg(F.sum("texts").alias("texts")).collect()}
    total = seen.pop(-1, 0)
    idf = np.full(BINS, np.log(1 + total) + 1)
    if seen:
        idf[list(seen)] = np.log((1 + total) / (1 + np.array(list(seen.values())))) + 1
    known = known.withColumn("_key", F.xxhash64("_id", "_text"))
    sizes = known.select("_lang", "_key").distinct().groupBy("_lang").agg(F.count("*").alias("_size"))
    share = F.greatest(F.lit(least) / F.col("_size"), F.lit(rows / max(1, total)))
    picked = known.join(F.broadcast(sizes), "_lang").where(uniform(0, "language", F.col("_key")) < share)
    table = picked.dropDuplicates(["_lang", "_key"]).select("_key", "_lang", _measured(F.col("_text")).alias("x")).toArrow()
    sample = [(np.array(r["x"]["bins"]), np.array(r["x"]["counts"]), r["_lang"])
              for r in sorted(table.to_pylist(), key=lambda r: (r["_key"], r["_lang"])) if r["x"]["bins"]]
    return fit(sample, idf)


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for a text column; ``und`` and 0 for a null
    text or one without a letter."""
    @F.arrow_udf("struct<lang: string, score: double>")
    def run(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])
    return run(text)
