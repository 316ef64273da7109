"""Phrase collocations against a plain count of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import pytest

from parkwing.llm import collocations, queries

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def phrases_of(rows, least, top=2000):
    """rows: (lang, text); every rule spelled out with whole-number arithmetic."""
    counts, out = defaultdict(Counter), []
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        total, found = sum(c for p, c in f.items() if len(p) == 1), []
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in held.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        for p, a in held.items():
            if p not in covered:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total, -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def found(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_phrases_of_made_up_texts(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    rng = random.Random(1)
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(["a ", "b\t", "C ", "é ", "d, ", "a b c ", "x\n", "a a a a ", ". "])
                                                      for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", " ... "), ("fr", "only once"), ("en", "long word " * 3000)] + rows[:20]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, words int").repartition(3)
    assert found(collocations.collocations(docs, top=40)) == phrases_of(rows, 30, 40)


def test_phrases_of_nothing(spark):
    for rows in ([], [(None, None)], [("en", "one two")]):
        assert collocations.collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_phrases_of_all_documents(spark, odd_dir):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    assert found(queries.phrase_collocations(spark, odd_dir)) == phrases_of(rows, 30)
