"""Document operators against plain Python versions, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

import corpus_pipeline
from parkwing.llm import bpe, jaccard_join, language, mixing, quality, queries, secrets, sharding, token_files
from parkwing.llm.components import local_roots

SPACE = "\x20\x09-\x0D"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, ids=None, sources=None):
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, "en", (sources or ["s"] * len(texts))[k], len(t or "")) for k, (i, t) in
                                  enumerate(zip(ids, texts))], SCHEMA)


def shingles(text, width):
    words = re.findall(f"[^{SPACE}]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def classes(texts, ids, width, percent):
    sets, root = [shingles(t, width) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = root[a], root[b]
            root = [new if r == old else r for r in root]
    low = {r: min(i for i, x in zip(ids, root) if x == r) for r in set(root)}
    return sorted((i, len(s), low[r]) for i, s, r in zip(ids, sets, root))


def near_texts(seed=1):
    """Families of edited copies, texts that share a passage, copies, odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    passage, out = [word() for _ in range(30)], [None, "", "  \n", "one", "One", "one two", "x y z", "one"]
    for size in (12, 60, 150):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(size)] = word()
            out.append(" ".join(copy))
        out += [" ".join(passage + [word() for _ in range(size)]) for _ in range(10)]
    return out + out[-40:-30]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_copies(spark, width, percent):
    texts = near_texts()
    ids = random.Random(2).sample(range(1000), len(texts))
    got = jaccard_join.near_copies(table(spark, texts, ids).withColumn("point", F.lit("clash")), width, percent).collect()
    assert sorted(map(tuple, got)) == classes(texts, ids, width, percent)


def test_common_shingles_alone_make_no_suspects(spark):
    rng = random.Random(4)
    word = [f"w{i}" for i in range(12)]  # so few words that most shingles occur in several texts
    texts = [" ".join(rng.choice(word) for _ in range(300)) for _ in range(60)]
    docs = table(spark, texts + [texts[0] + " end"]).withColumn("key", F.col("doc_id"))
    points = docs.select("doc_id", "text", "key").mapInArrow(jaccard_join._pointer(3, 90), (
        "doc_id long, key long, point long, n int, sure boolean, pieces array<long>, goals array<long>"))
    assert jaccard_join._suspects(docs, points, 3, 90).count() == 2


def test_large_regions_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", 7)
    monkeypatch.setattr(jaccard_join, "_PIVOTS", 3)
    texts = near_texts(3)
    got = jaccard_join.near_copies(table(spark, texts), 3, 90).collect()
    assert sorted(map(tuple, got)) == classes(texts, list(range(len(texts))), 3, 90)


def test_near_copies_of_nothing_and_of_repeated_ids(spark):
    assert jaccard_join.near_copies(table(spark, [])).count() == 0
    got = jaccard_join.near_copies(table(spark, ["a b c d e f", "a b c d e f", "g", None], [4, 4, 4, 5])).collect()
    assert sorted(map(tuple, got)) == [(4, 1, 4), (4, 2, 4), (4, 2, 4), (5, 0, 5)]


# Keys made up for the test; none opens anything.
SECRETS = ["password = hunter2hunter2", "token: ab secret: abcdefghij", "AKIA" + "Q7" * 8, "é😀 api_key='" + "0f" * 20 + "'",
           "f" * 31 + " " + "e" * 32, "TOKEN=short", "", None, "nothing here", "password = hunter2hunter2"]


def expected_spans(text):
    text, found = text or "", []
    for rank, (kind, pattern, group, least) in enumerate((
            ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
            ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32))):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def test_near_copies_without_ids(spark):
    texts = ["a b c d e f", "g h i j k l", "a b c d e f", None, "m"] * 3
    docs = table(spark, texts).withColumn("doc_id", F.lit(None).cast("long"))
    got = jaccard_join.near_copies(docs).collect()
    assert sorted(r.n_shingles for r in got) == [0] * 3 + [1] * 3 + [2] * 9 and {r.component_id for r in got} == {None}


def test_exact_ties_of_very_large_sets():
    common, own = np.arange(720_009, dtype=np.uint64), np.arange(10**6, 10**6 + 80_001, dtype=np.uint64)
    for more, linked in ((0, 1), (1, 0)):  # 720,009 of 800,010 shingles are 90 %, of 800,011 they aren't
        sets = [common, np.concatenate([common, own, np.arange(10**7, 10**7 + more, dtype=np.uint64)])]
        assert len(jaccard_join.link_sets(sets, 90)[0]) == linked


def test_secrets_and_their_ledger(spark, work_dir):
    docs, ledger = table(spark, SECRETS), f"{work_dir}/ledger"
    for _ in range(2):  # the second run finds everything in the ledger
        got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.findings_by_document(docs, ledger).collect()}
        assert got == {i: expected_spans(t) for i, t in enumerate(SECRETS)}
        assert spark.read.parquet(f"{ledger}/scanned").count() == 3 * len({t or "" for t in SECRETS})
    clean = {r.doc_id: r.text for r in secrets.redact(docs, ledger).collect()}
    assert clean[0] == "<secret>" and clean[1] == "token: ab <secret>" and clean[3] == "é😀 <secret>'"
    assert [clean[i] for i in (5, 6, 7, 8)] == ["TOKEN=short", "", None, "nothing here"]


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Library.from_file(path), random.Random(4)
    texts = [None, "", "aaaaaaaaaaaaa aaa", "<|endoftext|>Hi <|start", "ΑΣΣ İ ǅ", "a\x1cb\x85c\x00", "it's THEY'LL 12½³", "漢字 नमस्ते 😀😀", "xy" * 900]
    texts += ["Əliyev said", *(f"{chr(c)}liyev a{chr(c)}" for c in range(0xC0, 0x250))]
    texts += ["".join(rng.choice("abehinorst 's1!é漢") for _ in range(80)) for _ in range(300)]
    got = bpe.encode_documents(table(spark, texts).withColumn("tokens", F.lit(1)), decoded=True).collect()
    for row in got:
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.tokens == want and row.decoded == library.decode(want, skip_special_tokens=False)
    again = bpe.decode_documents(spark.createDataFrame([(1, got[5].tokens), (2, None)], "i int, tokens array<int>")).collect()
    assert {r.i: r.text for r in again} == {1: got[5].decoded, 2: ""}


def test_tokens_in_flat_files(spark, work_dir):
    rng, folder, want = random.Random(5), f"{work_dir}/tokens", []
    os.makedirs(folder)
    for name, lengths, tail in (("a", [3, 0, 40, 1, 0], 0), ("b", [100], 7), ("c", [], 5), ("d", [], 0)):
        ids, at = [], 0
        for k, n in enumerate(lengths):
            want.append((name, k, at, n, True))
            ids += [rng.randrange(1, 60000) for _ in range(n)] + [0]
            at += n + 1
        if tail:
            want.append((name, len(lengths), at, tail, False))
        np.array(ids + [256] * tail, "<u2").tofile(f"{folder}/{name}")  # 256 holds a zero byte on each side
    got = token_files.count_tokens(spark, folder, 0, block_bytes=16).collect()
    assert sorted((os.path.basename(r.path), r.doc_no, r.start, r.n_tokens, r.closed) for r in got) == sorted(want)


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 40 and np.mean([r.predicted == r.quality for r in rows]) > 0.95
    for given in (labels.limit(0), labels.where("quality = 1")):
        model = quality.learn_ranking(docs, given)
        scores = table(spark, [None, "", "a"]).select(quality.quality_score(model, F.col("text")).alias("s")).collect()
        assert all(r.s >= model.threshold for r in scores)


def test_quality_learns_from_all_labels(spark, monkeypatch):
    texts = [f"word {'x' * (i % 7)} {i}" if i % 10 else f"# {i} ## {i}" for i in range(12_000)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    monkeypatch.setattr(quality, "BLOCK_ROWS", 2000)  # the rarer label is in every block
    model = quality.learn_ranking(docs, labels)
    x = np.array([quality.features(np.frombuffer(t.encode(), np.uint8)) for t in texts])
    assert np.allclose(model.mean, x.mean(axis=0), rtol=1e-9, atol=1e-12)
    assert ((model.scores(x) >= model.threshold) == (np.arange(12_000) % 10 != 0)).all()


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_language(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows if r.lang]) > 0.95
    model = language.learn_languages(table(spark, []))
    assert model.predict("word") == ("und", 0.0)
    model = language.learn_languages(table(spark, ["the word", "another"] * 3))
    assert {model.predict(t) for t in (None, "12 !", "½", "²³", "①")} == {("und", 0.0)} and model.predict("word")[0] == "en"


def test_rare_languages_are_learned(spark):
    docs = table(spark, ["habari ya asubuhi"] * 3 + ["the weather of the week"] * 3000)
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 3, "sw").otherwise("en"))
    model = language.learn_languages(docs, rows=50)
    assert [model.predict(t)[0] for t in ("habari ya asubuhi", "the week")] == ["sw", "en"]


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(2000)]
    docs = table(spark, ["w " * int(rng.expovariate(0.02)) for _ in sources], sources=sources)
    rows = mixing.mix(docs.repartition(7), queries.word_count(F.col("text"))).collect()
    assert rows and sorted(rows, key=str) == sorted(mixing.mix(docs, queries.word_count(F.col("text"))).collect(), key=str)
    total, left, sizes = sum(r.size for r in rows), {"a": 5, "b": 2, "c": 1, None: 5}, {r.source: r.source_size for r in rows}
    full = {}
    while over := [s for s in left if left[s] * (total - sum(full.values())) / sum(left.values()) > 3 * sizes[s] + 1e-6]:
        full |= {s: 3 * sizes[s] for s in over}
        left = {s: w for s, w in left.items() if s not in over}
    rest = total - sum(full.values())
    want = full | {s: w * rest / sum(left.values()) for s, w in left.items()}
    for s in sizes:
        mine = [r for r in rows if r.source == s]
        assert mine[0].target == pytest.approx(want[s]) and max(r.copies for r in mine) <= 3
        assert sum(r.size * r.copies for r in mine) == pytest.approx(want[s], rel=0.01)
    assert mixing.mix(table(spark, []), F.length("text")).count() == 0
    assert [r.copies for r in mixing.mix(table(spark, [None, ""]), queries.word_count(F.col("text"))).collect()] == [0, 0]


@pytest.mark.parametrize("long", [20_000, 30_000])
def test_mix_meets_targets_beside_a_long_document(spark, long):
    docs = table(spark, ["w" * long] + ["w" * 100] * 1000 + ["w" * 1000] * 100, sources=["a"] * 1001 + ["b"] * 100)
    first = F.when(F.col("doc_id") == 0, 9.0).otherwise(1.0)  # the long document is drawn early
    rows = mixing.mix(docs, F.length("text"), weights=(1, 19), appeal=first).where("source = 'a'").collect()
    assert rows[0].target < long and abs(sum(r.size * r.copies for r in rows) - rows[0].target) <= 50


def test_documents_enter_the_mix_as_often_as_their_appeal_says(spark):
    # Source b misses 4/7 of its size: short and long documents share it by the logarithm of their sizes.
    texts = [("a" if i % 4 < 2 else "b", "x" * (10 if i % 2 else 100), i) for i in range(16_000)]
    docs = spark.createDataFrame(texts, "source string, text string, doc_id long")
    taken = {r.size: r.share for r in mixing.mix(docs, F.length("text")).where("source = 'b'").groupBy("size").agg(
        F.avg("copies").alias("share")).collect()}
    unit = 110 * 4 / 7 / (10 * math.log(11) + 100 * math.log(101))
    assert abs(taken[10] - unit * math.log(11)) < 0.03 and abs(taken[100] - unit * math.log(101)) < 0.03


def test_pivots_lose_no_link_at_any_size():
    rng = np.random.default_rng(4)
    for groups, members in ((1, 13), (9, 5), (30, 20)):
        sets = []
        for _ in range(groups):
            base = rng.integers(0, 2**63, 200, dtype=np.uint64)
            sets += [np.unique(np.concatenate([base[rng.random(200) > 0.07], base[:150]])) for _ in range(members)]
        plain = {(i, j) for i in range(len(sets)) for j in range(i) if
                 100 * len(np.intersect1d(sets[i], sets[j])) >= 95 * len(np.union1d(sets[i], sets[j]))}
        root = local_roots(len(sets), *np.array(sorted(plain)).T)
        a, b = jaccard_join.link_sets(sets, 95)
        assert (local_roots(len(sets), a, b) == root).all() and len(plain)


def test_shards(spark):
    ids = [None, 7, 7, -3, *range(100, 3000)]
    rows = sharding.assign_shards(spark.createDataFrame([(i, "x") for i in ids], "doc_id long, shard string"), 9).collect()
    assert len(rows) == len(ids) and len({r.shard for r in rows if r.doc_id == 7}) == 1
    for shard in range(9):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {9} and len(moved) < 0.15 * len(rows)


def test_pipeline_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.columns == docs.columns and stage(spark, docs.limit(0), odd_dir).count() == 0
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, ["a b c d e f g"] * 3 + [None, ""], [3, 1, 2, 5, 4]), odd_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]
    assert corpus_pipeline.encode(spark, docs.limit(3), odd_dir).count() == 3


def test_pipeline_keeps_documents_without_ids_of_their_own(spark, odd_dir):
    texts = ["a b c d e f g", "h i j k l m n", "o p q r s t u", "v w x y z", "a b c d e f g", "h i j k l m n"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in zip([None, None, 7, 7, 7, 3], texts)], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, odd_dir).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(3, texts[1]), (7, texts[0]), (7, texts[2]), (7, texts[3])]
    mixed = corpus_pipeline.mix_sources(spark, docs, odd_dir).collect()  # one source keeps its size
    assert sorted(r.text for r in mixed) == sorted(texts)


def test_digests_of_an_empty_text(spark, work_dir):
    table(spark, [None]).write.parquet(f"{work_dir}/one/documents.parquet")
    empty = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in queries.token_digests(spark, f"{work_dir}/one").collect()] == [(0, 0, empty, empty)]
