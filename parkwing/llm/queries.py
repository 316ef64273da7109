"""The corpus operators applied to whole tables, with the parameters of production.

Each takes the session and a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing.llm import (
    bpe, collocations, hamming_index, jaccard_join, language, mixing, quality, secrets, sharding, vector_join)
from parkwing.session import new_work_dir
from parkwing.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold (0 to ``folds`` - 1) of each document, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")), F.lit(0)) % folds


def word_count(text: Column) -> Column:
    """Runs of anything but spaces and tabs, line feeds and the like; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def near_copy_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other: three-word shingles, Jaccard index 0.9."""
    return jaccard_join.near_copies(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in each document: counts by kind and their spans.

    ``ledger`` names the folder that remembers scanned texts; a new one by default."""
    found = secrets.findings_by_document(read_table(spark, tables_dir, "documents"), ledger or new_work_dir(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def near_copy_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings are near copies of each other: cosine 0.95."""
    return vector_join.near_vectors(read_table(spark, tables_dir, "embeddings"), 0.95)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return hamming_index.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's token count, and digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_documents(docs, tokenizer, decoded=True)
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    model = quality.learn_ranking(docs, labels)
    return docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                       quality.quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= model.threshold).cast("int"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document so that sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs, word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(fold("doc_id", 4) != 2))
    found = language.language_of(model, F.col("text"))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and its slot there; one more shard moves documents only to itself."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 firmest phrases of two to four words that occur 30 times or more."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
