"""From raw documents to training tokens: five stages over the documents table.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns documents (the last one returns tokens).
``run`` writes every stage's result as Parquet and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing.llm import bpe, jaccard_join, mixing, quality, secrets
from parkwing.llm.queries import word_count
from parkwing.operators.layout import materialize, numbered_in
from parkwing.operators.ordering import dense_row_index
from parkwing.session import new_work_dir
from parkwing.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects.

    The ranking is learned from the labelled rows of the documents table."""
    model = quality.learn_ranking(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text")) >= model.threshold)


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number of their own (``_row``), as ids may be null or repeated.

    Documents read straight from Parquet files are numbered by their place there;
    others are written first."""
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        docs = materialize(docs, "documents")
    placed = docs.withColumns({"_path": F.col("_metadata.file_path"), "_place": F.col("_metadata.row_index")})
    files = materialize(dense_row_index(placed.select("_path").distinct(), ["_path"], "_file"), "document-files")
    return placed.join(files, "_path").withColumn("_row", F.shiftleft("_file", 40) + F.col("_place")).drop("_path", "_place", "_file")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Rows are told apart by number, so different texts stay even if their ids are
    null or the same.  Documents without words are copies of each other."""
    rows = _numbered(docs)
    classes = jaccard_join.near_copies(rows, words=5, percent=80, id_col="_row")
    group = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    kept = classes.join(rows.select("_row", "doc_id"), "_row").groupBy(group.alias("group")).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    return numbered_in(rows, kept, F.col("_row")).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; ``n_chars`` follows the text."""
    clean = secrets.redact(docs, new_work_dir(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    rows = _numbered(docs)
    copies = mixing.mix(rows, word_count(F.col("text")), row_col="_row").where("copies > 0").select("_row", "copies")
    return rows.join(copies, "_row").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, beside its id, language and source."""
    return bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
