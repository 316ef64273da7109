"""Secret scans with a ledger of texts that were scanned before.

A text is known by its SHA-256, so a version that occurs at many places, or
again in a later run, is scanned once per rule version.  The ledger is a folder
with two Parquet tables: ``findings`` (text, rule, span) and ``scanned`` (text,
rule).  Findings are written first: after a crash in between, the texts are
scanned again, and equal findings count once.  Everything is built from column
functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkwing.operators.layout import materialize
from parkwing.sources.tables import is_directory


@dataclass(frozen=True)
class Rule:
    """What one kind of secret looks like; group ``value`` must have ``least`` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)

_SCANNED = "blob string, rule string"
_FINDINGS = "blob string, rule string, start int, end int"


def blob_of(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if is_directory(spark, path) else spark.createDataFrame([], schema)


def _hits(text: Column, rule: Rule) -> Column:
    """For each match of a rule, in order: the lengths of the text before it, of the match and of its value."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value)) if rule.value else found
    lengths = F.arrays_zip(*[F.transform(a, F.length).alias(n) for a, n in (
        (F.split(text, rule.pattern, -1), "gap"), (found, "size"), (values, "value"))])
    hits = F.transform(lengths, lambda h: F.struct(F.lit(rule.name).alias("rule"), h["gap"].alias("gap"), h["size"].alias("size"),
                                                   (h["value"] >= rule.least).alias("valid")))
    return F.when(text.rlike(rule.pattern), hits)


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Scan the texts that ``ledger`` doesn't know under these rules, and record them.

    Returns the findings of all texts of ``docs``, old ones included: ``blob``
    and ``spans``, an array of (start, rank, kind, end) in this order, where rank
    is the kind's place in ``rules``; texts without findings have no row.
    Positions count code points from 0, ends are exclusive."""
    spark = docs.sparkSession
    names = [r.name for r in rules]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("blob", blob_of(F.col("text")))
    known = _table(spark, f"{ledger}/scanned", _SCANNED).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    todo = texts.groupBy("blob").agg(F.min("id").alias("id")).join(known, "blob", "left").select(
        "blob", "id", F.array_except(F.lit(names), F.coalesce("done", F.array().cast("array<string>"))).alias("rules"))
    todo = materialize(todo.where(F.size("rules") > 0), "unscanned-texts").alias("todo")
    # One place of each unknown text is read; the key holds the id, so copies don't meet in one task.
    unseen = texts.join(todo, (texts.blob == F.col("todo.blob")) & texts.id.eqNullSafe(F.col("todo.id"))).select(
        "todo.blob", "rules", "text")
    none = F.array().cast("array<struct<rule:string,gap:int,size:int,valid:boolean>>")
    hits = unseen.select("blob", F.posexplode(F.concat(*[
        F.coalesce(F.when(F.array_contains("rules", r.name), _hits(F.col("text"), r)), none) for r in rules])))
    hits = hits.select("blob", "pos", "col.*").dropDuplicates(["blob", "pos"])
    before = Window.partitionBy("blob", "rule").orderBy("pos")
    found = hits.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before).cast("int")).where("valid").select(
        "blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end")
    found.write.mode("append").parquet(f"{ledger}/findings")
    todo.select("blob", F.explode("rules").alias("rule")).write.mode("append").parquet(f"{ledger}/scanned")
    kinds = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    return _table(spark, f"{ledger}/findings", _FINDINGS).where(F.col("rule").isin(names)).groupBy("blob").agg(
        F.array_sort(F.collect_set(F.struct("start", kinds[F.col("rule")].alias("rank"),
                                            F.substring_index("rule", "@", 1).alias("kind"), "end"))).alias("spans")
    ).join(texts.select("blob").distinct(), "blob", "left_semi")


def findings_by_document(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row per input row: the id column and ``spans`` (see ``scan``), empty without findings.

    Null and empty texts have no findings; repeated rows are kept."""
    found = scan(docs, ledger, rules, id_col, text_col)
    places = docs.select(id_col, blob_of(F.col(text_col)).alias("blob"))
    none = F.array().cast(found.schema["spans"].dataType)
    return places.join(found, "blob", "left").select(id_col, F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, mark: str = "<secret>",
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text column replaced by ``mark``; overlapping
    secrets by one.  Columns, rows and other texts stay as they are."""
    found = scan(docs, ledger, rules, id_col, text_col).select("blob", F.explode("spans").alias("s")).select("blob", "s.*")
    before = Window.partitionBy("blob").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = found.withColumn("first", F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int"))
    merged = covered.withColumn("run", F.sum("first").over(Window.partitionBy("blob").orderBy("start", "end"))).groupBy(
        "blob", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = merged.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    text = F.col(text_col)
    joined = docs.withColumn("_blob", blob_of(text)).join(merged.withColumnRenamed("blob", "_blob"), "_blob", "left")
    ends = F.concat(F.array(F.lit(0)), F.col("_cuts.end"))
    starts = F.concat(F.col("_cuts.start"), F.array(F.length(text)))
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(text, a + 1, b - a))
    return joined.withColumn(text_col, F.when(F.col("_cuts").isNull(), text).otherwise(
        F.array_join(pieces, mark))).select(*docs.columns)
