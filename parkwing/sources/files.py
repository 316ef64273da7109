"""CSV and text files.

CSV is read by header name: every column comes in as text under its header,
so extra or reordered columns cannot shift values, and typing is a separate,
checked step (``parkwing.operators.columns.conform_schema``).  The writer
options keep text byte-exact on a round trip: no white-space trimming, quotes
doubled rather than backslash-escaped, empty text distinct from null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parkwing.operators.columns import narrowest_types, with_narrowest_types
from parkwing.operators.layout import materialize

# Writer options that keep text byte-exact: no white-space trimming, quotes
# doubled rather than backslash-escaped, empty text written as "" and null as
# nothing at all.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "encoding": "UTF-8",
}

# Reader options matching the writer: a quoted empty field is empty text, an
# unquoted empty field is null (the null marker is a character CSV text never
# holds, so only a truly empty field becomes null).
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "\u0000",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             infer: bool = False, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header.

    Without ``schema`` every column is text named by its header (a blank
    header cell becomes ``_c0``).  With ``schema`` its fields are bound to the
    header by *name*; columns the schema does not list are ignored and listed
    fields missing from the file come back null.  ``infer=True`` reads the files
    once more to find types that lose nothing: codes such as ``0752`` stay text.
    Set ``multi_line=False`` for files whose values hold no line breaks: large
    files are then split over tasks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
    df = reader.option("inferSchema", "false").csv(path)
    if schema is None:
        return with_narrowest_types(df, narrowest_types(df)) if infer else df
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def csv_write(df: DataFrame, path: str, mode: str = "error", max_records: int | None = None) -> None:
    """Write CSV with a header, keeping text byte-exact (see ``CSV_WRITE_OPTIONS``)."""
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    writer.csv(path)


def text_scan(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read text files, one row per line, into a column ``value``.

    Only a line feed ends a line; a carriage return belongs to the text."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=recursive)


def text_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Read text files as ``file_path, line_no, value`` with 1-based line numbers.

    Large files are split over tasks, and no task needs a whole file."""
    return number_lines(with_splits(text_scan(spark, path, recursive)))


def with_splits(lines: DataFrame) -> DataFrame:
    """Lines of text files with their file and the start of the split they were read in."""
    return lines.select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_block_start").alias("_split"), "value")


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of whole files (``with_splits``): ``file_path, line_no, value``.

    A task reads the lines of a split in order, so a line's place in its split
    and the number of lines in earlier splits of the file give its number.
    Lines stay where they were read; only counts, one for each split, are
    shuffled.  The stamped lines are written once, because another scan of the
    files might split them differently."""
    stamped = materialize(lines.withColumn("_at", F.monotonically_increasing_id()), "lines")
    splits = stamped.groupBy("file_path", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")
    # Written first, the counts have a known size: Spark broadcasts them below its threshold.
    shifts = materialize(splits.select("file_path", "_split", shift.alias("_shift")), "line-counts")
    return stamped.join(shifts, ["file_path", "_split"]).select(
        "file_path", (F.col("_at") + F.col("_shift")).cast("bigint").alias("line_no"), "value")


def text_write(df: DataFrame, path: str, mode: str = "error", max_records: int | None = None) -> None:
    """Write one uncompressed line per row of the single string column."""
    writer = df.write.mode(mode).option("compression", "none")
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    writer.text(path)
