"""Jobs over the raw violation export (every column text) and ticket preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.functions.text import strip_ws, us_date
from parkwing.operators import columns as C
from parkwing.operators import sampling as R
from parkwing.operators.layout import materialize
from parkwing.operators.ordering import dense_row_index
from parkwing.plans.tickets import DEFAULT_IMAGES
from parkwing.session import new_work_dir
from parkwing.sources import files
from parkwing.sources.tables import read_table

# The fourteen kept fields and their record types, in record order.
KEPT_TYPES = [(c, S.SQL_TYPE[c]) for c in S.KEPT_RAW_COLUMNS]


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw violation export: eighteen text columns."""
    return read_table(spark, tables_dir, "violations_raw", S.raw_schema())


def project_ticket_columns(spark: SparkSession, tables_dir: str,
                           rename: dict[str, str] | None = None) -> DataFrame:
    """The fourteen ticket fields, in record order, after an optional rename mapping."""
    df = C.rename_columns(raw(spark, tables_dir), rename or {})
    return C.project_columns(df, S.KEPT_RAW_COLUMNS)


def load_violations(df: DataFrame) -> DataFrame:
    """Type the fourteen kept fields of text rows bound by column name."""
    return C.conform_schema(df, KEPT_TYPES)


def load_raw_violations(spark: SparkSession, tables_dir: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """Typed kept fields with the names of values that do not convert; rows with
    any such value are also written to a quarantine table."""
    typed = load_violations(raw(spark, tables_dir))
    path = quarantine_path or new_work_dir(spark, "raw-quarantine")
    typed.where(F.size("invalid_fields") > 0).write.mode("append").parquet(path)
    return typed


def load_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw export CSV by header names and type the kept fields."""
    text = files.csv_scan(spark, path)
    by_wire = {w: n for n, w in S.RAW_WIRE_NAME.items()}
    return load_violations(C.rename_columns(text, by_wire))


def index_rows_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows numbered 0..n-1 ordered by summons_number, then the other columns
    in table order, as text by code point with nulls first.

    Identical rows are interchangeable, so ties between them are broken by
    their position in the input files; that keeps every row's sort key unique
    and lets the range partitioning split even a huge group of copies."""
    df = raw(spark, tables_dir).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"))
    order = ["summons_number", *[c for c in S.RAW_COLUMNS if c != "summons_number"]]
    indexed = dense_row_index(df, [*[F.col(c).asc_nulls_first() for c in order], "_file", "_pos"], "row_index")
    return indexed.select("row_index", *S.RAW_COLUMNS)


def sample_violations_exact(spark: SparkSession, tables_dir: str, seed: int = 7, n: int = 10_000) -> DataFrame:
    """An exact-size uniform sample of raw rows, reproducible by seed."""
    return R.sample_exact(raw(spark, tables_dir), seed, n)


def prepare(raw_df: DataFrame, seed: int, n: int = 10_000, p: float = 0.01,
            drones: list[str] | None = None, images: list[str] | None = None,
            box: dict | None = None) -> DataFrame:
    """Raw export rows into prepared tickets.

    Keeps the fourteen ticket fields as text, draws an exact sample of ``n``
    rows, numbers them 0..k-1 in draw order, then adds the alert flag, drone,
    image and masked coordinates, each drawn from the seed and row_id."""
    kept = C.project_columns(raw_df, S.KEPT_RAW_COLUMNS)
    sampled = R.sample_exact(kept, seed, n, rank="row_id")
    t = R.bernoulli_flag(sampled, "row_id", seed, p, "alert")
    t = R.assign_category(t, "drone_id", drones or R.DEFAULT_DRONES, "row_id", seed)
    t = R.assign_category(t, "image_id", images or DEFAULT_IMAGES, "row_id", seed)
    t = R.uniform_coordinates(t, "row_id", seed, box)
    cols = ["row_id", *S.KEPT_RAW_COLUMNS, "alert", "image_id", "drone_id"]
    return t.select(*cols)


def prepared_header() -> dict[str, str]:
    """Prepared-file header names: blank index, then wire names."""
    return {"row_id": "", **{c: S.WIRE_NAME[c] for c in S.TICKET_COLUMNS if c != "row_id"}}


def write_prepared_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write prepared tickets as the ticket CSV file format (blank index header, wire names)."""
    names = prepared_header()
    files.csv_write(df.select(*[F.col(c).alias(names[c]) for c in df.columns]), path, mode)


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared ticket CSV by header name; text stays text, as written."""
    text = files.csv_scan(spark, path)
    by_wire = {"_c0": "row_id", **{v: k for k, v in prepared_header().items() if k != "row_id"}}
    named = C.rename_columns(text, by_wire)
    cols = ["row_id", *S.KEPT_RAW_COLUMNS, "alert", "image_id", "drone_id"]
    types = {"row_id": "bigint", "latitude": "double", "longitude": "double", "alert": "int"}
    return named.select(*[F.col(f"`{c}`").try_cast(types.get(c, "string")).alias(c) for c in cols])


def prepare_tickets(spark: SparkSession, tables_dir: str, seed: int = 7, n: int = 10_000,
                    p: float = 0.01, out_path: str | None = None) -> DataFrame:
    """Prepare tickets from the raw export, write the ticket CSV and read it back."""
    path = out_path or new_work_dir(spark, "prepared-tickets")
    write_prepared_csv(prepare(raw(spark, tables_dir), seed, n, p), path)
    return read_prepared_csv(spark, path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw export CSV as text columns bound by header name.

    Headers may be the snake-case table names or the export's wire names
    (``Summons Number``, ...); columns may come in any order, and columns the
    export does not define are ignored.  Missing columns are null."""
    text = files.csv_scan(spark, path)
    by_wire = {w: n for n, w in S.RAW_WIRE_NAME.items()}
    named = C.rename_columns(text, by_wire)
    present = set(named.columns)
    return named.select(*[(F.col(f"`{c}`") if c in present else F.lit(None).cast("string")).alias(c)
                          for c in S.RAW_COLUMNS])


def prepare_from_csv(spark: SparkSession, raw_csv: str, out_path: str, seed: int, n: int = 10_000,
                     p: float = 0.01, **options) -> DataFrame:
    """Prepare tickets from a raw export CSV (bound by header) into a ticket CSV; returns it read back."""
    write_prepared_csv(prepare(read_raw_csv(spark, raw_csv), seed, n, p, **options), out_path)
    return read_prepared_csv(spark, out_path)


def raw_duplicate_summons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summons numbers on two or more raw rows, with how many distinct versions.

    Repeated summons numbers are found first from the summons column alone;
    only their rows are then compared on all eighteen columns."""
    df = raw(spark, tables_dir)
    repeated = (df.groupBy("summons_number").agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") >= 2))
    rows = df.join(repeated.select("summons_number"), "summons_number", "left_semi")
    versions = R.collapse_copies(rows, "_n").groupBy("summons_number").agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(versions, "summons_number").select("summons_number", "row_count", "versions")


# Form each raw column must have to count as valid (after trimming).
_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_TIME = r"^(0[1-9]|1[0-2])[0-5][0-9][AP]\z"
RAW_FORMS = {
    "summons_number": _WHOLE, "violation_code": _WHOLE, "vehicle_expiration_date": _WHOLE,
    "issuer_precinct": _WHOLE, "vehicle_year": _DECIMAL, "latitude": _DECIMAL,
    "longitude": _DECIMAL, "violation_time": _TIME, "issue_date": "date",
}


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: rows, missing, padded and invalid values, in one scan."""
    df = raw(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in S.RAW_COLUMNS:
        v = F.col(c)
        t = strip_ws(v)
        missing = v.isNull() | (t == "")
        padded = ~missing & (v != t)
        form = RAW_FORMS.get(c)
        if form is None:
            invalid = F.lit(False)
        elif form == "date":
            invalid = ~missing & us_date(t).isNull()
        else:
            invalid = ~missing & ~t.rlike(form)
        aggs += [F.count(F.when(missing, True)).alias(f"m_{c}"),
                 F.count(F.when(padded, True)).alias(f"p_{c}"),
                 F.count(F.when(invalid, True)).alias(f"i_{c}")]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `m_{c}`, `p_{c}`, `i_{c}`" for c in S.RAW_COLUMNS)
    return one.selectExpr(
        f"stack({len(S.RAW_COLUMNS)}, {stack}) as (column_name, missing, padded, invalid)",
        "_rows as rows").select("column_name", "rows", "missing", "padded", "invalid")


def tickets_vs_raw_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets that match no raw row on summons text and eight text fields
    (raw empty text counts as null); reason says whether the summons is absent."""
    from parkwing.plans.tickets import tickets as read_tickets
    t = read_tickets(spark, tables_dir)
    fields = ["plate_id", "registration_state", "plate_type", "issue_date", "vehicle_body_type",
              "vehicle_make", "violation_time", "vehicle_color"]
    r = raw(spark, tables_dir).select(
        F.col("summons_number").alias("_s"), *[F.nullif(F.col(c), F.lit("")).alias(f"_r_{c}") for c in fields])
    tk = t.select("row_id", "summons_number", F.col("summons_number").cast("string").alias("_s"), *fields)
    cond = tk["_s"] == r["_s"]
    for c in fields:
        cond = cond & tk[c].eqNullSafe(r[f"_r_{c}"])
    # Only raw rows whose summons appears among the tickets can matter; the
    # semi-join prunes the (much larger) export before the wide anti-join.
    r = r.join(tk.select("_s").distinct(), "_s", "left_semi")
    unmatched = tk.join(r.distinct(), cond, "left_anti")
    known = r.select("_s").distinct()
    return (unmatched.join(known.withColumn("_known", F.lit(True)), "_s", "left")
            .select("row_id", "summons_number",
                    F.when(F.col("_known"), "changed").otherwise("absent").alias("reason")))


def infer_raw_types(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Find the narrowest lossless type of each raw column and write the export as a table of these types."""
    rows = raw(spark, tables_dir)
    types = materialize(C.narrowest_types(rows), "raw-types")
    C.with_narrowest_types(rows, types).write.mode("error").parquet(out_path or new_work_dir(spark, "typed-violations"))
    return types
