"""Projection, renaming, typing and filtering of ticket tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.functions.text import strip_ws

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_WHOLE = r"^[+-]?([0-9]+(\.0*)?|\.0+)\z"


def project_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the order given."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def rename_columns(df: DataFrame, names: Mapping[str, str] | list[str]) -> DataFrame:
    """Rename by a mapping (names not in ``df`` are ignored) or by position (a list)."""
    if isinstance(names, Mapping):
        present = {k: v for k, v in names.items() if k in df.columns}
        return df.withColumnsRenamed(present) if present else df
    return df.toDF(*names)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns; names not in ``df`` are ignored."""
    return df.drop(*columns)


def add_constant_columns(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add (or replace) columns holding one constant value each."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def filter_alerts(df: DataFrame, flag: str = "alert") -> DataFrame:
    """Rows whose flag equals 1; other values and nulls are dropped."""
    return df.where(F.col(flag) == 1)


def flatten_struct(df: DataFrame, column: str, keep: Iterable[str] = ()) -> DataFrame:
    """Lift every field of a struct column to the top level."""
    return df.select(*[F.col(c) for c in keep], f"{column}.*")


def split_by_device(df: DataFrame, devices: DataFrame, key: str = "drone_id",
                    device_key: str = "drone_id") -> DataFrame:
    """Rows whose device id equals a listed id exactly; others and nulls are dropped.

    The registry is joined (Spark broadcasts it when its measured size is
    small), so the whole table is split in one pass; write the result with
    ``partitionBy(key)`` to get one folder per device."""
    listed = devices.select(F.col(device_key).alias("_listed")).where(F.col("_listed").isNotNull())
    return df.join(listed.distinct(), F.col(key) == F.col("_listed"), "left_semi")


def unlisted_devices(df: DataFrame, devices: DataFrame, key: str = "drone_id",
                     device_key: str = "drone_id") -> DataFrame:
    """Rows whose device id is null or matches no listed id exactly."""
    listed = devices.select(F.col(device_key).alias("_listed")).where(F.col("_listed").isNotNull())
    return df.join(listed.distinct(), F.col(key) == F.col("_listed"), "left_anti")


def null_fields(columns: Iterable[str]) -> Column:
    """Array of the named columns that are null, in the given order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def validate_required(df: DataFrame, required: Iterable[str] = S.REQUIRED_NUMERIC,
                      name: str = "invalid_fields") -> DataFrame:
    """Add ``invalid_fields`` (required columns that are null) and ``valid``."""
    return (df.withColumn(name, null_fields(required))
              .withColumn("valid", F.size(F.col(name)) == 0))


def _text_to(c: Column, sql_type: str) -> tuple[Column, Column]:
    """Strict text conversion: (value, failed) for a numeric target type.

    Surrounding spaces are ignored; empty text is null and not a failure.  A
    value converts only when it is a plain decimal the type holds without loss."""
    t = strip_ws(c)
    blank = t.isNull() | (t == "")
    if sql_type == "double":
        value = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        # Texts with more digits than a double tells apart, or out of its range, don't come back equal.
        exact = "decimal(38,18)"
        value = F.when(F.coalesce(value.try_cast(exact) == t.try_cast(exact), F.lit(False)), value)
    else:
        value = F.when(t.rlike(_WHOLE), t.try_cast("decimal(38,0)").try_cast(sql_type))
    failed = ~blank & value.isNull()
    return F.when(~blank, value), F.coalesce(failed, F.lit(False))


def conform_schema(df: DataFrame, fields: list[tuple[str, str]],
                   name: str = "invalid_fields") -> DataFrame:
    """Bind text columns by name to typed fields, listing values that do not convert.

    ``fields`` is ``[(column, sql_type)]`` in output order.  Text fields are
    copied unchanged except that empty text becomes null; numeric fields use
    the strict conversion of ``_text_to``.  A column missing from ``df`` is
    null.  ``invalid_fields`` names failed fields in field order."""
    cols, fails = [], []
    present = set(df.columns)
    for column, sql_type in fields:
        src = F.col(f"`{column}`") if column in present else F.lit(None).cast("string")
        if sql_type == "string":
            cols.append(F.when(src != "", src).alias(column))
        else:
            value, failed = _text_to(src.cast("string"), sql_type)
            cols.append(value.cast(sql_type).alias(column))
            fails.append(F.when(failed, F.lit(column)))
    return df.select(*cols, F.array_compact(F.array(*fails)).cast("array<string>").alias(name))


_NO_LEADING_ZERO = "(0|[1-9][0-9]*)"


def narrowest_types(df: DataFrame) -> DataFrame:
    """For each text column the narrowest type that holds its values without loss, in one pass.

    Returns ``column_name``, ``data_type`` (INT, BIGINT, DOUBLE or STRING), ``filled``
    (values that are neither null nor empty) and ``not_numeric`` (those that aren't
    numbers).  Only plain forms are numbers: ``0752``, ``+5`` and ``1e5`` stay
    text, and so do numbers of more than 15 digits with a decimal point among them."""
    def facts(c: str) -> list[Column]:
        v = F.nullif(F.col(f"`{c}`"), F.lit(""))
        whole = v.rlike(r"^(0|-?[1-9][0-9]*)\z")
        number = whole | v.rlike(rf"^-?{_NO_LEADING_ZERO}\.[0-9]+\z")
        short = number & (F.length(F.regexp_replace(v, "[.-]", "")) <= 15)
        counts = {"filled": v.isNotNull(), "int": whole & v.try_cast("int").isNotNull(), "bigint": whole & v.try_cast("bigint").isNotNull(),
                  "double": short, "number": number}
        return [F.count_if(test).alias(name) for name, test in counts.items()]
    one = df.agg(*[fact.alias(f"{i}_{k}") for i, c in enumerate(df.columns) for k, fact in enumerate(facts(c))])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(f"{i}_{k}").alias(name) for k, name in enumerate(
        ("filled", "ints", "bigints", "doubles", "numbers"))]) for i, c in enumerate(df.columns)])
    fits = F.when(F.col("filled") == 0, "STRING")
    for held, name in (("ints", "INT"), ("bigints", "BIGINT"), ("doubles", "DOUBLE")):
        fits = fits.when(F.col(held) == F.col("filled"), name)
    return one.select(F.inline(rows)).select("column_name", fits.otherwise("STRING").alias("data_type"), "filled",
                                             (F.col("filled") - F.col("numbers")).alias("not_numeric"))


def with_narrowest_types(df: DataFrame, types: DataFrame) -> DataFrame:
    """Text columns converted to the types that ``narrowest_types`` found; empty text becomes null in numbers only."""
    found = {r.column_name: r.data_type for r in types.collect()}  # one row per column
    return df.select(*[F.col(f"`{c}`") if found[c] == "STRING" else F.nullif(F.col(f"`{c}`"), F.lit("")).cast(found[c]).alias(c)
                       for c in df.columns])
