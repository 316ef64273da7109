"""Device messages: de-duplication, routing, decoding and encoding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.functions import json as J

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows sharing those three are copies of one record (identical in every
    column), so a plain ``distinct`` keeps exactly one of each; unlike
    ``dropDuplicates`` on the key it plans as a hash aggregation (with
    map-side folding of copies) instead of a full sort."""
    return df.distinct()


def classify(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse each message and add ``_msg`` (VARIANT, objects only), ``reason``
    (malformed / missing_key / null) and ``is_alert``."""
    parsed = J.with_parsed(df, value_col)
    m = F.col(J.PARSED)
    return parsed.withColumns({
        "reason": J.route_reason(F.col(value_col), m),
        "is_alert": J.is_alert(m),
    })


def route_alerts(df: DataFrame) -> DataFrame:
    """Route each message: dead letters with a reason, storage for every readable
    message and the alert topic as well for alerts.  ``topic`` is replaced by
    the route; key and value are forwarded unchanged."""
    c = classify(df)
    routes = (F.when(F.col("reason").isNotNull(), F.array(F.lit(S.DEAD_LETTER_TOPIC)))
              .when(F.col("is_alert"), F.array(F.lit(S.STORAGE_TOPIC), F.lit(S.ALERT_TOPIC)))
              .otherwise(F.array(F.lit(S.STORAGE_TOPIC))))
    keep = [c_ for c_ in df.columns if c_ != "topic"]
    return c.select(*keep, F.explode(routes).alias("topic"), "reason")


def decode_map(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``fields`` (text-to-text map of the object) and ``malformed``."""
    parsed = J.with_parsed(df, value_col)
    m = F.col(J.PARSED)
    return parsed.withColumns({"fields": J.fields_map(m, F.col(value_col)),
                               "malformed": m.isNull()}).drop(J.PARSED)


def extract_fields(df: DataFrame, keys: dict[str, str], value_col: str = "value",
                   missing: str = "missing_fields") -> DataFrame:
    """Text of the given wire keys (``{column: wire key}``) plus the keys that are
    absent or null, in order.  Rows that are not JSON objects are dropped."""
    parsed = J.with_parsed(df, value_col).where(F.col(J.PARSED).isNotNull())
    m = F.col(J.PARSED)
    return parsed.withColumns({
        **{col: J.as_text(J.get(m, wire)) for col, wire in keys.items()},
        missing: J.missing_keys(m, list(keys.values())),
    }).drop(J.PARSED)


def decode_typed(df: DataFrame, fields=S.TICKET_FIELDS, value_col: str = "value",
                 invalid: str | None = "invalid_fields", keep_unparsed: bool = False) -> DataFrame:
    """Decode the object into typed ticket fields.

    Text fields take JSON strings, integer fields integral JSON numbers that
    fit, doubles any JSON number.  A present, non-null value of another kind
    gives null and, with ``invalid``, its field name is listed.  With
    ``keep_unparsed`` rows that are not objects stay, with all fields null and
    ``parsed`` false."""
    parsed = J.with_parsed(df, value_col)
    if not keep_unparsed:
        parsed = parsed.where(F.col(J.PARSED).isNotNull())
    raw = {f"_x_{name}": wire for name, wire, _ in fields}
    staged = J.with_keys(parsed, raw)
    staged = staged.select("*", *[J.type_name(F.col(f"_x_{name}")).alias(f"_t_{name}") for name, _, _ in fields])
    typed = staged.select("*", *[J.as_typed(F.col(f"_x_{name}"), sql, F.col(f"_t_{name}")).alias(name)
                                 for name, _, sql in fields])
    if invalid:
        bad = [F.when((F.col(f"_t_{name}") != "VOID") & F.col(name).isNull(), F.lit(name))
               for name, _, _ in fields]
        typed = typed.withColumn(invalid, F.array_compact(F.array(*bad)).cast("array<string>"))
    if keep_unparsed:
        typed = typed.withColumn("parsed", F.col(J.PARSED).isNotNull())
    return typed.drop(J.PARSED, *raw, *[f"_t_{name}" for name, _, _ in fields])


def decode_text(df: DataFrame, fields: list[str] = S.ARCHIVE_TEXT_FIELDS,
                value_col: str = "value") -> DataFrame:
    """Read-back record: each field as text (strings unchanged, numbers as their
    decimal text); every field null when the line is not a JSON object."""
    parsed = J.with_parsed(df, value_col)
    m = F.col(J.PARSED)
    return parsed.withColumns({
        name: J.as_text(J.get(m, S.WIRE_NAME[name])) for name in fields
    }).drop(J.PARSED)


def json_encode(df: DataFrame, name: str = "value", wire_names: bool = True) -> DataFrame:
    """Encode the ticket columns as one JSON object per row with wire names, in
    record order, null fields left out."""
    cols = [c for c in S.TICKET_COLUMNS if c in df.columns]
    rec = df.select(*cols)
    names = S.WIRE_NAME if wire_names else {}
    return df.withColumn(name, J.encode(rec, names))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union of several feeds into one topic, duplicates kept (batch or stream)."""
    return reduce(lambda a, b: a.unionByName(b), feeds)
