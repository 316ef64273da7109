"""Schema-less JSON message handling as Spark column expressions.

Messages are parsed once into a VARIANT.  A value is *readable* when it is
a JSON object; a repeated key keeps its last value (see
``parkwing.session.configure``).  Field accessors distinguish JSON kinds, so
``1`` and ``1.0`` are numbers while ``"1"`` and ``true`` are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwing import schema as S

PARSED = "_msg"


def path(key: str) -> str:
    """JSON path of a top-level key, quoted so spaces and dots are safe."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


# Text values and nesting that a message may have, and no forms that JSON lacks ('a', NaN, Infinity).
_PARSE_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNestingDepth": "4000",
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(value: Column) -> Column:
    """The message and a seal as an array of VARIANTs; see ``unsealed``.

    JSON parsers stop at the end of the first value.  A hash of the text,
    written behind it, is read back only if nothing else follows the value.
    Each element is a VARIANT of its own, so the message needn't be copied out."""
    sealed = F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]"))
    return F.from_json(sealed, "array<variant>", _PARSE_OPTIONS)


def unsealed(value: Column, parsed: Column) -> Column:
    """The parsed message, null when the text is not one whole JSON value."""
    message, seal = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))
    whole = (F.size(parsed) == 2) & (F.try_variant_get(seal, "$", "bigint") == F.xxhash64(value))
    return F.when(whole, message)


def is_object(value: Column, parsed: Column) -> Column:
    """True when the text parsed and is a JSON object (never null)."""
    return F.coalesce(parsed.isNotNull() & value.rlike(r"^\s*\{"), F.lit(False))


def with_parsed(df: DataFrame, value_col: str = "value", name: str = PARSED) -> DataFrame:
    """Add the parsed VARIANT column, nulled for anything but a JSON object.

    The parse runs inside a one-row generator.  Filters on fields taken from
    the message cannot be pushed below a generator, so the optimizer never
    copies the parse into a filter condition (filters get no common
    sub-expression elimination); each message is parsed exactly once."""
    value = F.col(value_col)
    raw = f"{name}_json"
    once = df.select("*", F.inline(F.array(F.struct(parse(value).alias(raw)))))
    return once.withColumn(name, F.when(is_object(value, F.col(raw)), unsealed(value, F.col(raw)))).drop(raw)


def get(parsed: Column, key: str) -> Column:
    """The value of a top-level key as a VARIANT; SQL null when the key is absent."""
    return F.try_variant_get(parsed, path(key), "variant")


# JSON kind by the first two letters of a VARIANT type name; other names are numbers
# (BIGINT, INT, SMALLINT, TINYINT, DECIMAL(p,s), DOUBLE, FLOAT).
_KIND_BY_TYPE_PREFIX = {"ST": "string", "BO": "boolean", "VO": "null", "OB": "object", "AR": "array"}
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def type_name(x: Column) -> Column:
    """The VARIANT type name of a value (STRING, BIGINT, DECIMAL(3,1), DOUBLE, VOID, ...)."""
    return F.schema_of_variant(x)


def kind_of(t: Column) -> Column:
    """JSON kind for a VARIANT type name: null, string, number, boolean, object or array."""
    lookup = F.create_map(*[F.lit(v) for kv in _KIND_BY_TYPE_PREFIX.items() for v in kv])
    return F.when(t.isNotNull(), F.coalesce(F.element_at(lookup, F.substring(t, 1, 2)), F.lit("number")))


def kind(x: Column) -> Column:
    """JSON kind of a VARIANT; SQL null when the key was absent."""
    return kind_of(type_name(x))


def present(x: Column) -> Column:
    """The key is there and its value is not JSON null."""
    return F.coalesce(x.isNotNull() & ~F.is_variant_null(x), F.lit(False))


def as_text(x: Column) -> Column:
    """Strings unquoted, numbers and literals as their JSON text, nested values as JSON."""
    return F.try_variant_get(x, "$", "string")


# Each conversion below appears once, inside a guard on the value's type name:
# converting a value of the wrong kind fails slowly inside the engine, and a
# conversion used twice would be evaluated ahead of its guard.

def as_string(x: Column, t: Column | None = None) -> Column:
    """Only JSON strings, unchanged; anything else is null."""
    t = type_name(x) if t is None else t
    return F.when(t == "STRING", F.try_variant_get(x, "$", "string"))


def as_double(x: Column, t: Column | None = None) -> Column:
    """Any JSON number as a double; anything else is null."""
    t = type_name(x) if t is None else t
    return F.when(kind_of(t) == "number", F.try_variant_get(x, "$", "double"))


def as_integral(x: Column, sql_type: str = "bigint", t: Column | None = None) -> Column:
    """A JSON number with no fractional part that fits ``sql_type``; else null.

    Parsed decimals keep no trailing zeros, so ``DECIMAL(p,0)`` is integral;
    a number written with an exponent (DOUBLE) is integral when it equals its
    rounded value."""
    t = type_name(x) if t is None else t
    exact = t.isin(*_INTEGER_TYPES) | (t.startswith("DECIMAL(") & t.endswith(",0)"))
    double = F.transform(F.array(F.try_variant_get(x, "$", "double")),
                         lambda d: F.when(d == F.rint(d), d.try_cast(sql_type)))
    return F.when(exact, F.try_variant_get(x, "$", sql_type)).when(t.isin("DOUBLE", "FLOAT"), double[0])


def as_typed(x: Column, sql_type: str, t: Column | None = None) -> Column:
    """Convert by the ticket record's rules for a field of ``sql_type``."""
    if sql_type == "string":
        return as_string(x, t)
    if sql_type == "double":
        return as_double(x, t)
    return as_integral(x, sql_type, t)


def is_alert(parsed: Column) -> Column:
    """The last ``Alert`` key is a JSON number equal to 1 (never null)."""
    a = get(parsed, "Alert")
    return F.coalesce((kind(a) == "number") & (F.try_variant_get(a, "$", "double") == 1.0),
                      F.lit(False))


def has_key(parsed: Column, key: str) -> Column:
    """The object has the key, whatever its value (JSON null included)."""
    return F.coalesce(get(parsed, key).isNotNull(), F.lit(False))


def route_reason(value: Column, parsed: Column) -> Column:
    """Why routing cannot read a message: malformed, missing_key, or null if readable."""
    return (F.when(~is_object(value, parsed), F.lit("malformed"))
            .when(~has_key(parsed, "Alert"), F.lit("missing_key")))


def summons_of(parsed: Column) -> Column:
    """The last ``Summons Number`` when it is a JSON integer, as BIGINT."""
    return as_integral(get(parsed, "Summons Number"), "bigint")


def missing_keys(parsed: Column, keys: list[str] = S.NOTIFICATION_KEYS) -> Column:
    """Array of the keys that are absent or JSON null, in the given order."""
    return F.array_compact(F.array(*[
        F.when(~present(get(parsed, k)), F.lit(k)) for k in keys
    ]))


def fields_map(parsed: Column, value: Column | None = None) -> Column:
    """Every top-level key mapped to its value as text (JSON null to null).

    A VARIANT keeps object keys sorted, so with ``value`` (the message text)
    a nested object or array is instead taken from the text itself, keeping
    its original key order, whenever the key is safe to name in a JSON path."""
    m = F.try_variant_get(parsed, "$", "map<string,variant>")
    if value is None:
        return F.transform_values(m, lambda k, x: F.try_variant_get(x, "$", "string"))

    def text(k: Column, x: Column) -> Column:
        t = type_name(x)
        nested = t.startswith("OBJECT") | t.startswith("ARRAY")
        plain_key = ~k.rlike(r"['\\\[\]]")
        original = F.call_function("get_json_object", value, F.concat(F.lit("$['"), k, F.lit("']")))
        return F.when(nested & plain_key, F.coalesce(original, F.try_variant_get(x, "$", "string"))) \
            .otherwise(F.try_variant_get(x, "$", "string"))
    return F.transform_values(m, text)


def with_keys(df: DataFrame, keys: dict[str, str], parsed: str = PARSED) -> DataFrame:
    """Add one VARIANT column per wire key (``{column: key}``) from the parsed message.

    Later conversions refer to these columns, so each key is looked up once
    however many tests its value goes through."""
    m = F.col(parsed)
    return df.select("*", *[get(m, key).alias(col) for col, key in keys.items()])


def encode(df: DataFrame, names: dict[str, str] | None = None) -> Column:
    """One JSON object per row, keys in column order, null fields left out.

    ``names`` maps column names to the JSON keys to write."""
    names = names or {}
    return F.to_json(F.struct(*[F.col(c).alias(names.get(c, c)) for c in df.columns]),
                     {"ignoreNullFields": "true"})
