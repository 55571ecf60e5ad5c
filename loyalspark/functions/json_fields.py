"""Typed access to fields of JSON message values.

Messages are parsed once into Spark's ``VARIANT`` type, which keeps the JSON
type of every value: an integer stays an integer, a quoted number stays a
string and a number with three decimals keeps its scale.  That lets the
codecs tell "missing", "null" and "wrong type" apart without any Python code,
while the parse itself runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(value: Column) -> Column:
    """Variant of a text that holds one JSON value and nothing else, or null.

    The parser stops after the first value, so the text is parsed as the only element of an array:
    whatever follows the value is then an error or a second element.  Only a text with a closing
    bracket could end that array itself; it must also parse as a member of an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    alone = field(listed, "$[1]").isNull() & (
        ~value.contains("]") | F.try_parse_json(F.concat(F.lit('{"value":'), value, F.lit("}"))).isNotNull())
    return F.when(alone, field(listed, "$[0]"))


def is_object(value: Column, parsed: Column) -> Column:
    """True when the text parsed and its top-level value is a JSON object."""
    return parsed.isNotNull() & F.ltrim(value, F.lit(" \t\r\n")).startswith("{")


def field(parsed: Column, path: str) -> Column:
    """The variant at a JSON path (``$.a.b``); SQL null when absent."""
    return F.variant_get(parsed, path, "variant")


def json_type(parsed: Column, path: str) -> Column:
    """Spark type name of the value at ``path`` (``VOID`` for JSON null), or null if absent."""
    return F.schema_of_variant(field(parsed, path))


def absent_or_null(parsed: Column, path: str) -> Column:
    f = field(parsed, path)
    return f.isNull() | F.coalesce(F.is_variant_null(f), F.lit(False))


def is_integer(parsed: Column, path: str) -> Column:
    """A JSON number without fraction or exponent that fits 64 bits."""
    return F.coalesce(json_type(parsed, path).isin(*INTEGER_TYPES), F.lit(False))


def is_string(parsed: Column, path: str) -> Column:
    return F.coalesce(json_type(parsed, path) == "STRING", F.lit(False))


def get(parsed: Column, path: str, spark_type: str) -> Column:
    return F.try_variant_get(parsed, path, spark_type)


def is_money(value: Column, parsed: Column, name: str) -> Column:
    """True when the object's field ``name`` is a number with at most two decimals that fits DECIMAL(19,2).

    ``VARIANT`` keeps numbers with an exponent or more than 38 digits as doubles.  Of these, only the
    first kind can need no more than two decimals, which the exact text tells.  In a string such a
    text has escaped quotes, and a nested field of the same name is told apart by its value.
    """
    path = f"$.{name}"
    t = json_type(parsed, path)
    scale = F.regexp_extract(t, r"^DECIMAL\([0-9]+,([0-9]+)\)$", 1)
    plain = t.isin(*INTEGER_TYPES) | ((scale != "") & (scale.cast("int") <= 2))
    text = F.regexp_extract(value, rf'"{name}"\s*:\s*(-?[0-9.]+[eE][-+]?[0-9]+)', 1)
    digits = F.length(F.regexp_replace(F.regexp_extract(text, r"^([-0-9.]+)[eE]", 1), r"^[-0.]+|\.|\.?0+$", ""))
    exact = text.try_cast("decimal(38,20)")
    with_exponent = ((text.try_cast("double") == get(parsed, path, "double")) & (digits <= 19) & (exact % F.expr("0.01BD") == 0)
                     & ((exact != 0) | (text.try_cast("double") == 0)))
    return F.coalesce(F.when(t == "DOUBLE", with_exponent).otherwise(plain) & get(parsed, path, "decimal(19,2)").isNotNull(), F.lit(False))
