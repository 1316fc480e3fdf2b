"""JSON payload codec as Column expressions (JVM side, no Python per row).

Decoding parses the payload once into a VARIANT with ``try_parse_json``, which
keeps the exact JSON type of every field. That lets a field be read strictly:
a string field must hold a JSON string, an integer field a JSON integer, and
anything else (a quoted number, an object, a float for an integer) reads as
null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant whitespace.
_JSON_WS = "[ \\t\\n\\r]*"


def payload_text(value: Column) -> Column:
    """UTF-8 text of a binary payload (null stays null)."""
    return value.cast("string")


def parse_object(text: Column) -> tuple[Column, Column]:
    """Parse payload text; return (variant, is_object).

    ``is_object`` is true only when the whole text is valid UTF-8 and one JSON
    object. The parser stops after the first value, so the text is parsed as the
    first element of an array whose second is a hash of the text: whatever else
    follows the object breaks the array or takes the hash's place.
    """
    seal = F.xxhash64(text)
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    is_object = (text.rlike("^" + _JSON_WS + "\\{") & F.is_valid_utf8(text)
                 & (F.try_variant_get(sealed, "$[1]", "bigint") == seal))
    return F.try_variant_get(sealed, "$[0]", "variant"), F.coalesce(is_object, F.lit(False))


def _int_like(type_name: Column) -> Column:
    return type_name == F.lit("BIGINT")


def json_field(v: Column, name: str, kind: str) -> Column:
    """Read one field of a parsed object strictly by JSON type.

    kind: ``string`` (JSON string), ``int`` (JSON integer within 32 bits),
    ``bigint`` (JSON integer within 64 bits) or ``double`` (any JSON number).
    A missing, null or differently typed field gives null.
    """
    sub = F.try_variant_get(v, f"$.{name}", "variant")
    t = F.schema_of_variant(sub)
    if kind == "string":
        ok, val = t == F.lit("STRING"), F.try_variant_get(sub, "$", "string")
    elif kind == "int":
        ok, val = _int_like(t), F.try_variant_get(sub, "$", "int")
    elif kind == "bigint":
        ok, val = _int_like(t), F.try_variant_get(sub, "$", "bigint")
    elif kind == "double":
        ok = _int_like(t) | (t == F.lit("DOUBLE")) | t.startswith("DECIMAL")
        val = F.try_variant_get(sub, "$", "double")
    else:
        raise ValueError(f"unknown JSON field kind {kind!r}")
    return F.when(ok, val)


def decode_fields(v: Column, fields: list[tuple[str, str, str]]) -> list[Column]:
    """Typed columns for ``fields`` = [(column, json_name, kind), ...]."""
    return [json_field(v, json_name, kind).alias(col) for col, json_name, kind in fields]


def encode_fields(fields: list[tuple[str, str, str]]) -> Column:
    """JSON object text of the given columns, fields in order, nulls written as null.

    Strings are escaped as JSON strings with non-ASCII characters kept,
    integers written as integers and doubles as round-trip numbers. JSON has no
    infinity: it is written as a number that overflows to it. NaN becomes null.
    """
    def text(*columns: Column) -> Column:
        return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

    whole = text(*[F.col(col).alias(name) for col, name, _ in fields])
    doubles = [F.col(col) for col, _, kind in fields if kind == "double"]
    if not doubles:
        return whole
    parts = []
    for col, name, kind in fields:
        part = text(F.col(col).alias(name))
        part = F.substring(part, F.lit(2), F.length(part) - 2)
        if kind == "double":
            number = F.when(F.isnan(col), "null").when(F.col(col) == float("inf"), "1e999").when(
                F.col(col) == float("-inf"), "-1e999")
            part = F.coalesce(F.concat(F.lit(f'"{name}":'), number), part)
        parts.append(part)
    special = F.lit(False)
    for x in doubles:
        special = special | F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(False))
    return F.when(special, F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))).otherwise(whole)
