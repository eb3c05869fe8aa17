"""Column expressions over delivered JSON payloads.

A payload is parsed once into a ``map<string, variant>`` of its top-level
fields. The variant keeps unknown fields, nesting and explicit JSON nulls, and
a repeated top-level key keeps its last value (with
``spark.sql.variant.allowDuplicateKeys``, see :mod:`snaptally.config`). All of
it is JVM-side expressions: no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or a space, hours and minutes, optional seconds
# and fraction, optional 'Z' or +hh:mm offset (no zone means UTC).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
INTEGER_TEXT = r"^[+-]?\d+$"
TRUE_WORDS = ["true", "yes"]
FALSE_WORDS = ["false", "no"]


def payload_fields(payload: str | Column = "payload") -> Column:
    """The payload's top-level fields as ``map<string, variant>``, or null when
    the text (after surrounding white space) is not exactly one JSON object:
    truncated or malformed text, arrays, scalars, 'null' and empty bodies."""
    p = F.col(payload) if isinstance(payload, str) else payload
    # The parser stops after the first complete value, so text after it goes
    # unnoticed. Inside brackets, and as the value of a key, it does not: only a
    # single value leaves an array of one element and an object of one key.
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), p, F.lit("]"))), "$", "array<variant>")
    keyed = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit('{"x":'), p, F.lit("}"))), "$", "map<string,variant>"
    )
    single = (F.size(listed) == 1) & (F.size(keyed) == 1)
    return F.when(single, F.try_variant_get(F.get(listed, F.lit(0)), "$", "map<string,variant>"))


# Up to and including the next number outside strings, from where the last match ended.
_TO_NUMBER = r'\G((?:[^"\d-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*)'


def fields_with_number_text(payload: str | Column = "payload") -> Column:
    """Like :func:`payload_fields`, for a payload known to be one object, with
    every number as a string that holds its JSON text: parsing would turn
    ``1.50`` into 1.5 and shorten long ids."""
    p = F.col(payload) if isinstance(payload, str) else payload
    quoted = F.regexp_replace(p, _TO_NUMBER, '$1"$2"')
    return F.try_variant_get(F.try_parse_json(quoted), "$", "map<string,variant>")


def field(fields: Column, name: str) -> Column:
    """A top-level field as variant; SQL null when the key is missing."""
    return F.try_element_at(fields, F.lit(name))


# Leading word of ``schema_of_variant`` text -> JSON type; every other word
# (BIGINT, INT, DECIMAL, DOUBLE, FLOAT, ...) is a number.
SCHEMA_WORD_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def type_of_schema(schema: Column, value: Column, integers: bool = False) -> Column:
    """JSON type from a variant's ``schema_of_variant`` text: 'string',
    'number', 'boolean', 'null', 'object', 'array'; null when the value itself
    is missing. With ``integers``, whole numbers are 'integer'.

    A single map lookup keeps the expression small, which matters because it
    is repeated for every field that a delivery is checked for."""
    word = F.regexp_extract(schema, r"^[A-Z]+", 0)
    lookup = F.create_map(*[F.lit(x) for kv in SCHEMA_WORD_TYPES.items() for x in kv])
    number = F.lit("number")
    if integers:
        number = F.when(_is_integral(schema), F.lit("integer")).otherwise(F.lit("number"))
    return F.when(value.isNotNull(), F.coalesce(F.try_element_at(lookup, word), number))


def _is_integral(schema: Column) -> Column:
    return schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | schema.rlike(r"^DECIMAL\(\d+,0\)$")


def json_type(value: Column, integers: bool = False) -> Column:
    """JSON type of a variant value (see :func:`type_of_schema`)."""
    return type_of_schema(F.schema_of_variant(value), value, integers)


def scalar_text(value: Column, t: Column | None = None) -> Column:
    """A string as itself, a number or boolean as its JSON text; null for JSON
    null, objects, arrays and missing values."""
    t = json_type(value) if t is None else t
    return F.when(t.isin("string", "number", "boolean"), value.cast("string"))


# --- typed conversions --------------------------------------------------------
# Each takes a field's variant value ``v``, its schema text ``s`` and JSON type
# ``t`` (computed once per field by the caller) and returns (value, ok).


def strip_space(c: Column) -> Column:
    """Text without leading or trailing white space (tabs and newlines too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _absent(t: Column) -> Column:
    return t.isNull() | (t == "null")


def as_text(v: Column, s: Column, t: Column) -> tuple[Column, Column]:
    """Text field: objects and arrays are rejected."""
    ok = t.isNull() | ~t.isin("object", "array")
    return scalar_text(v, t), ok


def as_utc_timestamp(v: Column, s: Column, t: Column) -> tuple[Column, Column]:
    """ISO-8601 date-time text with Z, an offset, or no zone (UTC), converted to
    a UTC timestamp_ntz. Missing or null gives null; anything else is rejected."""
    text = v.cast("string")
    parsed = F.when(
        (t == "string") & text.rlike(ISO_DATE_TIME),
        F.try_to_timestamp(F.regexp_replace(text, " ", "T")),
    ).cast("timestamp_ntz")
    ok = _absent(t) | ((t == "string") & parsed.isNotNull())
    return parsed, ok


def as_flag(v: Column, s: Column, t: Column) -> tuple[Column, Column]:
    """true, false, 1, 0, or text true/false/yes/no in any case with outer
    white space ignored. Missing or null gives null; anything else is rejected."""
    word = F.lower(strip_space(v.cast("string")))
    number = F.try_variant_get(v, "$", "double")
    parsed = (
        F.when(t == "boolean", F.try_variant_get(v, "$", "boolean"))
        .when((t == "number") & (number == 1.0), F.lit(True))
        .when((t == "number") & (number == 0.0), F.lit(False))
        .when((t == "string") & word.isin(*TRUE_WORDS), F.lit(True))
        .when((t == "string") & word.isin(*FALSE_WORDS), F.lit(False))
    )
    ok = _absent(t) | parsed.isNotNull()
    return parsed, ok


def as_whole_number(v: Column, s: Column, t: Column) -> tuple[Column, Column]:
    """A JSON number cut toward zero, or text holding an integer (outer white
    space ignored). Missing or null gives null; anything else is rejected."""
    whole = F.when(_is_integral(s), F.try_variant_get(v, "$", "bigint")).otherwise(
        F.try_variant_get(v, "$", "double").try_cast("long")
    )
    text = strip_space(v.cast("string"))
    parsed = F.when(t == "number", whole).when(
        (t == "string") & text.rlike(INTEGER_TEXT), text.try_cast("bigint")
    )
    ok = _absent(t) | parsed.isNotNull()
    return parsed, ok


def stamped_payload(fields: Column, stamp: Column) -> Column:
    """The object as JSON text with top-level ``createdAt`` set to the stamp as
    'YYYY-MM-DDTHH:MM:SS.sssZ', replacing any client value; every other field
    is kept, including unknown ones, nesting and explicit nulls."""
    iso = F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    stamp_variant = F.try_parse_json(F.concat(F.lit('"'), iso, F.lit('"')))
    kept = F.map_filter(fields, lambda k, v: k != F.lit("createdAt"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("createdAt"), stamp_variant)))
