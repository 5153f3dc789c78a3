"""Validation and decoding of the JSON payload of a post envelope.

A payload is accepted when it is one JSON object whose keys are all among ``id``,
``timestamp``, ``nick`` and ``body`` and none of whose values is an object or an array.
Otherwise it is rejected with the first reason that applies:

* ``malformed``: not parseable as one JSON object (truncated, an array, single quotes,
  empty text, a bare scalar);
* ``unknown_field``: a key outside the four;
* ``bad_type``: a value that is an object or an array.

SQL NULL and the exact text ``null`` are skipped as null payloads. Parsing uses Spark's
variant type once per row; everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpscope.schemas import POST_FIELDS

ACCEPTED, REJECTED, SKIPPED = "accepted", "rejected", "skipped"
MALFORMED, UNKNOWN_FIELD, BAD_TYPE = "malformed", "unknown_field", "bad_type"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(value) -> Column:
    """The payload as a VARIANT, or null when it is not exactly one JSON value.

    A JSON parser may stop after the first value. The payload is therefore parsed as the first
    of two elements of an array; the second is its digest, so nothing else can stand between.
    """
    value = _col(value)
    digest = F.md5(value)
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == digest, F.try_variant_get(pair, "$[0]", "variant"))


def _is_container(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def reject_reason(value, parsed) -> Column:
    """The reject reason of a non-null payload, or null when it is acceptable."""
    value, parsed = _col(value), _col(parsed)
    # Only a JSON object casts to a map; arrays, scalars and JSON null give null.
    fields = parsed.try_cast("map<string,variant>")
    unknown = F.exists(F.map_keys(fields), lambda k: ~k.isin(*POST_FIELDS))
    bad_type = F.exists(F.map_values(fields), _is_container)
    return (F.when(parsed.isNull() | fields.isNull(), F.lit(MALFORMED))
            .when(unknown, F.lit(UNKNOWN_FIELD))
            .when(bad_type, F.lit(BAD_TYPE)))


def is_null_payload(value) -> Column:
    value = _col(value)
    return value.isNull() | (value == F.lit("null"))


def status(value, reason) -> Column:
    """``skipped``, ``rejected`` or ``accepted``."""
    return (F.when(is_null_payload(value), F.lit(SKIPPED))
            .when(_col(reason).isNotNull(), F.lit(REJECTED))
            .otherwise(F.lit(ACCEPTED)))


def post_fields(value, parsed) -> list[Column]:
    """id, timestamp, nick and body of an accepted payload, as text.

    Escapes are resolved, numbers keep the text they have in the payload, booleans become
    their text, and JSON null gives null.
    """
    return [_field_text(_col(value), _col(parsed), name).alias(name) for name in POST_FIELDS]


def _field_text(value: Column, parsed: Column, name: str) -> Column:
    text = F.try_variant_get(parsed, f"$.{name}", "string")
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
    # Quotes inside a JSON string are escaped, so this can only match the key itself.
    written = F.regexp_extract(value, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(kind.rlike("BIGINT|DECIMAL|DOUBLE|FLOAT") & (written != ""), written).otherwise(text)


# The parts of a JSON-like text: strings in either quotes, words, and single characters.
_PARTS = r"""(?s)"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'|[A-Za-z_]++|."""


def _as_json(value: Column) -> Column:
    """Rewrite strings in single quotes and the word ``None`` as JSON has them; strings stay otherwise as they are."""
    def character(c: Column) -> Column:
        return F.when(c == "\\'", F.lit("'")).when(c == '"', F.lit('\\"')).otherwise(c)

    def part(text: Column) -> Column:
        inside = F.regexp_extract_all(F.substring(text, F.lit(2), F.char_length(text) - 2), F.lit(r'(?s)\\.|[^\\"]++|"'), F.lit(0))
        return (F.when(text.startswith("'") & (F.char_length(text) > 1),
                       F.concat(F.lit('"'), F.array_join(F.transform(inside, character), ""), F.lit('"')))
                .when(text == "None", F.lit("null")).otherwise(text))

    return F.array_join(F.transform(F.regexp_extract_all(value, F.lit(_PARTS), F.lit(0)), part), "")


def mended(value) -> Column:
    """A rejected payload that holds a whole post, as the JSON text of an acceptable one; else null.

    An array of exactly one object stands for that object. Strings can be in single quotes, and
    ``None`` means null. Keys outside the four are dropped, and a body that is an object with a
    key ``text`` stands for the value of that key. At least one of the four keys must be there.
    """
    value = _col(value)
    parsed = F.coalesce(parse(value), parse(_as_json(value)))
    items = parsed.try_cast("array<variant>")
    post = F.when(F.size(items) == 1, F.get(items, F.lit(0))).when(items.isNull(), parsed)
    fields = F.map_filter(post.try_cast("map<string,variant>"), lambda key, _: key.isin(*POST_FIELDS))

    def unpacked(key: Column, field: Column) -> Column:
        text = field.try_cast("map<string,variant>")
        return F.when((key == "body") & F.coalesce(F.map_contains_key(text, "text"), F.lit(False)), F.try_element_at(text, F.lit("text"))).otherwise(field)

    return F.when(F.size(fields) > 0, F.to_json(F.transform_values(fields, unpacked), {"ignoreNullFields": "false"}))
