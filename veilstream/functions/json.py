"""Strict JSON decoding of message payloads and lookup lines.

Payloads are parsed once into a VARIANT with ``try_parse_json``; broken text gives NULL instead of
failing the job. Fields are then read from the variant by path, so undeclared fields cost nothing
and the raw text is kept beside them. All functions here take the value that ``parse`` returns.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written behind a text before parsing, new in every run, so that no text can hold it.
_MARK = uuid.uuid4().hex

# A string, a number, or what stands between them.
_TOKEN = r'"[\s\S]*?(?<!\\)(?:\\\\)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++|.'

_JSON_SPACE = " \t\n\r"


def parse(text: Column) -> Column:
    """The parsed text, for the other functions; NULL when it begins with no JSON value.

    The parser stops after the first value. So the text is parsed as the first element of an array,
    and is exactly one value only if the mark behind it is the second, which ``is_object`` checks.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{json.dumps(_MARK)}]")))


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text is exactly one JSON object. Only then do its fields count."""
    whole = F.try_variant_get(parsed, "$[1]", "string") == _MARK
    return F.coalesce(whole & F.startswith(F.ltrim(text, F.lit(_JSON_SPACE)), F.lit("{")), F.lit(False))


def field_variant(parsed: Column, name: str) -> Column:
    """The field as a VARIANT; SQL NULL when absent, a variant null when the JSON value is null."""
    return F.try_variant_get(parsed, f"$[0].{name}", "variant")


def field_present(parsed: Column, name: str) -> Column:
    """The object has the field, whatever its value (JSON null included)."""
    return field_variant(parsed, name).isNotNull()


def field_text(parsed: Column, name: str) -> Column:
    """The field as text: strings as they are, other JSON values as their JSON text.

    NULL when the field is absent or JSON null.
    """
    return F.try_variant_get(parsed, f"$[0].{name}", "string")


def source_text(text: Column, parsed: Column, name: str) -> Column:
    """As ``field_text``, but a number exactly as it is written in ``text``, and objects in their order.

    Spark rewrites numbers on every way to a string. So each number of the text is replaced by its
    place among the text's tokens, and the place that the field then holds leads to its spelling.
    """
    value = field_text(parsed, name)
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    placed = F.transform(tokens, lambda token, i: F.when(F.regexp(token, F.lit("^-?[0-9]")), i.cast("string")).otherwise(token))
    place = F.try_variant_get(F.try_parse_json(F.array_join(placed, "")), f"$.{name}", "int")
    # Variants sort the keys of objects, which from_json leaves in their order.
    written = F.coalesce(F.get(tokens, place), F.from_json(text, f"`{name}` string")[name])
    # The type takes longer to find than the first character, which most strings are told by.
    other = F.regexp(value, F.lit(r"^[-0-9{\[]")) & (json_type(field_variant(parsed, name)) != "STRING")
    return F.when(other, written).otherwise(value)


def fields(parsed: Column) -> Column:
    """All fields of an object as a map of variants; of a repeated field, the last value."""
    return F.try_variant_get(parsed, "$[0]", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), OBJECT<..>, ARRAY<..>, VOID ..."""
    return F.schema_of_variant(value)


def field_string(parsed: Column, name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    v = field_variant(parsed, name)
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def field_number(parsed: Column, name: str) -> Column:
    """The field as DOUBLE when it is a JSON number, else NULL."""
    v = field_variant(parsed, name)
    t = json_type(v)
    is_number = t.isin("BIGINT", "DOUBLE", "FLOAT", "INT") | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


def nested_string(parsed: Column, obj: str, name: str) -> Column:
    """A string field of a nested object; NULL when absent, not a string, or the parent is no object."""
    v = F.try_variant_get(parsed, f"$[0].{obj}.{name}", "variant")
    parent_is_object = json_type(field_variant(parsed, obj)).startswith("OBJECT")
    return F.when(parent_is_object & (json_type(v) == "STRING"), F.try_variant_get(v, "$", "string"))
