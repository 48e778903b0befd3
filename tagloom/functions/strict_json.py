"""Strict RFC 8259 validation of queued documents.

Spark's JSON functions deviate from the standard: they either accept single quotes and trailing
text or reject duplicate keys. These helpers run Python's parser on Arrow batches instead.
"""

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, btrim, lit, octet_length, when

from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_ID_BYTES = 512

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]|\\.)*+"?|[\[\]{}])', re.DOTALL)
_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def is_json_object(doc: Column) -> Column:
    """Check that a string is exactly one well-formed JSON object."""

    @arrow_udf("boolean")
    def check(docs: pa.Array) -> pa.Array:
        parse = _make_object_parser()
        return pa.array(
            [parse(text) is not None for text in docs.to_pylist()], pa.bool_()
        )

    return check(doc)


def json_field_types(doc: Column) -> Column:
    """Map a JSON object's top-level keys to their value types. Other input yields an empty map."""

    @arrow_udf("map<string,string>")
    def infer_types(docs: pa.Array) -> pa.Array:
        parse = _make_object_parser()
        field_types = [
            {
                _sanitize_surrogates(key): _JSON_TYPES[type(value)]
                for key, value in obj.items()
            }
            for obj in (parse(text) or {} for text in docs.to_pylist())
        ]
        return pa.array(field_types, pa.map_(pa.string(), pa.string()))

    return infer_types(doc)


def json_strings(doc: Column, *keys: str) -> Column:
    """Extract the given top-level string fields as a struct, or null if not a JSON object.

    A field is null if its key is missing or its value is not a string. For duplicate keys, the last
    value is used.
    """

    def get_string_fields(obj: dict) -> dict:
        return {
            key: _sanitize_surrogates(obj[key])
            for key in keys
            if isinstance(obj.get(key), str)
        }

    @arrow_udf(", ".join(f"`{key}` string" for key in keys))
    def extract(docs: pa.Array) -> pa.Array:
        objects = map(_make_object_parser(), docs.to_pylist())
        fields = [None if obj is None else get_string_fields(obj) for obj in objects]
        return pa.array(fields, pa.struct(dict.fromkeys(keys, pa.string())))

    return extract(doc)


def index_status(doc_id: Column, doc: Column) -> Column:
    """Return why a search index would reject a record (no_doc, not_object, bad_id), or ``ok``."""
    return (
        when(doc.isNull() | (btrim(doc, lit(" \t\r\n")) == ""), "no_doc")
        .when(~is_json_object(doc), "not_object")
        .when(~octet_length(doc_id).between(1, MAX_ID_BYTES), "bad_id")
        .otherwise("ok")
    )


def _make_object_parser() -> Callable[[str | None], dict | None]:
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    decoder = json.JSONDecoder(parse_constant=reject_constant, parse_int=float)

    def parse(text: str | None) -> dict | None:
        try:
            value = _decode(text or "", decoder)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    return parse


def _decode(text: str, decoder: json.JSONDecoder) -> object:
    """Decode a JSON document, with an iterative fallback if it exceeds the recursion limit.

    The fallback validates nested containers one at a time, innermost first, and returns them empty.
    """
    try:
        return decoder.decode(text)
    except RecursionError:
        stack = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            inner = stack.pop()
            decoder.decode("".join(inner))
            stack[-1].append(inner[0] + token)
    if len(stack) > 2:
        raise ValueError("a bracket is never closed")
    return decoder.decode("".join(map("".join, stack)))


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes can represent but UTF-8 cannot encode."""
    if text.isascii():
        return text
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
