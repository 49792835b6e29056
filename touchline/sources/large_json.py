"""Fallback parser for valid JSON that Spark rejects: deep nesting, oversized keys or numbers, or duplicate keys."""

import json
import sys
from collections.abc import Mapping
from json.scanner import py_make_scanner

from touchline.sources.feeds import ENVELOPE, Feed, Field, nest_fields


class RawInteger(str):
    """A JSON integer kept as a string, since it may exceed Python's digit limit for int conversion."""


def parse_json_object(text: str) -> dict | None:
    """Parse ``text`` as one JSON object of any depth, or return None. Duplicate keys keep the last value."""
    decoder = json.JSONDecoder(parse_int=RawInteger, parse_constant=int)
    try:
        try:
            value = decoder.decode(text)
        except RecursionError:
            value = _decode_deep(decoder, text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def prune_document(text: str, feed: Feed) -> str | None:
    """Prune ``text`` to the feed's schema, preserving validation errors. Return None if it is not a JSON object."""
    records_schema = [nest_fields(feed.fields)]
    schema = {
        **nest_fields(ENVELOPE),
        feed.entity: [{"table": records_schema}] if feed.grouped else records_schema,
    }
    document = parse_json_object(text)
    return None if document is None else json.dumps(_declared(document, schema))


def _decode_deep(decoder: json.JSONDecoder, text: str) -> object:
    """Decode deeply nested JSON with the pure-Python scanner, which recurses on the heap instead of the C stack."""
    decoder.scan_once, original_limit = (
        py_make_scanner(decoder),
        sys.getrecursionlimit(),
    )
    sys.setrecursionlimit(original_limit + 2 * len(text))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _declared(value: object, schema: Mapping | list | Field) -> object:
    """Project ``value`` onto ``schema``. Values that cannot be valid become True, which fails every type check."""
    if isinstance(schema, Mapping) and isinstance(value, dict):
        return {
            key: _declared(value[key], child_schema)
            for key, child_schema in schema.items()
            if key in value
        }
    if isinstance(schema, list) and isinstance(value, list):
        return [_declared(element, schema[0]) for element in value]
    if isinstance(value, RawInteger) and not (
        isinstance(schema, Field) and schema.may_be_integer
    ):
        return int(value) if len(value) <= len(str(-(2**63))) else True
    return value if value is None or isinstance(value, str) else True
