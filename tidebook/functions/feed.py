"""Parse the feed's JSON format: a page is ``{"items": [...], "next": {"href": "..."}}``."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from tidebook.functions.evaluation import let
from tidebook.functions.numbers import any_of
from tidebook.functions.text import parse_finite_float, parse_integer
from tidebook.schemas import BOOLEAN, FLOAT, ORDER_BOOK, STRING

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Items are read as raw JSON so that one malformed item cannot invalidate its page. The href is a
# variant so that strings can be distinguished from numbers.
PAGE_SCHEMA = (
    StructType()
    .add("items", ArrayType(STRING))
    .add("next", StructType().add("href", VariantType()))
)

# Keys of the envelope that wraps a body for parsing, randomized to avoid collisions with its keys.
_BODY, _END, _UNREAD = (
    f"{name}_{uuid.uuid4().hex}" for name in ("body", "end", "unread")
)

# JSON grammar for a string after its opening quote, and for numbers that the parser may reformat.
_STRING_TAIL_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_INEXACT_NUMBER_PATTERN = (
    r"-0|-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
)
_ESCAPED_LETTER_PATTERN = r"\\u00[4-7]"


@dataclass(frozen=True)
class ItemField:
    """A required feed item field and the order book column it maps to."""

    name: str
    column: str
    nullable: bool = False
    max_length: int | None = None

    @property
    def kind(self) -> DataType:
        return ORDER_BOOK.types[self.column]


# Source-to-target mapping and column constraints for the ten order fields.
ITEM_FIELDS = (
    ItemField("id", "id", max_length=10),
    ItemField("type", "type_id"),
    ItemField("stationID", "station_id", nullable=True),
    ItemField("volumeEntered", "volume_entered", nullable=True),
    ItemField("volume", "volume"),
    ItemField("minVolume", "min_volume", nullable=True),
    ItemField("buy", "buy", nullable=True),
    ItemField("price", "price"),
    ItemField("issued", "issued_date"),
    ItemField("duration", "duration"),
)

# The feed may quote numbers, so values are read as strings and cast afterwards.
ITEM_SCHEMA = StructType([StructField(field.name, STRING) for field in ITEM_FIELDS])

# Falsy JSON values as serialized by the parser. When quoted, they are ordinary strings.
_FALSY_VALUES = ("false", "0", "0.0", "-0.0", "[]", "{}")


def parse_page(body: Column) -> Column:
    """Parse a body into a ``PAGE_SCHEMA`` struct, or null if it is not a single JSON object.

    ``from_json`` is lenient in two ways. It ignores content after the first value, so the body is
    wrapped in an envelope whose end sentinel must be reached. It also skips members that it cannot
    parse, whether mistyped or malformed. Only in that case is the body parsed again, with an empty
    schema, to distinguish a type mismatch from malformed JSON.
    """

    def extract_valid_page(envelope: Column) -> Column:
        is_json = envelope[_UNREAD].isNull() | let(
            _parse_in_envelope(body, StructType()), _is_envelope_intact
        )
        return when(
            _is_envelope_intact(envelope) & is_json,
            get(envelope[_BODY], 0).dropFields(_END),
        )

    return let(_parse_in_envelope(body, PAGE_SCHEMA), extract_valid_page)


def page_status(body: Column, page: Column) -> Column:
    """Return 'ok' for a page with an items array, else 'no_body', 'not_json' or 'no_items'."""
    return (
        when(body.isNull(), "no_body")
        .when(page.isNull(), "not_json")
        .when(page["items"].isNull(), "no_items")
        .otherwise("ok")
    )


def next_href(page: Column) -> Column:
    """Return the next page's URL, or null unless ``next.href`` is a JSON string."""
    href = page["next"]["href"]
    return when(_is_string(href), href.try_cast("string"))


def has_next(body: Column, page: Column) -> Column:
    """Check whether a page has a ``next`` key, even if null. Few bodies need to be reparsed."""
    may_have_next_key = body.rlike('"next"') | body.rlike(_ESCAPED_LETTER_PATTERN)
    has_next_key = may_have_next_key & array_contains(json_object_keys(body), "next")
    return page["next"].isNotNull() | has_next_key


def preserve_item_literals(body: Column) -> Column:
    """Rewrite a body so that parsing preserves item literals, without affecting JSON validity.

    Numbers are quoted in fields whose exact text matters; otherwise ``1e2`` would be read as
    ``100.0``. String items lose their quotes when read as text, so those starting with a brace are
    prefixed with a space to avoid being mistaken for objects.
    """
    field_names = [field.name for field in ITEM_FIELDS if field.kind in (STRING, FLOAT)]
    number_pattern = rf"(\s*+:\s*+)({_INEXACT_NUMBER_PATTERN})(?=\s*+[,}}])"
    brace_pattern = (
        rf'([\[,]\s*+")(?=(?:\{{|\\u007[bB]){_STRING_TAIL_PATTERN}\s*+[,\]])'
    )
    has_brace = body.contains('"{') | body.contains(r'"\u007')
    padded_body = when(has_brace, regexp_replace(body, brace_pattern, "$1 ")).otherwise(
        body
    )
    # Literal searches can skip ahead, so one regex per name is faster than one for all spellings.
    plain_result = padded_body
    for name in field_names:
        plain_result = regexp_replace(
            plain_result, f'"{name}"{number_pattern}', f'"{name}"$1"$2"'
        )
    names_pattern = "|".join(map(_build_name_pattern, field_names))
    escaped_result = regexp_replace(
        padded_body, f'("(?:{names_pattern})"){number_pattern}', '$1$2"$3"'
    )
    return when(body.rlike(_ESCAPED_LETTER_PATTERN), escaped_result).otherwise(
        plain_result
    )


def blank_string_values(body: Column) -> Column:
    """Replace every string value with an empty string, without affecting keys or JSON validity."""
    string_value_pattern = (
        rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}(?=\s*+:))*+)"{_STRING_TAIL_PATTERN}'
    )
    return regexp_replace(body, string_value_pattern, '$1""')


def parse_item(item_json: Column) -> Column:
    """Parse an item into an ``ITEM_SCHEMA`` struct, or null if it is not a JSON object."""
    return from_json(_json_object_or_null(item_json), ITEM_SCHEMA, _STRICT_JSON_OPTIONS)


def parse_item_members(item_json: Column) -> Column:
    """Parse top-level members into ``key``/``value`` strings, keeping the last duplicate key."""

    def deduplicate_keys(members: Column) -> Column:
        keys = members["key"]
        member_count = size(members)

        def is_last_occurrence(member: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(keys, index + 2, member_count), member["key"]
            )

        has_duplicates = size(array_distinct(keys)) < member_count
        return when(has_duplicates, F.filter(members, is_last_occurrence)).otherwise(
            members
        )

    parsed = from_json(
        _json_object_or_null(item_json), "MAP<STRING, STRING>", _STRICT_JSON_OPTIONS
    )
    return let(map_entries(parsed), deduplicate_keys)


def find_missing_fields(item_json: Column, item: Column) -> Column:
    """Return the names of order fields absent from an item. Explicit nulls count as present."""
    field_names = [field.name for field in ITEM_FIELDS]
    present_keys = coalesce(json_object_keys(_json_object_or_null(item_json)), array())
    has_null_field = any_of(item[name].isNull() for name in field_names)
    return when(has_null_field, array_except(lit(field_names), present_keys)).otherwise(
        array()
    )


def cast_to_storage_type(field: ItemField, item_json: Column, item: Column) -> Column:
    """Cast a field to the type of its order book column, or null if the cast fails."""
    value = item[field.name]
    if field.kind == STRING:
        return value
    if field.kind == BOOLEAN:
        return _is_truthy(field, item_json, value)
    if field.kind == FLOAT:
        return parse_finite_float(value)
    return parse_integer(value, field.kind)


def get_validation_error(field: ItemField, item: Column, cast_value: Column) -> Column:
    """Return a field's error code ('null', 'too_long' or 'unconvertible'), or null if valid."""
    value = item[field.name]
    error = when(value.isNull(), None if field.nullable else "null")
    if field.max_length is not None:
        error = error.when(length(value) > field.max_length, "too_long")
    return error.when(cast_value.isNull(), "unconvertible")


def json_type(text: Column) -> Column:
    """Infer a value's JSON type from its text. Apply :func:`blank_string_values` to the body first."""
    return (
        when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("["), "array")
        .when(text.startswith("{"), "object")
        .otherwise("number")
    )


def _parse_in_envelope(body: Column, body_schema: StructType) -> Column:
    element_schema = StructType([*body_schema, StructField(_END, BOOLEAN)])
    schema = StructType().add(_BODY, ArrayType(element_schema)).add(_UNREAD, STRING)
    wrapped = concat(lit(f'{{"{_BODY}": ['), body, lit(f', {{"{_END}": true}}]}}'))
    return from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _UNREAD}
    )


def _is_envelope_intact(envelope: Column) -> Column:
    """Check that an envelope contains exactly one object followed by the end sentinel."""
    elements = envelope[_BODY]
    return (size(elements) == 2) & get(elements, 0).isNotNull() & get(elements, 1)[_END]


def _build_name_pattern(name: str) -> str:
    """Build a regex that matches ``name`` with each letter either literal or Unicode-escaped."""
    return "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in name)


def _is_string(value: Column) -> Column:
    return schema_of_variant(value).eqNullSafe("STRING")


def _json_object_or_null(text: Column) -> Column:
    return when(text.startswith("{"), text)


def _is_truthy(field: ItemField, item_json: Column, value: Column) -> Column:
    """Return false for missing, null or empty values and unquoted false or zero; otherwise true."""
    # The item is reparsed to get the value's JSON type only if that value appears in quotes.
    variant_value = from_json(item_json, f"{field.name} VARIANT", _STRICT_JSON_OPTIONS)[
        field.name
    ]
    is_quoted = item_json.contains(concat(lit('"'), value, lit('"'))) & _is_string(
        variant_value
    )
    has_content = value.isNotNull() & (value != "")
    return when(value.isin(*_FALSY_VALUES), is_quoted).otherwise(has_content)
