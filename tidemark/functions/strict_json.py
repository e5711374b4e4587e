"""Strict RFC 8259 JSON parsing on top of Spark's variant type.

Spark's JSON functions are too lenient for message validation: they ignore content after the first
value, and they coerce ``"40"`` to a number and ``40`` to a string. The functions here do neither.

Spark's parser rejects 1,000 levels of nesting, numbers of over 1,000 digits and very long keys. Rejected input long
enough to hit these limits falls back to :mod:`tidemark.functions.json_outline`, which has no such limits.
"""

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    is_variant_null,
    length,
    lit,
    map_from_entries,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tidemark.functions.json_outline import JsonOutline, outlined
from tidemark.functions.literals import let_binding
from tidemark.functions.text import trimmed

_STRING_OR_SPACE = r'("(?:[^"\\]++|\\.)*+")|\s++'

# Random so that producers cannot inject it into a message. Results do not depend on its value.
_SENTINEL = secrets.randbits(63)

# Input of up to this many bytes cannot hit any parser limit.
_SAFE_PARSE_BYTES = 1000


def is_valid(text: Column | str) -> Column:
    """Return whether the trimmed text is exactly one JSON value. Never null."""
    return (
        _has_sentinel(text)
        | _with_outline_if_long(text, lambda _: lit(True)).isNotNull()
    )


def compacted(text: Column) -> Column:
    """Minify valid JSON by removing whitespace outside strings, preserving number formatting and escapes."""
    return when(
        text.rlike(r"\s"), regexp_replace(text, _STRING_OR_SPACE, "$1")
    ).otherwise(text)


def parse_variant(text: Column | str) -> Column:
    """Parse JSON as a variant; null if invalid. Input beyond the parser's limits falls back to :func:`parse_shallow`."""
    return coalesce(parse_within_limits(text), parse_shallow(text))


def parse_within_limits(text: Column | str) -> Column:
    """Parse JSON as a variant; null if it is invalid or exceeds the parser's limits."""
    wrapped = _parse_with_sentinel(text)
    # Subexpression elimination shares one parse across all three references only if the condition has two of them.
    return when(
        wrapped.isNotNull() & _has_sentinel(text),
        try_variant_get(wrapped, "$[0]", "variant"),
    )


def parse_shallow(text: Column | str, keeping: str | None = None) -> Column:
    """Parse JSON that may exceed the parser's limits as a shallow variant; null for invalid or short input.

    Retains top-level members and the direct children of the member named by ``keeping``, except those with very
    long keys. Numbers are rounded to doubles, and arrays and other objects are emptied.
    """

    def serialize_value(
        outline: JsonOutline,
        entries: Column,
        value: Column,
        nested_key: str | None = None,
    ) -> Column:
        def serialize_member(entry: Column) -> Column:
            value_json = _shallow_value(outline.first_token(entry))
            if nested_key:
                value_json = when(
                    entry.key == nested_key, serialize_value(outline, entries, entry)
                ).otherwise(value_json)
            return concat(outline.quoted_key(entry.before), lit(":"), value_json)

        def is_direct_child(entry: Column) -> Column:
            return (entry.depth == value.depth + 1) & entry.before.between(
                value.before, value.after
            )

        children = F.filter(entries, is_direct_child)
        return _shallow_value(
            outline.first_token(value),
            concat_ws(",", transform(children, serialize_member)),
        )

    def build_shallow_json(outline: JsonOutline) -> Column:
        shallow_entries = F.filter(
            outline.members(),
            lambda entry: (entry.depth <= 2) & (length(entry.key) <= _SAFE_PARSE_BYTES),
        )
        root = struct(
            lit(0).alias("depth"),
            lit(-1).alias("before"),
            size(outline.tokens).alias("after"),
        )
        return let_binding(
            shallow_entries,
            lambda entries: serialize_value(outline, entries, root, keeping),
        )

    return try_parse_json(_with_outline_if_long(text, build_shallow_json))


def extract_member_json(text: Column, name: str) -> Column:
    """Extract an existing top-level member as minified JSON, preserving number formatting and escapes."""

    def extract_last_match(outline: JsonOutline) -> Column:
        matches = F.filter(
            outline.members(), lambda entry: (entry.depth == 1) & (entry.key == name)
        )
        return let_binding(try_element_at(matches, lit(-1)), outline.text)

    return outlined(compacted(text), extract_last_match)


def member_nulls(text: Column | str) -> Column:
    """Map each top-level key of a JSON object to whether its value is null. Any other input yields no keys."""

    def deduplicate_keys(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry.key.eqNullSafe(
                get(sorted_entries, index + 1).key
            ),
        )

    def get_nulls_from_outline(outline: JsonOutline) -> Column:
        top_level = let_binding(
            sort_array(F.filter(outline.members(), lambda entry: entry.depth == 1)),
            deduplicate_keys,
        )
        return map_from_entries(
            transform(
                top_level,
                lambda entry: struct(entry.key, outline.first_token(entry) == "null"),
            )
        )

    nulls_from_parser = transform_values(
        members(parse_within_limits(text)), lambda _, value: is_variant_null(value)
    )
    return coalesce(
        nulls_from_parser,
        when(~_has_sentinel(text), _with_outline_if_long(text, get_nulls_from_outline)),
    )


def member(value: Column | str, name: str) -> Column:
    """Return an object member as a variant: SQL null if it is missing, variant null if it is JSON null."""
    return try_variant_get(value, f'$["{name}"]', "variant")


def members(value: Column | str) -> Column:
    """Return an object's members as a map from key to variant, or null for non-objects."""
    return try_variant_get(value, "$", "map<string, variant>")


def extract_members(value: Column | str, names: Iterable[str]) -> Column:
    """Extract the named object members as a struct of variants, or null for non-objects.

    This is much faster than separate lookups, since Spark throws and catches an exception for every missing path.
    """
    return try_variant_get(
        value, "$", f"struct<{', '.join(f'`{name}`: variant' for name in names)}>"
    )


def as_text(value: Column) -> Column:
    """Return the string value of a variant, or null if it is not a JSON string."""
    # Strings are the only JSON values that Spark casts to binary.
    return try_variant_get(value, "$", "binary").cast("string")


def as_number(value: Column) -> Column:
    """Return a variant as a double, or null if it is not a JSON number."""
    needs_coercion = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(~needs_coercion, try_variant_get(value, "$", "double"))


def _with_outline_if_long(
    text: Column | str, func: Callable[[JsonOutline], Column]
) -> Column:
    return when(octet_length(text) > _SAFE_PARSE_BYTES, outlined(text, func))


def _shallow_value(first_token: Column, members_json: Column | None = None) -> Column:
    """Build JSON from a value's first token: arrays are emptied, objects hold only ``members_json``, numbers become doubles."""
    rounded = replace(
        first_token.try_cast("double").cast("string"), lit("Infinity"), lit("1e999")
    )
    object_json = (
        lit("{}") if members_json is None else concat(lit("{"), members_json, lit("}"))
    )
    return (
        when(first_token.startswith("{"), object_json)
        .when(first_token == "[", "[]")
        .otherwise(coalesce(rounded, first_token))
    )


def _has_sentinel(text: Column | str) -> Column:
    """Check that parsing ``[text, sentinel]`` puts the sentinel second, which requires the text to be exactly one value."""
    return try_variant_get(_parse_with_sentinel(text), "$[1]", "bigint").eqNullSafe(
        _SENTINEL
    )


def _parse_with_sentinel(text: Column | str) -> Column:
    return try_parse_json(concat(lit("["), trimmed(text), lit(f",{_SENTINEL}]")))
