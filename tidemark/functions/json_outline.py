"""Token-based JSON validation and member lookup, with no limits on nesting depth, number length or key length.

This is much slower than Spark's parser and is a fallback for the few inputs it rejects or would reformat. It needs
no recursion: a regex validates adjacent tokens, and brackets are matched by sorting them by depth.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat_ws,
    forall,
    get,
    left,
    lit,
    regexp_extract_all,
    regexp_substr,
    rlike,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_parse_json,
    when,
    zip_with,
)

from tidemark.functions.literals import let_binding

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NAME = rf"{_STRING}{_SPACE}:{_SPACE}"
_OPENINGS = rf"(?:\[{_SPACE}(?!\])|\{{{_SPACE}{_NAME})*+"
_LEAF = rf"{_OPENINGS}(?:{_STRING}|{_NUMBER}|true|false|null|\[{_SPACE}\]|\{{{_SPACE}\}})[\]}} \t\n\r]*+"
_VALID_TOKEN_SEQUENCE = rf"\A\s*+{_LEAF}(?:,{_SPACE}(?:{_NAME})?+{_LEAF})*+\s*+\z"

# An object key forms a single token with the preceding brace or comma and the following colon.
_TOKEN = rf"[{{,]{_SPACE}{_STRING}{_SPACE}:|{_STRING}|[\w.+-]++|\S"


class JsonOutline:
    """Column expressions over the ``tokens`` of a valid JSON document."""

    def __init__(self, tokens: Column, boundaries: Column):
        self.tokens = tokens
        self._edges = boundaries

    def members(self) -> Column:
        """Return the members of all objects, ordered by ``depth`` (starting at 1) and then by position.

        Each has its ``key`` and the indices of the tokens immediately ``before`` and ``after`` its value.
        """

        def build_member(opening: Column, closing: Column) -> Column:
            key = try_parse_json(self.quoted_key(opening.place)).cast("string")
            bounds = opening.place.alias("before"), closing.place.alias("after")
            return struct(opening.depth.alias("depth"), key.alias("key"), *bounds)

        return F.filter(
            zip_with(self._edges.opens, self._edges.closes, build_member),
            lambda member: member.key.isNotNull(),
        )

    def quoted_key(self, token_index: Column) -> Column:
        """Return a member's raw key, including quotes and escapes."""
        return regexp_substr(get(self.tokens, token_index), lit(_STRING))

    def first_token(self, member: Column) -> Column:
        """Return the first token of a member's value: a whole scalar, or the opening token of an array or object."""
        return get(self.tokens, member.before + 1)

    def text(self, member: Column) -> Column:
        """Return a member's value as JSON text, preserving number formatting and escapes."""
        return concat_ws(
            "",
            F.slice(self.tokens, member.before + 2, member.after - member.before - 1),
        )


def outlined(text: Column | str, func: Callable[[JsonOutline], Column]) -> Column:
    """Apply ``func`` to the text's outline. Return null unless the trimmed text is exactly one JSON value."""

    def apply_if_balanced(tokens: Column, boundaries: Column) -> Column:
        def encode_depth_and_type(boundary: Column) -> Column:
            return 2 * boundary.depth + get(tokens, boundary.place).rlike(
                r"[:{}]\z"
            ).cast("int")

        is_paired = transform(boundaries.opens, encode_depth_and_type) == transform(
            boundaries.closes, encode_depth_and_type
        )
        return when(
            is_paired & forall(boundaries.closes, lambda boundary: boundary.depth > 0),
            func(JsonOutline(tokens, boundaries)),
        )

    def validate_and_apply(tokens: Column) -> Column:
        return let_binding(
            _edges(tokens), lambda boundaries: apply_if_balanced(tokens, boundaries)
        )

    return when(
        rlike(text, lit(_VALID_TOKEN_SEQUENCE)),
        let_binding(regexp_extract_all(text, lit(_TOKEN), 0), validate_and_apply),
    )


def _edges(tokens: Column) -> Column:
    """Return the start (``opens``) and end (``closes``) boundaries of array elements and object members.

    Both lists are sorted by ``depth``, then token index (``place``), and pair up by position in valid JSON.
    A comma ends one item and starts the next.
    """

    def is_boundary(slot: Column) -> Column:
        delimiters = when(slot % 2 == 0, "]},").otherwise("[{,")
        return delimiters.contains(left(get(tokens, shiftright(slot, 1)), lit(1)))

    def split_boundaries(boundaries: Column) -> Column:
        def select_boundaries(is_opening: int) -> Column:
            # Derive nesting depth from a boundary's overall rank and its rank among opens or closes alone.
            def locate_boundary(boundary: Column, side_rank: Column) -> Column:
                depth = (
                    2 * side_rank - boundary.rank + 1
                    if is_opening
                    else boundary.rank - 2 * side_rank
                )
                return struct(
                    depth.alias("depth"), shiftright(boundary.half, 1).alias("place")
                )

            return sort_array(
                transform(
                    F.filter(
                        boundaries, lambda boundary: boundary.half % 2 == is_opening
                    ),
                    locate_boundary,
                )
            )

        return struct(
            select_boundaries(1).alias("opens"), select_boundaries(0).alias("closes")
        )

    # Each token has two slots (the "half" field): the even one can end an item, and the odd one can start one.
    boundary_slots = F.filter(sequence(lit(0), 2 * array_size(tokens)), is_boundary)
    ranked_boundaries = transform(
        boundary_slots,
        lambda slot, rank: struct(slot.alias("half"), rank.alias("rank")),
    )
    return let_binding(ranked_boundaries, split_boundaries)
