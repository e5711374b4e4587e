"""String trimming, escaping, decoding and hashing."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    replace,
    rlike,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    when,
)

# Space, tab, LF, VT, FF and CR. Non-breaking spaces are not treated as whitespace.
WHITE_SPACE = " \t\n\x0b\f\r"

# Characters that are unsafe in HTML. The ampersand comes first to avoid double escaping.
HTML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "'": "&#x27;",
    "/": "&#x2F;",
}


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text and return null if the result is empty."""
    return nullif(trimmed(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace. Never null."""
    return ~coalesce(rlike(text, lit(r"\S")), lit(False))


def sanitized(text: Column | str) -> Column:
    """Trim the text and escape HTML special characters."""
    result = trimmed(text)
    for character, entity in HTML_ENTITIES.items():
        result = replace(result, lit(character), lit(entity))
    return result


def decoded(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def digest(data: Column | str) -> Column:
    """Return the 32-byte SHA-256 of a string or binary value, to reduce shuffle size when only equality matters."""
    return unhex(sha2(data, 256))


def digest_columns(*names: str) -> Column:
    """Compute one :func:`digest` over string or binary columns. Length prefixes mark boundaries and distinguish null from empty."""
    lengths = concat_ws(
        ",", *(coalesce(octet_length(name), lit(-1)) for name in names), lit("")
    )
    binary_values = (coalesce(col(name).cast("binary"), lit(b"")) for name in names)
    return digest(concat(lengths.cast("binary"), *binary_values))


def camel_case(name: Column | str) -> Column:
    """Convert a name such as ``page_path`` or ``Page_Path`` to ``pagePath``. Only ASCII letters change case."""

    def recase_initial(word: Column, index: Column) -> Column:
        initial = substring(word, 1, 1)
        lower = translate(initial, string.ascii_uppercase, string.ascii_lowercase)
        upper = translate(initial, string.ascii_lowercase, string.ascii_uppercase)
        return concat(when(index == 0, lower).otherwise(upper), substr(word, lit(2)))

    return array_join(transform(array_remove(split(name, "_"), ""), recase_initial), "")
