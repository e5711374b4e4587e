"""Small test corpora with edge-case rows. All texts and their corruptions are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.frames import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé zö".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\f\r",
    "one",
    "Two words",
    "  padded\r\n\r\nlines  \n \n",
    "no\xa0break\u2003spaces \u3000 and \x85 \x1c others \xa0",
    "İstanbul ΟΔΟΣ, cafe\u0301 \u0301x 😀 漢字",
    "it's  we'll 'tis x'' a--b 1,234.5 $#&",
    "before<|endoftext|> after <|startoftext|>.",
    "nul\x00byte",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(draw: random.Random, n_words: int) -> str:
    """Generate multiline text made up of sentences of random pseudo-words."""
    parts, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4)))
        separator = draw.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip()


def junk(draw: random.Random, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or formatted like a navigation menu."""
    words = split_words(prose(draw, n_words))
    return draw.choice(
        ["!! ".join(words).upper(), "### ".join(words), " | ".join(words)]
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    complete_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_small_df(spark, complete_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names could collide with an operator's intermediate columns."""
    default_cols = (
        "id",
        "row",
        "n",
        "count",
        "group",
        "size",
        "position",
        "anchor",
        "root",
        "part",
        "good",
        "a.b",
    )
    return df.withColumns(dict.fromkeys((*default_cols, *extra_cols), lit("extra")))
