"""Document quality rules: two fixed thresholds, plus outlier detection within each language and source.

Everything here runs in the JVM. Document statistics are computed per row with array functions, so the text is read
once and never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.functions.literals import let_binding
from tidemark.llm import robust, rows
from tidemark.sources.workspace import materialize

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]

_SYMBOLS = "[#*$%&|<>]+"
_NGRAM_SIZE = 8
_SKETCHED_OFFSETS = (2, 5, 7)

# Feature expressions, each mapped to its minimum standard deviation. Log and square-root transforms make sizes and
# rates approximately normal. Most documents have rates of exactly 0, so without this floor a single symbol would make
# a document an outlier.
_COORDINATES = {
    "ln(n_words)": 0.75,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # A document is an outlier if its squared distance exceeds this quantile of the chi-squared distribution.
    ordinary_share: float = 0.999
    estimate: robust.ConcentrationSettings = robust.ConcentrationSettings()


def text_statistics(text: Column) -> Column:
    """Compute a struct of the :data:`STATISTICS` for a non-null text.

    - ``n_words``, ``word_chars``: the number of words and their total code points.
    - ``n_symbols``, ``n_capitals``: the number of characters in ``#*$%&|<>`` and of uppercase letters.
    - ``n_lines``, ``n_dup_lines``: the number of non-blank lines and how many of them duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs at least twice in the text.
    """
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(rows.WORD))

    def build_stats(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            _count_matching_chars(text, _SYMBOLS),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
            _count_matching_chars(text, r"\p{Lu}+"),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(STATISTICS, values)
            )
        )

    return let_binding(
        rows.split_words(text),
        lambda words: let_binding(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def evaluate_document_quality(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source`` and :func:`text_statistics`, with its quality check results.

    - ``base_failed``: the text has too few words or too many repeated words.
    - ``distance``: the squared Mahalanobis distance from the minimum covariance determinant estimate for its language
      and source. Null for documents that failed or have no words, which are also excluded from the estimate.
    - ``kept``: the document passed the base checks and is not an outlier.

    Null text is treated as empty, and long text is not truncated. A null language or source forms its own group.
    Groups of up to three documents have no outliers. Duplicate rows are each counted and get the same result; ids may
    be null or duplicated. Other columns are ignored, and empty input yields empty output.
    """
    texts = documents.select("doc_id", "lang", "source", "text")
    stats = materialize(
        rows.with_struct_fields(texts, text_statistics(rows.text()), STATISTICS).drop(
            "text"
        ),
        "statistics",
    )

    n_words = col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    features = when(~base_failed & (n_words > 0), array(*map(expr, _COORDINATES)))
    with_features = stats.withColumns(
        {
            "base_failed": base_failed,
            "group": struct("lang", "source"),
            "point": features,
        }
    )
    scored = robust.with_mahalanobis_distances(
        with_features, list(_COORDINATES.values()), thresholds.estimate
    ).drop("group", "point")
    is_outlier = col("distance") > robust.chi_squared_quantile(
        thresholds.ordinary_share, len(_COORDINATES)
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & ~coalesce(is_outlier, lit(False))
    )


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(concat_ws("", regexp_extract_all(text, lit(pattern), 0)))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Only n-grams that match on a hash of a few words are compared in full."""

    def partial_hash(word: Column, start: Column) -> Column:
        return xxhash64(
            word, *(get(words, start + offset) for offset in _SKETCHED_OFFSETS)
        )

    def get_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(_NGRAM_SIZE))
        )

    def count_repeats(hashes: Column) -> Column:
        candidates = _starts_with_duplicate_keys(
            sequence(lit(0), size(hashes) - 1), lambda start: get(hashes, start)
        )
        # Most texts have no repeats, and checking for duplicate hashes is cheaper than sorting them.
        has_candidates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_candidates,
            let_binding(
                _starts_with_duplicate_keys(candidates, get_ngram), _count_covered_words
            ),
        ).otherwise(0)

    n_ngrams = size(words) - _NGRAM_SIZE + 1
    return when(
        n_ngrams > 1,
        let_binding(
            F.slice(transform(words, partial_hash), 1, n_ngrams), count_repeats
        ),
    ).otherwise(0)


def _starts_with_duplicate_keys(
    starts: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the start positions whose key occurs more than once, in ascending order."""

    def find_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: entry.key.isin(
                get(ordered, i - 1).key, get(ordered, i + 1).key
            ),
        )

    keyed_starts = transform(
        starts, lambda start: struct(key_func(start).alias("key"), start.alias("start"))
    )
    return sort_array(let_binding(sort_array(keyed_starts), find_duplicates).start)


def _count_covered_words(starts: Column) -> Column:
    covered_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(_NGRAM_SIZE))
    )
    return aggregate(covered_counts, lit(0), lambda acc, count: acc + count)
