"""A naive Bayes SVM (NBSVM) text quality classifier (Wang and Manning, "Baselines and Bigrams", 2012).

Each text is represented as a set of hashed n-grams. Features are scaled by their log-count ratio between good and bad
texts, computed in Spark over all labelled texts. A linear model with hinge loss is then fitted to a bounded sample by
dual coordinate descent, and its margins are calibrated to probabilities. Scoring needs no shuffle.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, lit, when, xxhash64
from xxhash import xxh3_64_intdigest

from tidemark.frames import create_small_df
from tidemark.llm import linear, rows
from tidemark.llm.arrays import run_starts
from tidemark.sources import versions
from tidemark.sources.workspace import materialize

# Word shapes preserve length and punctuation. Non-ASCII bytes are treated as lowercase letters.
_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

_MIXER = np.uint64(0x9E3779B97F4A7C15)
_DITTO = np.uint64(0xD1B54A32D192ED03)

# Long texts are scored in chunks, because their n-grams would otherwise saturate the hash space.
_PART = re.compile(rb".{1,8192}\S*", re.DOTALL)

# Every nth sampled text is held out from training for probability calibration.
_CALIBRATION_STEP = 5


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters and sample limits."""

    # N-grams are hashed to this many bits. The model uses 8 bytes per hash bucket.
    feature_bits: int = 20
    smoothing: float = 2.0
    # The SVM C parameter: the weight of the hinge loss relative to the L2 penalty.
    cost: float = 1.0
    # Limits on the linear model's training sample: number of distinct texts and total bytes of text.
    sample_texts: int = 20_000
    sample_bytes: int = 24 * 2**20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and coefficients for predicting the log-odds that a text is good quality."""

    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that ``text`` is good quality.

        The score depends only on the full text, so identical texts get identical scores. Null or empty texts have no
        n-grams and are scored by the intercept alone. Long texts use the size-weighted mean log-odds of 8 KB chunks.
        """
        return documents.withColumn("score", self._scores(documents))

    def keep_good(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return documents.filter(self._scores(documents) >= threshold)

    def save(self, spark: SparkSession, folder: str) -> int:
        """Save the model as the latest version in ``folder``, replacing older ones, and return the version number."""
        columns = {
            "ratios": [self.ratios],
            "coefficients": [self.coefficients],
            "intercept": [self.intercept],
        }
        return versions.save(
            spark, folder, spark.createDataFrame(pa.table(columns)).write.parquet
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int | None = None) -> Self:
        """Load a saved model, defaulting to the latest version."""
        _, path = versions.resolve_version(spark, folder, version)
        ratios, coefficients, intercept = (
            column[0] for column in spark.read.parquet(path).toArrow().columns
        )
        return cls(
            ratios.values.to_numpy(), coefficients.values.to_numpy(), intercept.as_py()
        )

    def log_odds(self, features: np.ndarray) -> float:
        """Return the log-odds for a text, given its features from :func:`hash_ngrams`."""
        return (
            float(
                _normalize_ratios(features, self.ratios) @ self.coefficients[features]
            )
            + self.intercept
        )

    def _text_log_odds(self, text: bytes) -> float:
        feature_bits = len(self.ratios).bit_length() - 1
        total = sum(
            len(chunk) * self.log_odds(hash_ngrams(chunk, feature_bits))
            for chunk in _PART.findall(text)
        )
        return total / len(text) if text else self.intercept

    def _scores(self, documents: DataFrame) -> Column:
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            log_odds = [
                broadcast_model.value._text_log_odds(text.as_py()) for text in texts
            ]
            return pa.array(linear.logistic(np.array(log_odds)))

        return score_texts(rows.text_bytes())


def hash_ngrams(text: bytes, feature_bits: int) -> np.ndarray:
    """Return the distinct hashes of a text's word and word-shape unigrams and bigrams.

    Shapes let case and punctuation patterns generalise to unseen words. A word that repeats the previous word is
    assigned a special shape.
    """
    words, shapes = (
        np.fromiter(map(xxh3_64_intdigest, view.split()), np.uint64)
        for view in (text, text.translate(_SHAPES))
    )
    shapes[1:][words[1:] == words[:-1]] = _DITTO
    hashes = np.concatenate(
        [
            ngrams
            for seq in (words, ~shapes)
            for ngrams in (seq, seq[:-1] * _MIXER + seq[1:])
        ]
    )
    features = np.sort((hashes >> np.uint64(64 - feature_bits)).astype(np.int32))
    return features[run_starts(features)]


def train(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Train a model on documents whose ``doc_id`` has a ``quality`` of 0 (bad) or 1 (good) in ``labels``.

    Null ids, other label values and ids with conflicting labels are dropped, and labels are deduplicated. Null texts
    are treated as empty. Other columns are ignored. With no labels every text scores 0.5; with a single class, every
    text gets the smoothed class prior.
    """
    consistent_label = when(F.min("quality") == F.max("quality"), F.min("quality") == 1)
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(consistent_label.alias("good"))
        .dropna()
    )
    valid_labels = materialize(valid_labels, "labels")
    texts = documents.select("doc_id", rows.text_bytes().alias("text"))
    examples = materialize(
        rows.join_selected_documents(texts, valid_labels).select("good", "text"),
        "labelled-texts",
    )

    counts = _document_frequencies(examples, settings.feature_bits)
    features, is_good = _sample_examples(examples, settings)
    # Stratify the holdout by taking every fifth example in label order, so a rare class is split proportionally.
    holdout_indices = np.argsort(is_good, kind="stable")[
        _CALIBRATION_STEP // 2 :: _CALIBRATION_STEP
    ]
    train_indices = np.setdiff1d(np.arange(len(is_good)), holdout_indices)
    for i in holdout_indices:
        counts[int(is_good[i]), features[i]] -= 1
    ratios = log_count_ratios(counts, settings.smoothing)

    if len(set(is_good)) < 2:
        return QualityModel(
            ratios,
            np.zeros_like(ratios),
            float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))),
        )
    vectors = [
        (features[i], _normalize_ratios(features[i], ratios)) for i in train_indices
    ]
    svm = QualityModel(
        ratios,
        *linear.fit_hinge(
            vectors, is_good[train_indices], len(ratios), settings.cost, settings.seed
        ),
    )
    # With very few examples the holdout may be missing a class, so fall back to the full sample.
    calib_indices = (
        holdout_indices
        if len(set(is_good[holdout_indices])) == 2
        else np.arange(len(is_good))
    )
    slope, offset = linear.fit_platt_scaling(
        np.array([svm.log_odds(features[i]) for i in calib_indices]),
        is_good[calib_indices],
    )
    return QualityModel(
        ratios, slope * svm.coefficients, slope * svm.intercept + offset
    )


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good texts (row 1) to that in bad texts (row 0).

    Smoothing adds the same relative frequency to both classes, equivalent to ``smoothing`` texts in total. Adding the
    same count would bias rare features towards the minority class and penalise long texts, which contain many of them.
    """
    bad_freq, good_freq = counts / counts.sum(axis=1, keepdims=True).clip(
        min=1
    ) + smoothing / max(counts.sum(), 1)
    return np.log(good_freq / bad_freq).astype(np.float32)


def _normalize_ratios(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """L2-normalise the ratios of the given features so that short and long texts are comparable."""
    values = ratios[features]
    return values / (np.sqrt(values @ values) or 1)


def _document_frequencies(examples: DataFrame, feature_bits: int) -> np.ndarray:
    """Count the bad and good texts that contain each feature. Each task emits at most one row per feature."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros((2, 2**feature_bits), np.int32)
        for batch in batches:
            for is_good, text in zip(batch["good"].to_pylist(), batch["text"]):
                partition_counts[int(is_good)][
                    hash_ngrams(text.as_py(), feature_bits)
                ] += 1
        seen_features = np.flatnonzero(partition_counts.any(axis=0))
        yield pa.record_batch(
            [seen_features, *partition_counts[:, seen_features]],
            ["feature", "bad", "good"],
        )

    partial_counts = examples.mapInArrow(
        count_features, "feature bigint, bad int, good int"
    )
    features, *sums = (
        partial_counts.groupBy("feature").sum("bad", "good").toArrow().columns
    )
    counts = np.zeros((2, 2**feature_bits), np.int64)
    counts[:, features.to_numpy()] = [column.to_numpy() for column in sums]
    return counts


def _sample_examples(
    examples: DataFrame, settings: TrainingSettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return features and labels for a seeded sample of distinct examples, within the text count and byte limits."""
    hashed = examples.withColumn("draw", xxhash64(lit(settings.seed), "good", "text"))
    candidates = (
        hashed.select("draw", length("text"))
        .distinct()
        .orderBy("draw")
        .limit(settings.sample_texts)
    )
    sample_keys = []
    remaining_bytes = settings.sample_bytes
    for key, size in candidates.collect():
        if size <= remaining_bytes:
            sample_keys.append((key,))
            remaining_bytes -= size

    @arrow_udf("binary")
    def pack_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hash_ngrams(text.as_py(), settings.feature_bits).tobytes()
                for text in texts
            ],
            pa.binary(),
        )

    sample = hashed.join(
        broadcast(create_small_df(examples.sparkSession, sample_keys, "draw bigint")),
        "draw",
    ).distinct()
    sample = materialize(
        sample.select("draw", "good", pack_ngrams("text").alias("features")), "sample"
    )
    records = sorted(sample.toLocalIterator())
    return [np.frombuffer(row.features, np.int32) for row in records], np.array(
        [row.good for row in records], bool
    )
