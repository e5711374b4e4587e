"""Feature preprocessing: convert complete census records to label indices and normalised feature vectors.

Produces the same vectors as a Spark ML pipeline of StringIndexer, OneHotEncoder, VectorAssembler,
VectorIndexer and Normalizer. Unlike that pipeline, it never collects a high-cardinality vocabulary, supports
categorical fields with a single value, and returns null for unseen values instead of failing the job.
"""

import dataclasses
import itertools
import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    get,
    lit,
    nullif,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from tidemark.frames import (
    broadcast_if_small,
    with_columns_evaluated_once,
    create_small_df,
)
from tidemark.functions.literals import all_of, let_binding, array_literal
from tidemark.functions.vectors import sparse_fields, sparse_vector, with_vector_types
from tidemark.operators.records import unpivot_fields, index_categories
from tidemark.schemas import CATEGORIES, CLASSES, MEASURES, MODEL_FIELDS
from tidemark.sources import files, versions
from tidemark.sources.tables import read_folder
from tidemark.sources.workspace import materialize, new_folder

# A measure with at most this many distinct values is treated as categorical.
MAX_LEVELS = 4

# Number of most frequent values per categorical field to inline as literals. The rest are looked up with a join.
FREQUENT_VALUES = 256

_FILE_NAME = "preparation.json"
_RARE_VALUES = "rare_values"
_VOCABULARY = "field_name string, category string, category_no int, n bigint"


@dataclass(frozen=True)
class Preprocessor:
    """Label and feature encodings fitted on the training data.

    ``values`` lists, in code order, all values of the label and of each categorical measure, plus the frequent values
    of each categorical field. ``counts`` holds the corresponding record counts. ``rare`` is a lookup table of the
    remaining categorical values, if any, and ``sizes`` holds each field's total cardinality.
    """

    values: dict[str, list]
    counts: dict[str, list[int]]
    classes: list[str]
    sizes: dict[str, int]
    rare: DataFrame | None = dataclasses.field(default=None, compare=False)

    @classmethod
    def fit(cls, complete_df: DataFrame, classes: Sequence[str] = CLASSES) -> Self:
        """Index strings by descending frequency (ties by code point) and measure levels by value, with zero first."""
        counts_df = (
            unpivot_fields(complete_df, MODEL_FIELDS)
            .groupBy("field_name", "category", "number")
            .count()
        )
        # Fetch one extra value to detect fields that exceed the limit. Spark applies this limit before the shuffle.
        rank = row_number().over(
            Window.partitionBy("field_name").orderBy(
                desc("count"), "category", "number"
            )
        )
        top_df = counts_df.select(rank.alias("rank"), "*").filter(
            col("rank") <= max(FREQUENT_VALUES, MAX_LEVELS) + 1
        )
        frequencies = defaultdict(dict)
        for row in sorted(top_df.collect(), key=lambda row: row.rank):
            frequencies[row.field_name][
                row.number if row.field_name in MEASURES else row.category
            ] = row["count"]

        values = {
            name: sorted(frequencies[name], key=lambda number: (number != 0, number))
            for name in MEASURES
            if len(frequencies[name]) <= MAX_LEVELS
        }
        values |= {
            name: list(frequencies[name])[:FREQUENT_VALUES] for name in CATEGORIES
        } | {"label": list(frequencies["label"])}
        counts = {
            name: [frequencies[name][value] for value in vocab]
            for name, vocab in values.items()
        }
        sizes = {name: len(vocab) for name, vocab in values.items()}
        rare_df = None
        if any(len(frequencies[name]) > FREQUENT_VALUES for name in CATEGORIES):
            rare_df = materialize(
                index_categories(complete_df).filter(
                    col("category_no") >= FREQUENT_VALUES
                ),
                "rare",
            )
            sizes |= dict(
                rare_df.groupBy("field_name").agg(F.max("category_no") + 1).collect()
            )
        return cls(values, counts, list(classes), sizes, rare_df)

    @property
    def labels(self) -> list[str]:
        """The labels in index order."""
        return self.values["label"]

    @property
    def row_count(self) -> int:
        """The number of records used for fitting."""
        return sum(self.counts["label"])

    @property
    def slots(self) -> dict[str, range]:
        """Each field's vector index range: one slot per measure, and one per categorical value except the last."""
        widths = dict.fromkeys(MEASURES, 1) | {
            name: max(self.sizes[name] - 1, 0) for name in CATEGORIES
        }
        bounds = itertools.pairwise(itertools.accumulate(widths.values(), initial=0))
        return dict(zip(widths, itertools.starmap(range, bounds)))

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return sum(map(len, self.slots.values()))

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<field>_code`` for the label and every categorical field. Unseen values are encoded as null."""
        encoded_df = with_columns_evaluated_once(
            df, {f"{name}_code": self._frequent_code(name) for name in self.values}
        )
        for name in CATEGORIES:
            if self.sizes[name] > len(self.values[name]):
                encoded_df = self._with_rare_codes(encoded_df, name)
        return encoded_df

    def knows(self, name: str) -> Column:
        """Check whether a categorical field's value was seen during fitting. Requires :meth:`with_codes`."""
        return _code(name).isNotNull()

    def knows_inputs(self) -> Column:
        """Check that no categorical field or categorical measure has an unseen value. Requires :meth:`with_codes`."""
        return all_of(self.knows(name) for name in self.values if name != "label")

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`with_codes` followed by :meth:`with_vectors`."""
        return self.with_vectors(self.with_codes(df))

    def with_vectors(self, encoded_df: DataFrame) -> DataFrame:
        """Add the output columns of every preprocessing stage. Spark prunes those that are unused.

        Adds ``indexed_label``; ``<category>_vec``, the one-hot encoding with the last value dropped; ``features``,
        the measures and one-hot encodings; ``indexed_features``, with categorical measures indexed; its ``l1_norm``;
        and ``norm_features``, divided by that norm unless it is 0. Columns that depend on an unseen value are null.

        The array columns are for reporting. Estimators use ``norm_vector``, the sparse form of ``norm_features``,
        whose cost is independent of vocabulary size. It is all zeros for records with an unseen value.
        """
        measures = self._recoded()
        norm = sum(
            [
                *map(F.abs, measures),
                *(self._has_slot(name).cast("double") for name in CATEGORIES),
            ]
        )
        one_hot_cols = {
            f"{name}_vec": self._one_hot(name, lit(1.0)) for name in CATEGORIES
        }
        with_norm_df = with_columns_evaluated_once(encoded_df, {"l1_norm": norm})
        return with_norm_df.withColumns(
            {"indexed_label": _code("label").cast("double"), **one_hot_cols}
        ).withColumns(
            {
                "features": concat(
                    array(*(col(name).cast("double") for name in MEASURES)),
                    *one_hot_cols,
                ),
                "indexed_features": concat(array(*measures), *one_hot_cols),
                "norm_features": self._norm_features(),
                "norm_vector": sparse_vector(*self._sparse_parts()),
            }
        )

    def dense_vector(self) -> Column:
        """Return ``norm_vector`` in dense form, which is cheaper for small vectors. Requires :meth:`with_vectors`."""
        # The lambda excludes this step from whole-stage codegen, where the generated method would become too large.
        zeros = let_binding(
            col("l1_norm"), lambda _: array_repeat(lit(0.0), self.width)
        )
        return array_to_vector(coalesce(self._norm_features(), zeros))

    def vector_fields(self) -> Column:
        """Return ``norm_vector`` as a plain struct, which is much cheaper to write. Requires :meth:`with_vectors`."""
        return sparse_fields(*self._sparse_parts()).alias("norm_vector")

    def stored_vectors(self, prepared: DataFrame) -> DataFrame:
        """Materialize ``norm_vector`` and ``indexed_label`` to Parquet. Requires :meth:`with_vectors`."""
        spark = prepared.sparkSession
        vectors_df = prepared.select(self.vector_fields(), "indexed_label")
        vectors_df.write.parquet(folder := new_folder(spark, "vectors"))
        return read_folder(spark, folder, with_vector_types(vectors_df.schema))

    def with_predicted_label(self, scored_df: DataFrame) -> DataFrame:
        """Decode the ``prediction`` index into ``predicted_label`` and add the 0/1 flag ``matched``."""
        label = get(array_literal(self.labels, "string"), col("prediction").cast("int"))
        return scored_df.withColumns(
            {
                "predicted_label": label,
                "matched": (label == col("label")).cast("double"),
            }
        )

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return all values of each categorical field, with their codes and record counts."""
        frequent_df = create_small_df(spark, self._listed(CATEGORIES), _VOCABULARY)
        return frequent_df if self.rare is None else frequent_df.unionByName(self.rare)

    def category_maps(self, spark: SparkSession) -> DataFrame:
        """Return all values of each categorical vector slot, with their codes and record counts."""
        levels_df = create_small_df(
            spark,
            self._listed(MEASURES),
            "field_name string, slot_value double, code int, n bigint",
        )
        indicator_counts = posexplode(array(self.row_count - col("n"), "n")).alias(
            "code", "n"
        )
        one_hot_df = self.vocabulary(spark).select(
            "field_name", "category", "category_no", indicator_counts
        )
        values_df = levels_df.unionByName(
            one_hot_df.withColumn("slot_value", col("code")), allowMissingColumns=True
        )
        bounds = (
            (name, indices.start, indices.stop) for name, indices in self.slots.items()
        )
        bounds_df = broadcast(
            create_small_df(spark, bounds, "field_name string, start int, stop int")
        )
        slots_df = values_df.join(bounds_df, "field_name")
        slots_df = slots_df.withColumn(
            "slot", col("start") + coalesce("category_no", lit(0))
        ).filter("slot < stop")
        return slots_df.select(
            "slot", "slot_value", "field_name", "category", "code", "n"
        )

    def save(self, spark: SparkSession, folder: str) -> int:
        """Save as the folder's latest version, replacing older ones, and return the version number."""
        return versions.save(spark, folder, lambda path: self.write_into(spark, path))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int | None = None) -> Self:
        """Load a saved preprocessor, defaulting to the latest version. Also accepts a saved model's folder."""
        _, path = versions.resolve_version(spark, folder, version)
        state = json.loads(files.read_text(spark, f"{path}/{_FILE_NAME}"))
        rare_path = f"{path}/{_RARE_VALUES}"
        state.setdefault(
            "sizes", {name: len(values) for name, values in state["values"].items()}
        )
        return cls(
            **state,
            rare=(
                spark.read.schema(_VOCABULARY).parquet(rare_path)
                if files.exists(spark, rare_path)
                else None
            ),
        )

    def write_into(self, spark: SparkSession, path: str) -> None:
        """Write the preprocessor's files to the directory of the version being saved."""
        state = {
            name: getattr(self, name)
            for name in ("values", "counts", "classes", "sizes")
        }
        files.write_text(spark, f"{path}/{_FILE_NAME}", json.dumps(state, indent=1))
        if self.rare is not None:
            self.rare.write.parquet(f"{path}/{_RARE_VALUES}")

    def _recoded(self) -> list[Column]:
        return [
            (_code(name) if name in self.values else col(name)).cast("double")
            for name in MEASURES
        ]

    def _has_slot(self, name: str) -> Column:
        return _code(name) < len(self.slots[name])

    def _one_hot(self, name: str, on_value: Column) -> Column:
        zeros, padding = (
            array_repeat(lit(0.0), len(self.slots[name]) - num_active)
            for num_active in (0, 1)
        )
        has_slot = self._has_slot(name)
        return when(~has_slot, zeros).when(
            has_slot, array_insert(padding, _code(name) + 1, on_value)
        )

    def _normalised(self) -> tuple[Column, Column]:
        """Return the array of measures and the active one-hot value, both divided by ``l1_norm``."""
        divisor = when(col("l1_norm") == 0, 1.0).otherwise(col("l1_norm"))
        return array(*(measure / divisor for measure in self._recoded())), 1 / divisor

    def _norm_features(self) -> Column:
        scaled_measures, on_value = self._normalised()
        features = concat(
            scaled_measures, *(self._one_hot(name, on_value) for name in CATEGORIES)
        )
        return when(col("l1_norm").isNotNull(), features)

    def _sparse_parts(self) -> tuple[int, Column, Column, Column]:
        """Return the normalised sparse vector's size, indices, values and validity flag."""
        (scaled_measures, on_value), slots = self._normalised(), self.slots
        on_indices = (
            when(self._has_slot(name), slots[name].start + _code(name)).otherwise(-1)
            for name in CATEGORIES
        )
        indices = concat(
            array_literal(range(len(MEASURES)), "int"),
            array_remove(array(*on_indices), -1),
        )
        values = concat(
            scaled_measures, array_repeat(on_value, size(indices) - len(MEASURES))
        )
        return self.width, indices, values, col("l1_norm").isNotNull()

    def _listed(self, fields: Sequence[str]) -> list[tuple]:
        """Return (field, value, code, count) tuples from ``values`` for the given fields."""
        vocabs = (
            (name, vocab) for name, vocab in self.values.items() if name in fields
        )
        return [
            (name, value, code, self.counts[name][code])
            for name, vocab in vocabs
            for code, value in enumerate(vocab)
        ]

    def _frequent_code(self, name: str) -> Column:
        """Look up the field's code in ``values``. Strings are sorted by frequency to keep the linear search short."""
        data_type = "double" if name in MEASURES else "string"
        position = array_position(
            array_literal(self.values[name], data_type), col(name).cast(data_type)
        )
        return (nullif(position, lit(0)) - 1).cast("int")

    def _with_rare_codes(self, encoded_df: DataFrame, name: str) -> DataFrame:
        """Join in the codes of rare values. To avoid skew, frequent values get salted join keys that never match."""
        rare_df = self.rare.filter(col("field_name") == name).selectExpr(
            "category AS _rare", "category_no AS _rare_code"
        )
        salt = when(self.knows(name), F.hash(*MODEL_FIELDS).bitwiseOR(1)).otherwise(0)
        join_condition = struct(salt, col(name)) == struct(lit(0), col("_rare"))
        joined_df = encoded_df.join(broadcast_if_small(rare_df), join_condition, "left")
        return joined_df.withColumn(
            f"{name}_code", coalesce(_code(name), "_rare_code")
        ).drop(*rare_df.columns)


def _code(name: str) -> Column:
    return col(f"{name}_code")
