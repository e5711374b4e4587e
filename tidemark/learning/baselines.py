"""Baselines that a trained model must outperform: predict the majority class, overall or per category value."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, struct, when

from tidemark.frames import broadcast_if_small
from tidemark.functions import metrics
from tidemark.learning.preparation import Preprocessor
from tidemark.operators.records import unpivot_fields
from tidemark.schemas import CATEGORIES, CLASSES
from tidemark.sources.workspace import materialize


def evaluate_baselines(
    valid_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Compute confusion counts and accuracy for the majority-class baseline and each category baseline in one scan.

    The positive class is the minority class, which is only known after aggregation. Counts are therefore
    computed for both cases, and the class totals determine which set is returned.
    """
    # On a tie, the class that sorts first is treated as the majority class.
    class_a, class_b = sorted(classes)
    unpivoted_df = unpivot_fields(
        valid_df.withColumn("majority", lit("")), ("majority", *CATEGORIES), "label"
    )
    class_counts_df = unpivoted_df.groupBy(
        col("field_name").alias("baseline"), "category"
    ).agg(
        count_if(col("label") == class_a).alias("first"),
        count_if(col("label") == class_b).alias("second"),
    )

    def sum_counts(positives: Column, negatives: Column) -> Column:
        predicts_positive = (positives > negatives).cast("int")
        return struct(
            F.sum(positives * predicts_positive).alias("tp"),
            F.sum(negatives * predicts_positive).alias("fp"),
            F.sum(positives * (1 - predicts_positive)).alias("fn"),
            F.sum(negatives * (1 - predicts_positive)).alias("tn"),
        )

    counts_expr = when(
        F.sum("first") >= F.sum("second"), sum_counts(col("second"), col("first"))
    ).otherwise(sum_counts(col("first"), col("second")))
    confusion_df = (
        class_counts_df.groupBy("baseline")
        .agg(counts_expr.alias("counts"))
        .select("baseline", "counts.*")
    )
    return confusion_df.select("*", *metrics.accuracy_summary())


@dataclass(frozen=True)
class CategoryBaseline:
    """Predicts the most frequent label index among training records with the same value in one categorical column.

    It has the same prediction interface as :class:`Model`, so the same jobs can run it as a baseline.
    """

    preparation: Preprocessor
    category: str
    positive_values: DataFrame

    @classmethod
    def fit(
        cls, valid_df: DataFrame, category: str, classes: Sequence[str] = CLASSES
    ) -> Self:
        """Fit the baseline. Ties resolve to label index 0."""
        preprocessor = Preprocessor.fit(valid_df, classes)
        is_positive = col("label").isin(preprocessor.labels[1:]).cast("int")
        positive_rates_df = valid_df.groupBy(col(category).alias("_positive")).agg(
            avg(is_positive).alias("share")
        )
        positive_values_df = materialize(
            positive_rates_df.filter(col("share") > 0.5).drop("share"), "baseline"
        )
        return cls(preprocessor, category, broadcast_if_small(positive_values_df))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``predicted_label`` and the 0/1 flag ``matched``."""
        joined_df = df.join(
            self.positive_values, col(self.category) == col("_positive"), "left"
        )
        scored_df = joined_df.withColumn(
            "prediction", col("_positive").isNotNull().cast("double")
        ).drop("_positive")
        return self.preparation.with_predicted_label(scored_df)
