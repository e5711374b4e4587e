"""Binary classification metrics computed from the confusion matrix counts tp, fp, fn and tn."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def confusion_counts(
    is_positive: Column, predicted_positive: Column, weight: Column | int = 1
) -> list[Column]:
    """Return aggregate expressions for the four confusion matrix counts. Each row counts as ``weight`` records."""
    conditions = (
        is_positive & predicted_positive,
        ~is_positive & predicted_positive,
        is_positive & ~predicted_positive,
        ~is_positive & ~predicted_positive,
    )
    return [
        coalesce(F.sum(when(condition, weight)), lit(0)).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if there are no records."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return try_divide(tp + tn, tp + fp + fn + tn)


def weighted_f1() -> Column:
    """Return the F1 score weighted by class support. A class with no correct predictions scores 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)

    def f1(num_correct: Column) -> Column:
        return when(
            num_correct > 0, 2 * num_correct / (2 * num_correct + fp + fn)
        ).otherwise(0.0)

    return try_divide((tp + fn) * f1(tp) + (tn + fp) * f1(tn), tp + fp + fn + tn)


def accuracy_summary() -> list[Column]:
    """Return the summary columns total, matched, missed, match_pct, f1 and test_error."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    total = tp + fp + fn + tn
    return [
        total.alias("total"),
        (tp + tn).alias("matched"),
        (fp + fn).alias("missed"),
        try_divide(100.0 * (tp + tn), total).alias("match_pct"),
        weighted_f1().alias("f1"),
        (1 - weighted_f1()).alias("test_error"),
    ]
