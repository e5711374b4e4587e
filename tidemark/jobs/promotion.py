"""Champion/challenger promotion: replace the deployed model only if a challenger outperforms it on live messages."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit

from tidemark import reporting
from tidemark.frames import create_small_df
from tidemark.functions import metrics
from tidemark.jobs.training import materialize_labelled_entries
from tidemark.learning import boosting
from tidemark.learning.boosting import SETTINGS_COLUMNS, TreeSettings
from tidemark.learning.model import Model

_REPORT_SCHEMA = (
    f"point_no int, {SETTINGS_COLUMNS}, validation_f1 double, role string, n bigint, n_high bigint, "
    "tp bigint, fp bigint, fn bigint, tn bigint, live_f1 double, is_winner boolean"
)


def run_champion_challenger(
    train_df: DataFrame,
    validation_df: DataFrame,
    log_df: DataFrame,
    models_dir: str,
    grid: Sequence[TreeSettings],
) -> DataFrame:
    """Compare the best grid candidate with the latest model on the log, and save it as a new version if it wins.

    Candidates reuse the champion's preprocessor and are fitted on ``train_df``. The challenger is selected on
    ``validation_df`` alone (ties go to the first candidate), so the log remains an unbiased test set. The champion is
    kept on a tie. Returns one row per grid point, plus one for the champion if its settings are not in the grid.
    """
    spark = log_df.sparkSession
    champion = Model.load(log_df.sparkSession, models_dir)
    points = list(dict.fromkeys([*grid, champion.settings]))
    candidates = [point for point in points if point != champion.settings]
    if not candidates:
        raise ValueError("The grid has no settings but those of the deployed model")
    examples = boosting.Examples.of(champion.preparation.transform(train_df))
    ensembles = boosting.fit_models(
        examples.rows, [(point, col("weight")) for point in candidates]
    )
    base_model = dataclasses.replace(
        champion, grid=(), metric=None, partitions=examples.partitions
    )

    models = {
        point: dataclasses.replace(base_model, trees=trees)
        for point, trees in zip(candidates, ensembles)
    }
    models[champion.settings] = champion
    validation_f1 = {
        point: _evaluate_model(model, validation_df).f1
        for point, model in models.items()
    }
    challenger = max(candidates, key=validation_f1.get)

    entries_df = materialize_labelled_entries(log_df, champion.preparation.classes)
    roles = {champion.settings: "incumbent", challenger: "challenger"}
    live_metrics = {
        point: _evaluate_model(models[point], entries_df) for point in roles
    }
    best = max(live_metrics, key=lambda point: live_metrics[point].f1)
    saved = Model.load(
        spark,
        models_dir,
        (
            models[best].save(spark, models_dir)
            if best == challenger
            else champion.version
        ),
    )
    reporting.logger.info(
        "The %s wins as version %d:\n%s",
        roles[best],
        saved.version,
        saved.trees.explainParams(),
    )

    def build_row(point_no: int, point: TreeSettings) -> tuple:
        tp, fp, fn, tn, _ = live_metrics[best]
        summary = (
            validation_f1[point],
            roles.get(point, "other"),
            tp + fp + fn + tn,
            tp + fn,
        )
        return (
            point_no,
            *dataclasses.astuple(point),
            *summary,
            *live_metrics.get(point, [None] * 5),
            point == best,
        )

    return create_small_df(
        spark,
        [build_row(i, point) for i, point in enumerate(points, start=1)],
        _REPORT_SCHEMA,
    )


def _evaluate_model(model: Model, df: DataFrame) -> Row:
    """Return confusion counts and weighted F1 for the records the model can score. F1 is 0 if there are none."""
    positive_label = model.preparation.classes[1]
    count_exprs = metrics.confusion_counts(
        col("label") == positive_label, col("predicted_label") == positive_label
    )
    scored_df = model.score(df).filter(col("prediction").isNotNull())
    return (
        scored_df.agg(*count_exprs)
        .withColumn("f1", coalesce(metrics.weighted_f1(), lit(0.0)))
        .first()
    )
