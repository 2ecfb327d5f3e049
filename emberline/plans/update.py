"""Model update job: fine-tune the serving model and promote the candidate only if it performs better."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.learning.settings import DEFAULT_SETTINGS, TrainingSettings
from emberline.learning.trainer import train_further
from emberline.operators.evaluation import loss_and_accuracy
from emberline.operators.scoring import Classifier
from emberline.schema import LABEL, SPLIT
from emberline.sources.models import load_model, save_and_reload
from emberline.support.small_tables import collect_small, create_small_table
from emberline.support.workspace import write_and_read

HELD_OUT = ("val", "test")
_REPORT_SCHEMA = f"model string, {SPLIT} string, row_count bigint, log_loss double, accuracy double, promoted boolean"


@dataclass(frozen=True, eq=False)
class ModelUpdate:
    """The reloaded baseline (`stored`), candidate and serving models, with the promotion decision and saved `report`."""

    stored: Classifier
    candidate: Classifier
    serving: Classifier
    promoted: bool
    report: DataFrame


def update_model(
    splits: DataFrame,
    serving_dir: str,
    output_dir: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> ModelUpdate:
    """Fine-tune the model in `serving_dir` on the train split; replace it if the validation loss is strictly lower.

    Writes the `earlier` and `candidate` models to `output_dir`, plus a `report` table of their val and test loss and
    accuracy. Promotion ignores test metrics and requires val rows. The serving directory is updated last and atomically,
    so an interruption leaves either the old or the new model. A rerun resumes from the last completed epoch.
    """
    spark = splits.sparkSession
    baseline = save_and_reload(
        spark, load_model(spark, serving_dir), f"{output_dir}/earlier"
    )
    trained = train_further(baseline, splits, settings, f"{output_dir}/state")
    candidate = save_and_reload(
        spark, replace(baseline, layers=trained.model.layers), f"{output_dir}/candidate"
    )

    held_out = splits.filter(F.col(SPLIT).isin(*HELD_OUT) & F.col(LABEL).isNotNull())
    models = {"stored": baseline, "candidate": candidate}
    metrics = [
        (name, *row)
        for name, model in models.items()
        for row in _evaluate_model(model, held_out)
    ]
    val_loss = {name: loss for name, split, _, loss, _ in metrics if split == "val"}
    promoted = bool(val_loss) and val_loss["candidate"] < val_loss["stored"]
    report = create_small_table(
        spark, [(*row, promoted) for row in metrics], _REPORT_SCHEMA
    )
    stored_report = write_and_read(report, f"{output_dir}/report")

    serving = (
        save_and_reload(spark, candidate, serving_dir)
        if promoted
        else load_model(spark, serving_dir)
    )
    return ModelUpdate(baseline, candidate, serving, promoted, stored_report)


def _evaluate_model(
    model: Classifier, held_out: DataFrame
) -> list[tuple[str, int, float, float]]:
    """Return the row count, log loss and accuracy for each split."""
    metrics = loss_and_accuracy(model.transform(held_out), [SPLIT]).select(
        SPLIT, "row_count", "log_loss", "accuracy"
    )
    return [
        tuple(row.values())
        for row in collect_small(metrics, len(HELD_OUT), "splits").to_pylist()
    ]
