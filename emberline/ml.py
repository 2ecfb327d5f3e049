"""Domain-agnostic `pyspark.ml` stages for splitting, labelling and classification.

They can be combined with other stages in a `Pipeline`, tuned with `CrossValidator` or `TrainValidationSplit`, and
saved and loaded with their parent pipeline or model. Their defaults target the fire weather dataset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import fields

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
    HasValidationIndicatorCol,
    HasWeightCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReader,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.learning.settings import DEFAULT_SETTINGS, TrainingSettings
from emberline.learning.shards import TrainingColumns
from emberline.learning.trainer import fit_classifier
from emberline.operators.evaluation import weighted_loss_and_accuracy
from emberline.operators.labelling import SEVERITY_CONFIG_ALL_FEATURES, Labeller, Recipe
from emberline.operators.scoring import Classifier
from emberline.operators.splitting import select_fit_rows, split_by_key
from emberline.operators.weighting import WEIGHT
from emberline.schema import (
    CLASS_NAMES,
    FEATURES,
    FIRE_ID,
    LABEL,
    SEED,
    SPLIT,
    SPLIT_PERCENT,
    SPLITS,
)
from emberline.sources.models import (
    load_labeller,
    load_model,
    save_labeller,
    save_model,
)


def build_severity_pipeline(
    label_config: Recipe = SEVERITY_CONFIG_ALL_FEATURES,
    key_col: str = FIRE_ID,
    fit_on: str = "train",
    **training_params: object,
) -> Pipeline:
    """Build a pipeline that splits by `key_col`, imputes and labels using `label_config`, and trains a classifier."""
    shared_params = {
        "inputCols": list(label_config.inputs),
        "labelCol": label_config.label_column,
        "classes": label_config.classes,
    }
    labeller = SeverityLabeller(
        **shared_params,
        formula=label_config.formula,
        scoreCol=label_config.score_column,
        fit_on=fit_on,
    )
    return Pipeline(
        stages=[
            KeySplitter(keyCol=key_col),
            labeller,
            NeuralClassifier(**shared_params, **training_params),
        ]
    )


def _param(name: str, doc: str, converter: Callable[[object], object]) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class KeySplitter(Transformer, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a `split` column (train, val or test) that is deterministic per key and stable across datasets."""

    keyCol = _param(
        "keyCol", "the column whose values stay together", TypeConverters.toString
    )
    percent = _param(
        "percent",
        "percent of the keys in train, val and test",
        TypeConverters.toListInt,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(
            keyCol=FIRE_ID, percent=list(SPLIT_PERCENT.values()), seed=SEED
        )
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        percent_by_split = dict(zip(SPLITS, self.getOrDefault("percent"), strict=True))
        return split_by_key(
            dataset, self.getOrDefault("keyCol"), self.getSeed(), percent_by_split
        )


class _HasClasses(HasInputCols, HasLabelCol):
    classes = _param("classes", "the number of classes", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(
            inputCols=list(FEATURES), labelCol=LABEL, classes=len(CLASS_NAMES)
        )


class SeverityLabeller(
    Estimator, _HasClasses, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the input medians and a score's class boundaries. The fitted model imputes, scores and labels rows."""

    formula = _param("formula", "SQL text of the score", TypeConverters.toString)
    scoreCol = _param("scoreCol", "the column for the score", TypeConverters.toString)
    fit_on = _param(
        "fit_on",
        "'all' rows, or those of the 'train' split alone",
        TypeConverters.toString,
    )
    median_error = _param(
        "median_error", "allowed rank error of the medians", TypeConverters.toFloat
    )
    boundary_error = _param(
        "boundary_error", "allowed rank error of the boundaries", TypeConverters.toFloat
    )

    def __init__(self, **params: object):
        super().__init__()
        default_config = SEVERITY_CONFIG_ALL_FEATURES
        self._setDefault(
            formula=default_config.formula,
            scoreCol=default_config.score_column,
            fit_on="all",
        )
        self._setDefault(median_error=0.0, boundary_error=0.0)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> SeverityLabellerModel:
        get_param = self.getOrDefault
        fit_df = select_fit_rows(dataset, get_param("fit_on"))
        label_config = Recipe(
            tuple(get_param("inputCols")),
            *map(get_param, ("formula", "classes", "scoreCol", "labelCol")),
        )
        return SeverityLabellerModel(
            Labeller.fit(
                fit_df,
                label_config,
                get_param("median_error"),
                get_param("boundary_error"),
            )
        )


class NeuralClassifier(
    Estimator,
    _HasClasses,
    HasWeightCol,
    HasValidationIndicatorCol,
    HasPredictionCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits a scaler and a neural network to predict `labelCol` from the numeric `inputCols`.

    Rows where `validationIndicatorCol` is true are held out for validation. If that param is unset, the `split`
    column selects the train and val rows; if the column is also missing, all rows are used for training. Unlabelled
    rows are skipped. `weightCol` scales each training row's loss in addition to its class weight.
    """

    hidden_units = _param(
        "hidden_units", "width of each hidden layer", TypeConverters.toListInt
    )
    dropout = _param(
        "dropout", "share of hidden units dropped in training", TypeConverters.toFloat
    )
    learning_rate = _param(
        "learning_rate", "Adam's first learning rate", TypeConverters.toFloat
    )
    workers = _param("workers", "tasks that train side by side", TypeConverters.toInt)
    batch_size = _param(
        "batch_size", "most rows per step of each worker", TypeConverters.toInt
    )
    max_epochs = _param(
        "max_epochs", "most passes over the train rows", TypeConverters.toInt
    )
    class_weighted = _param(
        "class_weighted", "whether rare classes count more", TypeConverters.toBoolean
    )
    patience = _param(
        "patience", "epochs without progress until the run stops", TypeConverters.toInt
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(
            **{name: getattr(DEFAULT_SETTINGS, name) for name in self._setting_names()}
        )
        self._set(**params)

    def _setting_names(self) -> list[str]:
        return [
            field.name
            for field in fields(TrainingSettings)
            if self.hasParam(field.name)
        ]

    def _fit(self, dataset: DataFrame) -> NeuralClassifierModel:
        params = {param.name: value for param, value in self.extractParamMap().items()}
        params["hidden_units"] = tuple(params["hidden_units"])
        if validation_col := params.get("validationIndicatorCol"):
            dataset = dataset.withColumn(
                SPLIT, F.when(F.col(validation_col), "val").otherwise("train")
            )
        elif SPLIT not in dataset.columns:
            dataset = dataset.withColumn(SPLIT, F.lit("train"))
        settings = TrainingSettings(
            **{name: params[name] for name in self._setting_names()}
        )
        columns = TrainingColumns(
            tuple(params["inputCols"]),
            *map(params.get, ("labelCol", "classes", "weightCol")),
        )
        return self._copyValues(
            NeuralClassifierModel(
                fit_classifier(dataset, settings, columns=columns).model
            )
        )


class ClassifierEvaluator(
    Evaluator, HasLabelCol, HasWeightCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes a `NeuralClassifierModel`'s log loss or accuracy on labelled rows, weighted by `weightCol` if set."""

    metricName = _param(
        "metricName", "'log_loss' or 'accuracy'", TypeConverters.toString
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(labelCol=LABEL, metricName="log_loss")
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        weight = F.col(self.getWeightCol()) if self.isSet("weightCol") else F.lit(1)
        labelled_df = dataset.withColumns(
            {LABEL: F.col(self.getLabelCol()).cast("int"), WEIGHT: weight}
        ).dropna(subset=LABEL)
        return weighted_loss_and_accuracy(labelled_df, WEIGHT).first()[
            self.getOrDefault("metricName")
        ]

    def isLargerBetter(self) -> bool:
        return self.getOrDefault("metricName") == "accuracy"


class _FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that delegates to `fitted` and saves it in the library's native format alongside the stage metadata."""

    def __init__(self, fitted: Labeller | Classifier):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class SeverityLabellerModel(_FittedStage):
    """Imputes missing inputs and adds the score and label columns."""

    _save, _load = staticmethod(save_labeller), staticmethod(load_labeller)


class NeuralClassifierModel(_FittedStage, HasPredictionCol):
    """Adds `probabilities`, `predicted_index` and `confidence`, plus the index as a double for Spark's evaluators."""

    _save, _load = staticmethod(save_model), staticmethod(load_model)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            super()
            ._transform(dataset)
            .withColumn(
                self.getPredictionCol(), F.col("predicted_index").cast("double")
            )
        )


class _StageWriter(MLWriter):
    def __init__(self, stage: _FittedStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        self._stage._save(self.sparkSession, self._stage.fitted, f"{path}/fitted")


class _StageReader(MLReader):
    def __init__(self, stage_class: type[_FittedStage]):
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> _FittedStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self._stage_class(
            self._stage_class._load(self.sparkSession, f"{path}/fitted")
        )
        DefaultParamsReader.getAndSetParams(stage._resetUid(metadata["uid"]), metadata)
        return stage
