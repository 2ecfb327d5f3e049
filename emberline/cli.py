"""The command line: `python -m emberline JOB ...`. Cluster settings come from spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from emberline import queries
from emberline.functions import code_pages
from emberline.learning.settings import DEFAULT_SETTINGS, TrainingSettings
from emberline.operators.labelling import Recipe
from emberline.operators.scoring import MissingColumnsError
from emberline.plans import (
    cross_validate,
    ingest,
    prepare,
    profile,
    score,
    station_features,
    train,
    update,
)
from emberline.schema import CLASS_DESCRIPTIONS, CLASS_NAMES, FEATURES, SEED
from emberline.sources.models import load_class_descriptions, load_model
from emberline.sources.splits import FORMATS, read_splits
from emberline.sources.tables import read_table, stream_table
from emberline.sources.text_files import read_line_files
from emberline.sources.user_files import BrokenFileError
from emberline.streaming.requests import start_request_scoring
from emberline.streaming.weather import start_station_features


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """The ready-made queries by name."""
    found = {}
    for entry in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{entry.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_own = function.__module__ == module.__name__ and not name.startswith("_")
            if is_own and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                found[name] = function
    return found


def _get_class_descriptions(
    spark: SparkSession, options: argparse.Namespace
) -> Sequence[str]:
    return (
        load_class_descriptions(spark, options.classes)
        if options.classes
        else CLASS_DESCRIPTIONS
    )


def _build_training_settings(options: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        hidden_units=tuple(options.hidden_units),
        dropout=options.dropout,
        learning_rate=options.learning_rate,
        workers=options.workers,
        batch_size=options.batch_size,
        max_epochs=options.max_epochs,
        seed=options.seed,
    )


def _get_read_options(options: argparse.Namespace) -> dict[str, Any]:
    return {"multi_line": not options.one_line_records, "code_page": options.code_page}


def _code_page(name: str) -> str:
    try:
        return code_pages.validate_code_page(name)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


def _build_features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build raw weather CSV files from the tables fires, stations and station_reports."""
    tables = (
        read_table(spark, options.data, name)
        for name in ("fires", "stations", "station_reports")
    )
    station_features.build_weather_files(*tables, options.output)


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set the malformed lines of raw weather CSV files aside, and show how many have each fault."""
    _, quarantined = ingest.quarantine_deliveries(
        read_line_files(spark, options.csv, "file_id"), options.output
    )
    quarantined.groupBy("reason").count().show()


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn raw weather CSV files into labelled train, val and test folders."""
    choices = (
        options.seed,
        options.exact,
        options.max_files,
        options.format,
        options.fit_on,
    )
    prepare.prepare_splits(spark, options.csv, options.output, *choices)


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the profile of the split folders, and show its highlights."""
    found = profile.profile_splits(spark, options.splits, options.output)
    found.summary_for_display().show(len(FEATURES))
    found.strong_pairs.orderBy("sort_no").show(len(FEATURES) ** 2)


def _fit_scaler(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and save the scaler of the train folder."""
    train.fit_scaler(spark, options.splits, options.output)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, evaluate and save the classifier from the split folders."""
    train.train_and_export(
        spark, options.splits, options.output, _build_training_settings(options)
    )
    spark.read.parquet(f"{options.output}/classification_report").show()


def _update_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a saved model further on the split folders, and replace it if that lowers its val loss."""
    settings = TrainingSettings(
        workers=options.workers, max_epochs=options.max_epochs, seed=options.seed
    )
    update.update_model(
        read_splits(spark, options.splits), options.model, options.output, settings
    ).report.show()


def _cross_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cross-validate filling, labelling, scaling and training on any Parquet table."""
    recipe = Recipe(
        tuple(options.inputs), options.score, options.n_classes, "score", "class_index"
    )
    settings = TrainingSettings(
        workers=options.workers, max_epochs=options.max_epochs, seed=options.seed
    )
    raw = spark.read.parquet(options.table)
    cross_validate.cross_validate(
        raw, options.key, recipe, options.output, options.folds, settings
    ).report.show()


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a CSV file back with predictions."""
    descriptions = _get_class_descriptions(spark, options)
    score.score_csv(
        spark,
        options.csv,
        options.model,
        descriptions,
        options.output,
        **_get_read_options(options),
    )


def _score_uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score or refuse every file in a folder, whatever columns each one has."""
    descriptions = _get_class_descriptions(spark, options)
    reading = _get_read_options(options)
    report = score.score_upload_folder(
        spark, options.uploads, options.model, descriptions, options.output, **reading
    )
    report.orderBy("accepted", "upload_id").drop("accepted", "missing_columns").show(
        truncate=False
    )


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify one record; features that are not given count as 0."""
    record = {name: getattr(options, name) for name in FEATURES}
    answer = score.score_record(
        spark,
        record,
        load_model(spark, options.model),
        _get_class_descriptions(spark, options),
    )
    print(
        f"{answer.predicted_class} (confidence {answer.confidence:.2%}): {answer.class_description}"
    )
    print("  ".join(f"{name} {answer[f'prob_{name}']:.1%}" for name in CLASS_NAMES))


def _answer_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer the requests that arrive in the table score_requests."""
    requests = stream_table(spark, options.data, "score_requests")
    model = load_model(spark, options.model)
    start_request_scoring(
        requests,
        model,
        _get_class_descriptions(spark, options),
        options.output,
        options.interval,
    ).awaitTermination()


def _follow_stations(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the stations' look-back features current as the table station_reports grows."""
    reports = stream_table(spark, options.data, "station_reports")
    start_station_features(reports, options.output, options.interval).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder, and show or store its result."""
    result = available_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberline", description="Wildfire severity from weather, on Spark."
    )
    parser.add_argument(
        "--web-ui",
        action="store_true",
        help="serve Spark's status page while the job runs",
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def job(
        run: Callable[..., None], *paths: str, **flags: dict[str, Any]
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path)
        for flag, details in flags.items():
            command.add_argument("--" + flag.replace("_", "-"), **details)
        return command

    usual = DEFAULT_SETTINGS
    seed = {"type": int, "default": SEED}
    classes = {
        "metavar": "DATA",
        "help": "take the class descriptions from this folder's table severity_classes",
    }
    workers = {
        "type": int,
        "default": usual.workers,
        "help": "tasks that train side by side",
    }
    max_epochs = {"type": int, "default": usual.max_epochs}
    interval = {"help": 'keep watching, at an interval such as "1 minute"'}
    job(_build_features, "data", "output")
    job(_quarantine, "csv", "output")
    job(
        _prepare,
        "csv",
        "output",
        seed=seed,
        exact={"action": "store_true", "help": "find medians and cuts exactly"},
        max_files={"type": int, "help": "write at most this many files per split"},
        format={"choices": FORMATS, "default": "csv"},
        fit_on={
            "choices": ("all", "train"),
            "default": "all",
            "help": "the rows that give the medians and cuts",
        },
    )
    job(_profile, "splits", "output")
    job(_fit_scaler, "splits", "output")
    job(
        _train,
        "splits",
        "output",
        seed=seed,
        hidden_units={"type": int, "nargs": "+", "default": usual.hidden_units},
        dropout={"type": float, "default": usual.dropout},
        learning_rate={"type": float, "default": usual.learning_rate},
        workers=workers,
        batch_size={
            "type": int,
            "default": usual.batch_size,
            "help": "rows per step of each worker",
        },
        max_epochs=max_epochs,
    )
    job(
        _update_model,
        "splits",
        "model",
        "output",
        seed=seed,
        workers=workers,
        max_epochs=max_epochs,
    )
    job(
        _cross_validate,
        "table",
        "output",
        key={"required": True, "help": "the column whose rows stay in one fold"},
        inputs={"nargs": "+", "required": True},
        score={
            "required": True,
            "help": "SQL formula of the inputs, which is cut into the classes",
        },
        n_classes={"type": int, "default": len(CLASS_NAMES)},
        folds={"type": int, "default": 3},
        seed=seed,
        workers=workers,
        max_epochs=max_epochs,
    )
    one_line = {
        "action": "store_true",
        "help": "every line is a record, and an open quote or bad byte stays within it",
    }
    code_page = {
        "type": _code_page,
        "help": "read files that are not UTF-8 in this encoding, such as cp1252",
    }
    job(
        _score,
        "csv",
        "model",
        "output",
        classes=classes,
        one_line_records=one_line,
        code_page=code_page,
    )
    job(
        _score_uploads,
        "uploads",
        "model",
        "output",
        classes=classes,
        one_line_records=one_line,
        code_page=code_page,
    )
    job(
        _predict,
        "model",
        classes=classes,
        **dict.fromkeys(FEATURES, {"type": float, "metavar": "X"}),
    )
    job(_answer_requests, "data", "model", "output", classes=classes, interval=interval)
    job(_follow_stations, "data", "output", interval=interval)
    query = job(
        _query, output={"help": "store the result as Parquet in this new folder"}
    )
    query.add_argument("name", choices=sorted(available_queries()), metavar="name")
    query.add_argument("data")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job in the current Spark session, or in a new one."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.config("spark.ui.enabled", options.web_ui)
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        options.run(spark, options)
    except (BrokenFileError, MissingColumnsError) as error:
        parser.exit(1, f"{error}\n")
