"""Data preparation job: convert raw weather CSV files into labelled train, val and test splits."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.operators.imputation import MEDIAN_RELATIVE_ERROR
from emberline.operators.labelling import (
    BOUNDARY_RELATIVE_ERROR,
    SEVERITY_CONFIG_ALL_FEATURES,
    Labeller,
)
from emberline.operators.splitting import (
    filter_split,
    select_fit_rows,
    split_by_key,
    split_by_row,
)
from emberline.schema import CLASS_NAMES, FEATURES, FIRE_ID, LABEL, SEED, SPLIT, SPLITS
from emberline.sources.csv_files import read_raw_weather
from emberline.sources.models import save_labeller
from emberline.sources.splits import write_splits
from emberline.support import files
from emberline.support.workspace import materialized

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationReport:
    """Summary statistics for a preparation run, also saved as `report.json`."""

    rows_loaded: int
    missing_after_filling: int
    boundaries: tuple[float, ...]
    rows_per_class: dict[str, int]
    rows_per_split: dict[str, int]


def prepare_splits(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    seed: int = SEED,
    exact: bool = False,
    max_files: int | None = None,
    format: str = "csv",
    fit_on: str = "all",
) -> PreparationReport:
    """Impute missing values, derive severity classes, split 70/10/20 and overwrite the splits (CSV by default).

    The input is parsed once into a staging table. Split assignment is independent of file layout and partitioning.
    Medians and class boundaries are saved under `labeller`. They are approximate unless `exact` is set, which may
    require a few extra scans. `fit_on` selects whether they are fitted on "all" rows or only the "train" rows.
    """
    with materialized(
        split_by_row(read_raw_weather(spark, csv_path), seed), "raw-weather"
    ) as raw:
        relative_errors = (
            (0.0, 0.0) if exact else (MEDIAN_RELATIVE_ERROR, BOUNDARY_RELATIVE_ERROR)
        )
        labeller = Labeller.fit(
            select_fit_rows(raw, fit_on), SEVERITY_CONFIG_ALL_FEATURES, *relative_errors
        )
        labelled = labeller.transform(raw)
        report = _build_report(labelled, labeller)
        if report.missing_after_filling:
            raise RuntimeError(
                f"{report.missing_after_filling} values are still missing after filling"
            )
        write_splits(labelled, output_dir, max_files, format=format)
    save_labeller(spark, labeller, f"{output_dir}/labeller")
    files.write_json(spark, f"{output_dir}/report.json", asdict(report))
    for name, value in asdict(report).items():
        log.info("%s: %s", name.replace("_", " "), value)
    return report


def _build_report(labelled: DataFrame, labeller: Labeller) -> PreparationReport:
    counts = (
        labelled.groupBy(SPLIT, LABEL)
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"sum({sql.missing_count(FEATURES)}) AS missing"),
        )
        .collect()
    )
    return PreparationReport(
        rows_loaded=sum(group.rows for group in counts),
        missing_after_filling=sum(group.missing for group in counts),
        boundaries=labeller.boundaries.values,
        rows_per_class={
            name: sum(group.rows for group in counts if group[LABEL] == index)
            for index, name in enumerate(CLASS_NAMES)
        },
        rows_per_split={
            split: sum(group.rows for group in counts if group[SPLIT] == split)
            for split in SPLITS
        },
    )


def prepare_without_leakage(
    weather: DataFrame, labeller_dir: str, seed: int = SEED
) -> DataFrame:
    """Split by fire ID, then impute and label all rows using exact statistics from the train split only.

    The medians and class boundaries are saved for later scoring.
    """
    split_weather = split_by_key(weather, FIRE_ID, seed)
    labeller = Labeller.fit(
        filter_split(split_weather, "train"), SEVERITY_CONFIG_ALL_FEATURES
    )
    save_labeller(weather.sparkSession, labeller, labeller_dir)
    return labeller.transform(split_weather)
