"""A configurable cleaning pipeline, implemented as a Spark ML estimator whose model can be saved and loaded."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any, get_args

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from riskframe.functions.arguments import require_choice, require_options
from riskframe.operators.cleaning.categories import (
    CodeEncoding,
    OneHotEncoding,
    RareGrouping,
    fit_encoding,
    fit_rare_grouping,
)
from riskframe.operators.cleaning.imputation import Imputation, fit_imputation
from riskframe.operators.cleaning.known_values import KnownTable
from riskframe.operators.cleaning.outliers import (
    DEFAULT_LIMITS,
    OutlierTreatment,
    fit_outlier_treatment,
)
from riskframe.operators.cleaning.scaling import (
    QUARTILES,
    Binarization,
    Scaling,
    fit_binarization,
    fit_scaling,
)
from riskframe.operators.vocabulary import OTHER
from riskframe.sources import filesystem

log = logging.getLogger(__name__)

Step = (
    Imputation
    | OutlierTreatment
    | RareGrouping
    | OneHotEncoding
    | CodeEncoding
    | Scaling
    | Binarization
)

# Cleaning configuration sections, in execution order.
SECTIONS = {
    "missing_values": fit_imputation,
    "outliers": fit_outlier_treatment,
    "rare_categories": fit_rare_grouping,
    "categorical_encoding": fit_encoding,
    "normalization": fit_scaling,
    "binary_features": fit_binarization,
}


class Cleaner(Estimator):
    """Fits the configured steps in order, each on the output of the previous step.

    ``config`` maps section names to the arguments of that section's ``fit_*`` function, for example
    ``{"missing_values": {"strategy": "median"}, "normalization": {"method": "robust"}}``.
    Quantiles for all steps are computed together, unless an intermediate step drops or nulls out values.
    """

    def __init__(self, config: Mapping[str, Mapping[str, Any]]):
        super().__init__()
        for section, options in config.items():
            require_choice(section, SECTIONS, "cleaning step")
            require_options(SECTIONS[section], options, section)
        self.config = config

    def _fit(self, dataset: DataFrame) -> CleanerModel:
        steps: list[Step] = []
        table = KnownTable(dataset)
        sections = [section for section in SECTIONS if section in self.config]
        for index, section in enumerate(sections):
            table = _apply_step_with_stats(table, steps[-1]) if steps else table
            table.foreseen = [
                quantile
                for downstream in sections[index + 1 :]
                for quantile in self._quantiles_needed(downstream)
            ]
            steps.append(SECTIONS[section](table, **self.config[section]))
        return CleanerModel(steps)

    def _quantiles_needed(self, section: str) -> Sequence[float]:
        options = self.config[section]
        if section == "outliers" and options.get("method") != "zscore":
            return options.get("limits", DEFAULT_LIMITS)
        if section == "normalization" and options.get("method") == "robust":
            return QUARTILES
        return [0.5] if section == "binary_features" else []


def _apply_step_with_stats(table: KnownTable, step: Step) -> KnownTable:
    """Apply a step and propagate the cached statistics that remain valid."""
    df = step.transform(table.df)
    match step:
        case Imputation(fill_values):
            return table.after_filling(df, fill_values)
        case OutlierTreatment("winsorize", ranges):
            return table.after_mapping(
                df, {name: partial(_clip, *bounds) for name, bounds in ranges.items()}
            )
        case OutlierTreatment():
            return KnownTable(df)
        case Scaling(scales):
            return table.after_mapping(
                df, {name: partial(_rescale, *scale) for name, scale in scales.items()}
            )
        case RareGrouping(frequent):
            vocabularies = {
                name: sorted({*values, OTHER} - {None})
                for name, values in frequent.items()
            }
            return replace(table, df=df, vocabularies=table.vocabularies | vocabularies)
    return table.after_mapping(df, {})


def _clip(low: float, high: float, value: float) -> float:
    return min(max(value, low), high)


def _rescale(origin: float, unit: float, value: float) -> float:
    return (value - origin) / (unit or 1)


class CleanerModel(Model, MLWritable, MLReadable):
    """A fitted cleaning pipeline. ``transform`` processes rows independently and supports streaming DataFrames."""

    def __init__(self, steps: Sequence[Step]):
        super().__init__()
        self.steps = list(steps)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for step in self.steps:
            dataset = step.transform(dataset)
        return dataset

    def without_trimming(self) -> CleanerModel:
        """Return the pipeline without outlier trimming, since scoring must not drop rows."""
        trim_steps = [
            step
            for step in self.steps
            if isinstance(step, OutlierTreatment) and step.method == "trim"
        ]
        return CleanerModel([step for step in self.steps if step not in trim_steps])

    def titles(self, columns: Sequence[str]) -> dict[str, str]:
        """Map output columns to display names, without the suffixes that resolve one-hot name collisions."""
        display_names = next(
            (step.titles for step in self.steps if isinstance(step, OneHotEncoding)), {}
        )
        return {name: display_names.get(name, name) for name in columns}

    def write(self) -> MLWriter:
        """Return a writer that saves statistics as JSON and large vocabularies as Parquet."""
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader used by ``CleanerModel.load(path)``."""
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: CleanerModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        entries = []
        for index, step in enumerate(self._model.steps):
            tables = {
                name: value
                for name, value in vars(step).items()
                if isinstance(value, DataFrame)
            }
            for name, table in tables.items():
                table.write.parquet(f"{path}/step{index}_{name}")
            values = {
                name: value for name, value in vars(step).items() if name not in tables
            }
            entries.append(
                {"kind": type(step).__name__, "values": values, "tables": list(tables)}
            )
        # Spark ML needs single-line JSON with the class name to load this as a pipeline stage.
        metadata = {"class": f"{__name__}.{CleanerModel.__name__}", "steps": entries}
        filesystem.write_json(
            self.sparkSession, f"{path}/metadata", metadata, indent=None
        )
        log.info("Saved the cleaning chain as %s", path)


class _Reader(MLReader):
    def load(self, path: str) -> CleanerModel:
        step_classes = {
            step_class.__name__: step_class for step_class in get_args(Step)
        }
        spark, steps = self.sparkSession, []
        for index, entry in enumerate(
            filesystem.read_json(spark, f"{path}/metadata")["steps"]
        ):
            tables = {
                name: spark.read.parquet(f"{path}/step{index}_{name}")
                for name in entry["tables"]
            }
            steps.append(step_classes[entry["kind"]](**entry["values"], **tables))
        return CleanerModel(steps)
