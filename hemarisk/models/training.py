"""Training inputs, fit results and interfaces shared by all learners."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import submit_in_background, ship_package
from hemarisk.functions.vectors import rebatch, to_matrix
from hemarisk.models.blocks import BlockDataset
from hemarisk.operators.statistics import NO_FOLD, FeatureStatistics, Scaling

# Executor loss, out-of-memory errors and unreachable storage are infrastructure failures. They
# abort the run, which can be resumed, instead of being recorded as failed fits.
CLUSTER_ERRORS = (Py4JError, PySparkException, MemoryError, OSError)


class FitError(Exception):
    """Raised when a model cannot be fitted to the given patients."""


@dataclass(frozen=True)
class TrainingSet:
    """Materialized `patients` with a label, `features` and a `fold`, prepared for several fits.

    Each fit is keyed by its held-out fold and trains on all other patients. `scalings` and `sizes`
    hold each fit's preprocessing and patient count. `statistics` provides the candidate split
    thresholds for trees. `is_shared` indicates that several learners use the set concurrently.
    """

    patients: DataFrame
    scalings: dict[int, Scaling]
    sizes: dict[int, int]
    statistics: FeatureStatistics
    is_shared: bool = False

    @classmethod
    def prepare(
        cls,
        patients: DataFrame,
        width: int,
        folds: Sequence[int] = (),
        min_variance: float | None = None,
        is_imputed: bool = False,
        max_bins: int | None = None,
    ) -> TrainingSet:
        """Fit preprocessing for each fold. `min_variance` drops features once, over all patients.

        If `max_bins` is given, tree split thresholds are computed in the background.
        """
        statistics = FeatureStatistics(patients, width)
        held_out = sorted({NO_FOLD, *folds})
        if max_bins:
            submit_in_background(
                patients.sparkSession, lambda: statistics.thresholds(held_out, max_bins)
            )
        scalings = statistics.scalings(held_out, is_imputed)
        if min_variance is not None:
            feature_mask = scalings[NO_FOLD].variance > min_variance
            scalings = {
                fold: scaling.select(feature_mask) for fold, scaling in scalings.items()
            }
        sizes = {fold: statistics.n_patients(fold) for fold in scalings}
        return cls(patients, scalings, sizes, statistics)

    @property
    def n_patients(self) -> int:
        return self.sizes[NO_FOLD]

    @property
    def positions(self) -> np.ndarray:
        return self.scalings[NO_FOLD].positions

    def blocks(
        self,
        folds: Sequence[int],
        encode: Callable | None,
        fewest_rows: int,
        max_lanes: int = 1,
        dense_width: int | None = None,
        core_fraction: float = 1.0,
        stretch: int = 1,
    ) -> BlockDataset:
        """Pack patients into blocks for the training passes of the fits that hold out `folds`."""
        sizing_args = fewest_rows, max_lanes, dense_width, core_fraction, stretch
        return BlockDataset.pack(
            self.patients, self.n_patients, self.positions, folds, encode, *sizing_args
        )

    def restrict(self, positions: Sequence[int]) -> TrainingSet:
        """Return a copy restricted to the features at the given positions."""
        feature_mask = np.isin(self.positions, positions)
        return replace(
            self, scalings={f: s.select(feature_mask) for f, s in self.scalings.items()}
        )


class RiskModel(Protocol):
    """A fitted model. A higher risk score predicts shorter survival."""

    scaling: Scaling

    def risks(self, matrix: np.ndarray) -> np.ndarray:
        """Score each row of raw feature values. Columns correspond to `scaling.positions`."""


def _score_batches(
    models: dict[int, RiskModel], passed: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each fold's patients. All models from one learner use the same feature positions."""
    positions = next((model.scaling.positions for model in models.values()), ())
    for batch in rebatch(batches, len(positions)):
        folds = batch.column("fold")
        for row_fold in folds.unique().to_pylist():
            rows = batch.filter(
                folds.is_null() if row_fold is None else pc.equal(folds, row_fold)
            )
            model_folds = [fold for fold in models if row_fold in (None, fold)]
            matrix = (
                to_matrix(rows.column("features"), positions) if model_folds else None
            )
            for fold in model_folds:
                columns = {name: rows.column(name) for name in passed}
                columns["fold"] = np.full(len(rows), fold, dtype=np.int32)
                yield pa.record_batch(columns | {"risk": models[fold].risks(matrix)})


@dataclass
class FitResults:
    """A learner's fitted `models` and the `errors` of failed fits, both keyed by held-out fold."""

    models: dict[int, RiskModel] = field(default_factory=dict)
    errors: dict[int, str] = field(default_factory=dict)

    def complete(self) -> FitResults:
        """Return these results, raising `FitError` if any fit failed."""
        if self.errors:
            raise FitError("; ".join(sorted(set(self.errors.values()))))
        return self

    def only(self, folds: Sequence[int]) -> FitResults:
        return replace(
            self, models={f: model for f, model in self.models.items() if f in folds}
        )

    def predict(self, patients: DataFrame) -> DataFrame:
        """Replace `features` with the `risk` from the model that held out the patient's `fold`.

        Patients with a null fold get one row per model. Scoring runs in the JVM if all models
        provide a `risk_column`, and in Python tasks otherwise.
        """
        passthrough = patients.drop("features", "fold")
        models = self.models
        if models and all(hasattr(model, "risk_column") for model in models.values()):
            assigned_fold = F.when(F.col("fold").isin(list(models)), F.array("fold"))
            folds = F.when(F.isnull("fold"), F.lit(list(models))).otherwise(
                assigned_fold
            )
            risks = (
                F.when(F.col("fold") == f, model.risk_column())
                for f, model in models.items()
            )
            scored = patients.withColumn("fold", F.explode(folds.cast("array<int>")))
            return scored.select(
                *passthrough.columns, "fold", F.coalesce(*risks).alias("risk")
            )
        ship_package(patients.sparkSession)
        schema = passthrough.selectExpr(
            "*", "int(NULL) AS fold", "double(NULL) AS risk"
        ).schema
        return patients.mapInArrow(
            partial(_score_batches, self.models, passthrough.columns), schema
        )


class Learner(Protocol):
    """A training algorithm with its hyperparameters."""

    def fit(self, training: TrainingSet, folds: Sequence[int]) -> FitResults:
        """Fit one model per held-out fold. Most learners need non-empty training data for each."""


def fit_one(learner: Learner, training: TrainingSet, fold: int = NO_FOLD) -> RiskModel:
    """Fit a single model, raising `FitError` if it cannot be fitted."""
    if not training.sizes[fold]:
        raise FitError("there are no training patients")
    return learner.fit(training, [fold]).complete().models[fold]


def predict(model: RiskModel, patients: DataFrame) -> DataFrame:
    """Replace every patient's `features` with the model's `risk`."""
    unassigned = patients.withColumn("fold", F.lit(None).cast("int"))
    return FitResults({NO_FOLD: model}).predict(unassigned).drop("fold")
