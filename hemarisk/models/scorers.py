"""Simple learners and an adapter for cross-validating any MLlib estimator."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.errors import IllegalArgumentException
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import union_all
from hemarisk.models.cox import LinearModel
from hemarisk.models.training import FitResults, TrainingSet
from hemarisk.operators.statistics import Scaling


@dataclass(frozen=True)
class SingleFeature:
    """Uses one imputed and standardized feature as the risk; `sign` is -1 if it is protective."""

    position: int
    sign: float = 1.0

    def fit(self, training: TrainingSet, folds: Sequence[int]) -> FitResults:
        scalings = training.restrict([self.position]).scalings
        return FitResults(
            {fold: LinearModel(scalings[fold], np.array([self.sign])) for fold in folds}
        )


def _to_scaled_vectors(patients_df: DataFrame, scaling: Scaling) -> DataFrame:
    return scaling.transform(patients_df).withColumn(
        "features", array_to_vector(F.col("features"))
    )


@dataclass(kw_only=True)
class _EstimatorFits(FitResults):
    scalings: dict[int, Scaling]
    risk: str

    def predict(self, patients_df: DataFrame) -> DataFrame:
        passthrough_cols = patients_df.drop("features", "fold").columns
        prediction_dfs = [
            patients_df.where("false").selectExpr(
                *passthrough_cols, "fold", "0D AS risk"
            )
        ]
        for fold, model in self.models.items():
            fold_df = _to_scaled_vectors(
                patients_df.where(f"fold IS NULL OR fold = {fold}"), self.scalings[fold]
            )
            output_exprs = (f"{fold} AS fold", f"double({self.risk}) AS risk")
            prediction_dfs.append(
                model.transform(fold_df).selectExpr(*passthrough_cols, *output_exprs)
            )
        return union_all(prediction_dfs)


@dataclass(frozen=True)
class EstimatorLearner:
    """Fits an MLlib estimator on each fold's standardized `features` vectors and label columns.

    `risk` is an SQL expression over the output of the fitted model.
    """

    estimator: Estimator
    risk: str = "prediction"

    def fit(self, training: TrainingSet, folds: Sequence[int]) -> FitResults:
        results = _EstimatorFits(scalings=training.scalings, risk=self.risk)
        for fold in folds:
            train_df = training.patients.where(f"fold != {fold}")
            try:
                results.models[fold] = self.estimator.fit(
                    _to_scaled_vectors(train_df, training.scalings[fold])
                )
            except IllegalArgumentException as error:
                results.errors[fold] = repr(error)
        return results
