"""JSON persistence for fitted models and the metadata needed to score raw tables."""

from __future__ import annotations

from dataclasses import dataclass, fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from hemarisk.models.cox import LinearModel
from hemarisk.models.training import RiskModel, predict
from hemarisk.models.trees import Cuts, TreeEnsemble
from hemarisk.operators.features import FeatureLayout
from hemarisk.operators.statistics import Scaling
from hemarisk.operators.vocabulary import Vocabulary
from hemarisk.sources.store import Store

_CLASSES = {cls.__name__: cls for cls in (LinearModel, TreeEnsemble, Cuts, Scaling)}


def can_save(model: object) -> bool:
    return type(model) in _CLASSES.values()


def to_document(value: Any) -> Any:
    """Recursively convert a model to JSON-serializable values."""
    if isinstance(value, np.ndarray):
        return {"dtype": value.dtype.name, "values": value.tolist()}
    if is_dataclass(value):
        field_values = {
            field.name: to_document(getattr(value, field.name))
            for field in fields(value)
        }
        return {"class": type(value).__name__, **field_values}
    return value


def from_document(document: Any) -> Any:
    if not isinstance(document, dict):
        return document
    if "dtype" in document:
        return np.array(document["values"], dtype=document["dtype"])
    field_values = {
        name: from_document(value)
        for name, value in document.items()
        if name != "class"
    }
    return _CLASSES[document["class"]](**field_values)


@dataclass(frozen=True)
class Scorer:
    """A fitted model, including its imputation and scaling, bundled with its feature layout."""

    layout: FeatureLayout
    model: RiskModel

    def save(self, store: Store) -> None:
        vocabulary = self.layout.vocabulary.save(store)
        store.write_json(
            "model", {"vocabulary": vocabulary, "model": to_document(self.model)}
        )

    @classmethod
    def load(cls, store: Store) -> Scorer:
        document = store.read_json("model")
        vocabulary = Vocabulary.load(store, document["vocabulary"])
        return cls(FeatureLayout(vocabulary), from_document(document["model"]))

    def score(
        self, clinical_df: DataFrame, mutations_df: DataFrame | None
    ) -> DataFrame:
        """Predict the `risk` of every patient in the clinical table."""
        return predict(self.model, self.layout.build(clinical_df, mutations_df))
