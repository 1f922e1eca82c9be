"""Support for non-Spark models: any Python object with a batch `predict` method."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column

from ledgerwood.operators.scoring import batch_prediction


class PythonModel(Protocol):
    """Interface for models that return one prediction per row of named features."""

    def predict(self, batch: pd.DataFrame) -> Sequence[float]: ...


@dataclass(frozen=True)
class Scorecard:
    """A linear model with manually set integer weights that predicts class 1 above a cutoff."""

    points: Mapping[str, int]
    cutoff: int

    def predict(self, batch: pd.DataFrame) -> Sequence[float]:
        """Predict the class of each row from an int64 weighted sum."""
        score = sum(
            batch[name].astype("int64") * weight for name, weight in self.points.items()
        )
        return (score > self.cutoff).astype(float)


@dataclass(frozen=True)
class LoadedPythonModel:
    """A broadcast Python model and its input feature names."""

    features: tuple[str, ...]
    model: Broadcast

    def prediction(self) -> Column:
        """Return the prediction column, treating null features as 0."""
        model = self.model
        return batch_prediction(lambda batch: model.value.predict(batch), self.features)

    def release(self) -> None:
        """Unpersist the broadcast model on the executors."""
        self.model.unpersist()
