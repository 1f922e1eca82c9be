"""Column expressions for evaluating predictions against ground truth and gating model promotion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwood.lifecycle import ACCURACY_THRESHOLD
from ledgerwood.schema import CLASSES


def score_to_prediction(score: Column) -> Column:
    """Return 1.0 if the probability of class '1' exceeds 0.5, else 0.0."""
    return (score > 0.5).cast("double")


def prediction_to_label(prediction_col: str = "prediction") -> Column:
    """Map a prediction to its class label; null unless the prediction is exactly 0 or 1."""
    return F.when(F.col(prediction_col) == 0, CLASSES[0]).when(
        F.col(prediction_col) == 1, CLASSES[1]
    )


def is_labelled() -> Column:
    """Check whether a row's target is one of the two class labels."""
    return F.col("target").isin(*CLASSES)


def is_judged() -> Column:
    """Check whether a row has both a ground-truth label and a valid prediction."""
    return is_labelled() & prediction_to_label().isNotNull()


def is_right(prediction_col: str = "prediction") -> Column:
    """Check whether a row's predicted label matches its target."""
    return prediction_to_label(prediction_col) == F.col("target")


def passes_gate(accuracy: Column, threshold: float = ACCURACY_THRESHOLD) -> Column:
    """Check whether accuracy is strictly above the threshold; false for null and NaN."""
    return F.coalesce(~F.isnan(accuracy) & (accuracy > threshold), F.lit(False))
