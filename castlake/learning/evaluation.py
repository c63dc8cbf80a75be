"""Holdout splitting and model evaluation."""

import sys
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOLDOUT_MODULUS = 5


class Evaluation(NamedTuple):
    """A metric for a model and its constant baseline. Both are None if the test set is empty."""

    measure: str
    model: float | None
    baseline: float | None
    test_rows: int

    def __str__(self) -> str:
        return "{}: {} against a baseline of {} on {} held-out rows".format(*self)


class Predictions(NamedTuple):
    rows: DataFrame
    evaluation: Evaluation

    def reported(self) -> DataFrame:
        """Print the evaluation to stderr and attach it as metadata to the last column.

        The last column is the prediction, so its comment records the metrics wherever it is stored.
        """
        print(self.evaluation, file=sys.stderr)
        metadata = {"comment": str(self.evaluation), **self.evaluation._asdict()}
        non_null_metadata = {
            name: value for name, value in metadata.items() if value is not None
        }
        return self.rows.withMetadata(self.rows.columns[-1], non_null_metadata)


def is_held_out(key: str) -> Column:
    """Return whether a row is in the holdout set. It depends only on the key, so it is stable."""
    return F.col(key) % _HOLDOUT_MODULUS == 0


def evaluate(
    test_df: DataFrame, metric_name: str, model: Column, baseline: Column
) -> Evaluation:
    """Compute the ``model`` and ``baseline`` metric aggregates over the test set."""
    metrics = test_df.agg(
        model.cast("double"), baseline.cast("double"), F.count("*")
    ).first()
    return Evaluation(metric_name, *metrics)
