"""Predict the score that a user would give a film."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalogue import SCORE_RANGE
from castlake.learning.evaluation import Predictions, evaluate, is_held_out
from castlake.plans.scores import valid_scores
from castlake.sources.scratch import materialize


@dataclass(frozen=True)
class ScoreModel:
    """Models a score as global mean + film bias (``quality``) + user bias (``generosity``).

    These are the baseline predictors of Koren, "Factorization Meets the Neighborhood" (2008). With
    only a few scores per user they capture nearly all of the signal. Unlike matrix factorization
    they need only sums, which are not slowed by skew such as one film having a third of all scores.
    """

    mean: float
    films: DataFrame
    users: DataFrame

    @classmethod
    def fit(
        cls, scores: DataFrame, iterations: int = 2, shrinkage: float = 1.0
    ) -> "ScoreModel":
        """Fit film and user biases alternately. ``shrinkage`` is a pseudo-count of mean scores."""
        mean = (
            scores.agg(F.avg("score").cast("double")).first()[0] or sum(SCORE_RANGE) / 2
        )

        def fit_biases(
            df: DataFrame, key: str, bias_column: str, fixed_bias_column: str
        ) -> DataFrame:
            residual_sum = F.sum(F.col("score") - mean - F.col(fixed_bias_column))
            bias = residual_sum / (F.count("*") + shrinkage)
            return materialize(df.groupBy(key).agg(bias.alias(bias_column)))

        with_user_bias = scores.withColumn("generosity", F.lit(0.0))
        for _ in range(iterations):
            film_biases = fit_biases(with_user_bias, "film_id", "quality", "generosity")
            user_biases = fit_biases(
                scores.join(film_biases, "film_id"), "user_id", "generosity", "quality"
            )
            with_user_bias = scores.join(user_biases, "user_id")
        return cls(mean, film_biases, user_biases)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_score``. Users and films not seen in training get zero bias."""
        min_score, max_score = (F.lit(float(bound)) for bound in SCORE_RANGE)
        score = F.expr("coalesce(quality, 0) + coalesce(generosity, 0)") + self.mean
        return (
            pairs.join(self.films, "film_id", "left")
            .join(self.users, "user_id", "left")
            .select(
                *pairs.columns,
                F.least(F.greatest(score, min_score), max_score).alias(
                    "predicted_score"
                ),
            )
        )


def predict_scores(scores: DataFrame) -> Predictions:
    """Return each held-out score with the prediction of a model trained on the remaining scores."""
    examples = materialize(valid_scores(scores, "user_id", "film_id", "score").dropna())
    model = ScoreModel.fit(examples.filter(~is_held_out("score_id")))
    predictions = model.predict(examples.filter(is_held_out("score_id")))
    evaluation = evaluate(
        predictions,
        "root mean squared error",
        model=F.sqrt(F.avg((F.col("score") - F.col("predicted_score")) ** 2)),
        baseline=F.sqrt(F.avg((F.col("score") - model.mean) ** 2)),
    )
    return Predictions(predictions, evaluation)
