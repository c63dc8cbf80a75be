"""Streaming metrics for user scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castlake.functions.labels import rating_category
from castlake.functions.numbers import safe_divide
from castlake.operators.checks import matching_condition_names, status_from_failures
from castlake.operators.grouping import latest_per_key
from castlake.plans.scores import is_valid_score
from castlake.sources.keyed import KeyedTable
from castlake.sources.scratch import materialized
from castlake.sources.warehouse import Warehouse
from castlake.streaming.runner import start_foreach_batch

FAILED_SCORES = "failed_scores"

_RECENCY_COLUMNS = ["scored_at", "score_id"]


class AverageRatings:
    """Average rating per film, based on each user's latest valid score.

    Totals are updated incrementally from the scores that each batch adds or replaces, so a film's
    full score history is never re-aggregated.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._standing = KeyedTable(
            warehouse, "standing_scores", ["film_id", "user_id"]
        )
        self._totals = KeyedTable(warehouse, "film_score_totals", ["film_id"])

    def start(self, scores: DataFrame, interval: str | None = None) -> StreamingQuery:
        valid_scores = scores.filter(is_valid_score()).dropna(
            subset=self._standing.keys
        )
        return start_foreach_batch(
            valid_scores, self._warehouse, self._totals.name, self._add, interval
        )

    def read(self) -> DataFrame:
        # Truncate to one decimal place, since rounding could push the mean into a higher category.
        truncated_mean = F.expr("score_sum * 10 DIV user_count * 0.1")
        return (
            self._totals.read()
            .withColumn("tenths", truncated_mean)
            .select(
                "film_id",
                "user_count",
                safe_divide(F.col("score_sum"), F.col("user_count")).alias(
                    "average_rating"
                ),
                rating_category("tenths").alias("rating_category"),
                "last_scored_at",
            )
        )

    def _add(self, scores: DataFrame, batch_name: str) -> None:
        self._standing.upsert(self._revisions(scores), batch_name)
        # Read back the stored updates so a restart between the two writes gives the same increments.
        increments = (
            self._warehouse.read(self._standing.name, [batch_name])
            .groupBy("film_id")
            .agg(
                F.count_if(F.isnull("replaced")).alias("user_count"),
                F.sum(F.col("score") - F.coalesce("replaced", F.lit(0))).alias(
                    "score_sum"
                ),
                F.max("scored_at").alias("last_scored_at"),
            )
        )
        aggregations = {
            "user_count": F.sum,
            "score_sum": F.sum,
            "last_scored_at": F.max,
        }
        self._totals.accumulate(increments, aggregations, batch_name)

    def _revisions(self, scores: DataFrame) -> DataFrame:
        """Return new and updated scores, with the previous score, if any, in ``replaced``."""
        keys = list(self._standing.keys)
        incoming = latest_per_key(scores, keys, _RECENCY_COLUMNS)
        stored = (
            self._standing.lookup(incoming.select(keys))
            if self._standing.exists()
            else None
        )
        current = (incoming.limit(0) if stored is None else stored).select(
            *keys,
            F.struct(*_RECENCY_COLUMNS).alias("recency"),
            F.col("score").alias("replaced")
        )
        is_newer = F.isnull("recency") | (
            F.struct(*_RECENCY_COLUMNS) > F.col("recency")
        )
        return incoming.join(current, keys, "left").filter(is_newer).drop("recency")


class ScoreQualityMonitor:
    """Daily failure counts for not-null, range and referential integrity checks on incoming scores.

    Failing scores are written to :data:`FAILED_SCORES` with their ``failed_checks``.
    """

    def __init__(self, warehouse: Warehouse, films: DataFrame, users: DataFrame):
        self._warehouse = warehouse
        self._films = films.select("film_id", F.lit(True).alias("film_known"))
        self._users = users.select(
            F.col("id").alias("user_id"), F.lit(True).alias("user_known")
        )
        self._counts = KeyedTable(
            warehouse, "daily_score_checks", ["score_date", "check_name"]
        )

    def start(self, scores: DataFrame, interval: str | None = None) -> StreamingQuery:
        deduped = scores.dropDuplicates(["score_id"])
        name = self._counts.name
        return start_foreach_batch(
            deduped, self._warehouse, name, self._add, interval, stateful=True
        )

    def read(self) -> DataFrame:
        return self._counts.read().withColumn(
            "status", status_from_failures(F.col("failures"))
        )

    def _add(self, scores: DataFrame, batch_name: str) -> None:
        checks = {
            "film_id_not_null": F.isnull("film_id"),
            "user_id_not_null": F.isnull("user_id"),
            "score_not_null": F.isnull("score"),
            "score_range": ~is_valid_score(),
            "film_exists": F.isnotnull("film_id") & F.isnull("film_known"),
            "user_exists": F.isnotnull("user_id") & F.isnull("user_known"),
        }
        joined = scores.join(self._films, "film_id", "left").join(
            self._users, "user_id", "left"
        )
        failed_checks = matching_condition_names(checks).alias("failed_checks")
        with materialized(joined.select(*scores.columns, failed_checks)) as checked:
            self._warehouse.append(
                FAILED_SCORES, checked.filter(F.size("failed_checks") > 0), batch_name
            )
            failure_counts = [
                F.count_if(F.array_contains("failed_checks", name)) for name in checks
            ]
            daily_counts = checked.groupBy(
                F.col("scored_at").cast("date").alias("score_date")
            ).agg(
                F.count("*").alias("rows_checked"),
                F.map_from_arrays(F.lit(list(checks)), F.array(*failure_counts)).alias(
                    "by_check"
                ),
            )
            increments = daily_counts.select(
                "score_date",
                "rows_checked",
                F.explode("by_check").alias("check_name", "failures"),
            )
            self._counts.accumulate(
                increments, {"rows_checked": F.sum, "failures": F.sum}, batch_name
            )
