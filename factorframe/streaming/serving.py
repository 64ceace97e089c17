"""Model serving jobs: apply factor updates, score requests and monitor live error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day
from factorframe.model import Model
from factorframe.operators.factors import (
    base_versions,
    latest_versions,
    rejected_updates,
    update_versions,
)
from factorframe.operators.matrix import has_valid_ids, filter_observations
from factorframe.operators.scoring import predict, prediction, with_vectors
from factorframe.operators.serving import score_requests
from factorframe.plans.joins import lookup_join
from factorframe.plans.running import running_max
from factorframe.plans.workspace import materialize, save_and_measure
from factorframe.sources.batch_folders import START
from factorframe.sources.tables import SCHEMAS
from factorframe.streaming.job import EventDeduplicator, StreamJob
from factorframe.streaming.ratings import is_late

CELL = ("row_id", "col_id")
SERVED_SCHEMA = "side string, id bigint, features array<double>, emitted_at timestamp, update_id bigint, n_updates bigint"
EVENT_SCHEMA = "row_id bigint, col_id bigint, micros bigint, request_id bigint, rating_id bigint, rating double, day bigint"
FEEDBACK_SCHEMA = (
    "request_id bigint, batch bigint, prediction double,"
    " feedback struct<micros: bigint, rating_id: bigint, rating: double>"
)


def _merge_versions(versions: DataFrame) -> DataFrame:
    return latest_versions(versions, F.sum("n_updates").alias("n_updates"))


class ServedModel(StreamJob):
    """Upserts vector updates into a stored factor table, handling duplicate and out-of-order events."""

    def __init__(self, spark: SparkSession, folder: str, start: Model):
        super().__init__(spark, folder)
        self.factors = self.table("factors", SERVED_SCHEMA, _merge_versions)
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS['factor_updates']}, reason string"
        )
        self._first_deliveries = EventDeduplicator(self, "update_id", "emitted_at")
        self._rank = start.rank
        self.factors.add(START, base_versions(start).withColumn("n_updates", F.lit(0)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_updates = self._first_deliveries.of(batch, batch_id)
        latest = _merge_versions(
            update_versions(new_updates, self._rank).withColumn("n_updates", F.lit(1))
        )
        self.commit(
            batch_id,
            {
                self.factors: latest,
                self.quarantine: rejected_updates(new_updates, self._rank),
            },
        )

    def result(self) -> DataFrame:
        return self.factors.read().drop("emitted_at")


class RequestScorer(StreamJob):
    """Scores each request once and appends the result to a predictions table."""

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        schema = "request_id bigint, row_id bigint, col_id bigint, status string, prediction double"
        self.predictions = self.table("predictions", schema)
        self._first_deliveries = EventDeduplicator(self, "request_id", "requested_at")
        self._model = model

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.predictions.add(
            batch_id,
            score_requests(self._first_deliveries.of(batch, batch_id), self._model),
        )

    def result(self) -> DataFrame:
        return self.predictions.read()


def _merge_window_errors(parts: DataFrame) -> DataFrame:
    sums = parts.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in ("n_obs", "n_cold", "loss"))
    )
    return sums.withColumn("rmse", F.expr("sqrt(loss / n_obs)"))


class ErrorMonitor(StreamJob):
    """Tracks model error over sliding ``rated_at`` windows that start at every UTC midnight.

    Lateness is derived from each event's own two timestamps rather than a watermark, so results do not depend on
    arrival order. Errors are pre-aggregated by day, then exploded into the windows that overlap each day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: Model, window_days: int = 7
    ):
        super().__init__(spark, folder)
        schema = (
            "window_start date, n_obs bigint, n_cold bigint, loss double, rmse double"
        )
        self.windows = self.table("windows", schema, _merge_window_errors)
        self._first_deliveries = EventDeduplicator(self, "rating_id", "received_at")
        self._model = model
        self._window_days = window_days

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_ratings = self._first_deliveries.of(
            filter_observations(batch).filter(~is_late()), batch_id
        )
        daily_errors = (
            predict(new_ratings, self._model)
            .groupBy(utc_day("rated_at").alias("day"))
            .agg(
                *map(
                    F.expr,
                    (
                        "count(*) AS n_obs",
                        "count_if(cold) AS n_cold",
                        "sum(residual * residual) AS loss",
                    ),
                )
            )
        )
        window_start = F.explode(
            F.sequence(F.date_sub("day", self._window_days - 1), "day")
        )
        self.windows.add(
            batch_id,
            _merge_window_errors(daily_errors.withColumn("window_start", window_start)),
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("loss")


def union_requests_and_ratings(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Union the request and rating streams into the input for ``FeedbackMatcher``."""
    cell_keys = ("row_id", "col_id")
    request_events = requests.filter(has_valid_ids()).selectExpr(
        *cell_keys, "unix_micros(requested_at) AS micros", "request_id"
    )
    rating_events = filter_observations(ratings).selectExpr(
        *cell_keys, "unix_micros(rated_at) AS micros", "rating_id", "rating"
    )
    return request_events.unionByName(
        rating_events.filter(F.col("micros").isNotNull()), allowMissingColumns=True
    )


def _earliest_feedback(matches: DataFrame) -> DataFrame:
    """Return each request's earliest feedback and original prediction, even if the model has since changed."""
    return matches.groupBy("request_id").agg(
        F.min("batch").alias("batch"),
        F.min_by("prediction", "batch").alias("prediction"),
        F.min("feedback").alias("feedback"),
    )


class FeedbackMatcher(StreamJob):
    """Matches each request with the first rating of its cell within ``horizon_hours``.

    Ratings may arrive arbitrarily late, which rules out a watermarked stream-stream join; such a join would also
    produce every request-rating pair for a hot cell. Instead, events are logged by day and cell. Each batch reads
    only the affected days, filters to its own cells, and scans their events in reverse chronological order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: Model, horizon_hours: int = 24
    ):
        super().__init__(spark, folder)
        self._events = self.log("events", EVENT_SCHEMA, "day", *CELL, "micros")
        self.feedback = self.table("feedback", FEEDBACK_SCHEMA, _earliest_feedback)
        self._model = model
        self._horizon = horizon_hours * MICROS_PER_HOUR

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._events.add(
            batch_id,
            batch.distinct().selectExpr("*", f"micros div {MICROS_PER_DAY} AS day"),
        )
        new_events = self._events.batch(batch_id).filter("micros IS NOT NULL")
        events = (
            new_events.unionByName(
                materialize(self._affected_events(new_events, batch_id))
            )
            if batch_id
            else new_events
        )
        requests = events.filter("request_id IS NOT NULL")
        # Ratings far outnumber requests, and only ratings for a requested cell can match.
        ratings = lookup_join(
            events.filter("request_id IS NULL"),
            materialize(requests.select(*CELL).distinct()),
            CELL,
            "semi",
        )
        requests_with_feedback = self._with_feedback(
            requests.unionByName(materialize(ratings))
        )
        scoring_input = with_vectors(
            requests_with_feedback, self._model, skewed_like=requests
        )
        output_cols = {
            "prediction": prediction(self._model.rank),
            "batch": F.lit(batch_id),
        }
        self.feedback.add(batch_id, scoring_input.withColumns(output_cols))

    def result(self) -> DataFrame:
        matched = self.feedback.read().select(
            "request_id", "prediction", "feedback.rating_id", "feedback.rating"
        )
        return matched.withColumn("residual", F.col("rating") - F.col("prediction"))

    def _affected_events(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier batches' events for this batch's cells, on days within the horizon of each cell's new events."""
        first_day, last_day = (
            f"(micros + {offset}L) div {MICROS_PER_DAY}"
            for offset in (-self._horizon, self._horizon)
        )
        lookup_keys = new_events.selectExpr(
            *CELL, f"explode(sequence({first_day}, {last_day})) AS day"
        ).distinct()
        lookup_keys, metrics = save_and_measure(lookup_keys, days=F.collect_set("day"))
        days = set(metrics["days"])
        # Unlike a long IN list, range predicates let Parquet skip the days in between.
        day_ranges = zip(
            *(sorted(day for day in days if day + step not in days) for step in (-1, 1))
        )
        day_filter = " OR ".join(
            ["false", *(f"day BETWEEN {start} AND {end}" for start, end in day_ranges)]
        )
        return lookup_join(
            self._events.unfolded(before=batch_id).filter(day_filter),
            lookup_keys,
            [*CELL, "day"],
            "semi",
        )

    def _with_feedback(self, events: DataFrame) -> DataFrame:
        """Return each request with the next rating of its cell within the horizon, if any (a forward as-of join)."""
        # Taking the bitwise complement of timestamps and ids turns the next-rating lookup into a running maximum.
        candidate = F.when(
            F.isnull("request_id"),
            F.expr("struct(~micros AS at, ~rating_id AS id, rating)"),
        )
        timeline = events.withColumns(
            {"backwards": F.bitwise_not("micros"), "offer": candidate}
        )
        with_next = running_max(
            timeline, CELL, ["backwards", "request_id", "rating_id"], "offer", "next"
        )
        feedback = F.expr(
            "struct(~next.at AS micros, ~next.id AS rating_id, next.rating)"
        )
        within_horizon = feedback["micros"] - F.col("micros") <= self._horizon
        return with_next.filter(F.col("request_id").isNotNull()).withColumn(
            "feedback", F.when(within_horizon, feedback)
        )
