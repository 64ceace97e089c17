"""Incremental training on a rating stream. Both jobs expect ratings in arrival order."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.functions.dates import utc_month
from factorframe.model import Model
from factorframe.operators.factors import upsert_factors
from factorframe.operators.matrix import filter_observations
from factorframe.operators.scoring import measure_fit
from factorframe.plans.concurrency import run_concurrently
from factorframe.plans.workspace import materialize, scratch_scope, small_table
from factorframe.sources.batch_folders import START
from factorframe.sources.versions import Versions
from factorframe.streaming.job import EventDeduplicator, StreamJob
from factorframe.training.grid import MeasuredStates, state_to_model
from factorframe.training.online import step_rows
from factorframe.training.settings import Settings
from factorframe.training.sgd import training_grid

ARRIVAL_ORDER = ("received_at", "rating_id")


def _select_training_observations(batch: DataFrame) -> DataFrame:
    """Return a batch's observations with only the columns needed for training."""
    return filter_observations(batch).select(
        *ARRIVAL_ORDER, "row_id", "col_id", "rating"
    )


def _latest_row_states(states: DataFrame) -> DataFrame:
    return states.groupBy("row_id").agg(
        F.max_by("features", "n_steps").alias("features"),
        F.max("n_steps").alias("n_steps"),
    )


class OnlineRowTrainer(StreamJob):
    """Updates each row's vector with one gradient step per rating, and upserts the changed vectors."""

    def __init__(
        self, spark: SparkSession, folder: str, start: Model, settings: Settings
    ):
        super().__init__(spark, folder)
        self.rows = self.table(
            "rows",
            "row_id bigint, features array<double>, n_steps bigint",
            _latest_row_states,
        )
        self._first_deliveries = EventDeduplicator(self, "rating_id", "received_at")
        self._col_factors = start.h
        self._settings = settings
        self.rows.add(START, start.keyed("w").withColumn("n_steps", F.lit(0)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_ratings = self._first_deliveries.of(
            _select_training_observations(batch), batch_id
        )
        states = self.rows.read(
            lambda df: df.join(
                new_ratings.select("row_id").distinct(), "row_id", "semi"
            )
        )
        self.rows.add(
            batch_id,
            step_rows(
                new_ratings, states, self._col_factors, self._settings, ARRIVAL_ORDER
            ),
        )

    def result(self) -> DataFrame:
        return self.rows.read(lambda df: df.filter("n_steps > 0"))


def _merge_monthly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("month_start").agg(F.sum("count").alias("count"))


class MonthlyTrainer(StreamJob):
    """Trains one epoch on the ratings received in each UTC month, and publishes a model version per month.

    Ratings are buffered in a table until data for a later month arrives. Each month is scored before training, for
    an out-of-sample estimate of live error, and again afterwards. The model and both scores are committed
    atomically, so a restart never applies a month twice.

    A version is labelled with its month and cumulative event count. Late data for a published month invalidates
    that month and all later ones, which are retrained from the last valid version.
    """

    def __init__(
        self, spark: SparkSession, folder: str, start: Model, settings: Settings
    ):
        super().__init__(spark, folder)
        schema = "rating_id bigint, row_id bigint, col_id bigint, rating double, month_start date"
        self._arrivals = self.log("arrivals", schema, "month_start", "rating_id")
        self._months = self.table(
            "months", "month_start date, count bigint", _merge_monthly_counts
        )
        self._first_deliveries = EventDeduplicator(self, "rating_id", "received_at")
        self._models = Versions(spark, f"{folder}/models")
        self._start = start
        self._settings = settings

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_ratings = self._first_deliveries.of(
            _select_training_observations(batch), batch_id
        )
        with_month = new_ratings.withColumn("month_start", utc_month("received_at"))
        self.commit(
            batch_id,
            {
                self._arrivals: with_month,
                self._months: with_month.groupBy("month_start").count(),
            },
        )
        self._publish(self._labels()[:-1])

    def publish_open_month(self) -> None:
        """Train and publish the latest, possibly incomplete month. Call this once the stream has caught up."""
        self._publish(self._labels())

    def model(self) -> Model:
        """Return the latest published model, or the initial model if none has been published."""
        return self._load(self._models.latest())

    def result(self) -> DataFrame:
        get_metrics = itemgetter("n_obs", "rmse_before", "rmse_after")
        published = [
            (month, path)
            for month, label in self._labels()
            if (path := self._models.find(label))
        ]
        rows = [
            (month, *get_metrics(self._models.note(path))) for month, path in published
        ]
        return small_table(
            self.spark,
            rows,
            "month_start date, n_obs bigint, rmse_before double, rmse_after double",
        )

    def _labels(self) -> list[tuple[dt.date, str]]:
        """Return ``(month, version label)`` pairs in month order. Labels include the cumulative event count."""
        months = sorted(self._months.read().collect())
        running_totals = itertools.accumulate(count for _, count in months)
        return [
            (month, f"{month}.{total:019d}")
            for (month, _), total in zip(months, running_totals)
        ]

    def _load(self, path: str | None) -> Model:
        return Model.load(self.spark, path, self._start.rank) if path else self._start

    def _publish(self, months: list[tuple[dt.date, str]]) -> None:
        previous_path = None
        for epoch, (month, label) in enumerate(months):
            previous_path = self._models.find(label) or self._train(
                month, label, epoch, self._load(previous_path)
            )

    def _train(self, month: dt.date, label: str, epoch: int, base_model: Model) -> str:
        settings = self._settings
        with scratch_scope(), self._models.writing(label) as draft:
            ratings = materialize(
                self._arrivals.unfolded().filter(F.col("month_start") == month)
            )
            with training_grid(
                ratings, settings, ["rating_id"]
            ) as grid, MeasuredStates(grid) as states:
                state = states.save(grid.start(settings, base_model, epoch))
                old_loss = (
                    measure_fit(ratings, base_model).loss
                    if settings.nonnegative
                    else grid.loss(state, settings.rank)
                )
                state = grid.train(
                    state, settings, range(epoch, epoch + 1), states.write
                )
                new_model = upsert_factors(
                    base_model, state_to_model(state, settings.rank)
                )
                n_obs = grid.shape.n_obs
                save_model = partial(new_model.save, draft.path)
                compute_loss = partial(grid.loss, state, settings.rank)
                _, new_loss = run_concurrently(self.spark, save_model, compute_loss)
            draft.note.update(
                n_obs=n_obs,
                rmse_before=math.sqrt(old_loss / n_obs),
                rmse_after=math.sqrt(new_loss / n_obs),
            )
        return draft.path
