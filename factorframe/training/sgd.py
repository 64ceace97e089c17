"""Matrix factorization using stratified stochastic gradient descent (SGD).

The objective is the sum of squared residuals plus ``penalty`` times the sum of squared L2 norms of all vectors.
Each observation contributes ``1 / degree`` of the regularization term of its two vectors. The result depends only
on the observations, their visit order and the settings, not on the cluster, partitioning or restarts.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation

from factorframe.model import Model
from factorframe.operators.blocks import stratify, visit_order
from factorframe.operators.matrix import Shape, measure_shape
from factorframe.operators.scoring import measure_fit
from factorframe.plans.workspace import small_table
from factorframe.sources.versions import Versions
from factorframe.training.grid import TrainingGrid, state_to_model, reported_losses
from factorframe.training.progress import (
    DurableProgress,
    Progress,
    checksum,
    fingerprint,
    sum_of_hashes,
)
from factorframe.training.settings import InvalidSettings, Settings

logger = logging.getLogger(__name__)

HISTORY_SCHEMA = "epoch int, loss double, rmse double"


@dataclass(frozen=True)
class Fit:
    """Training result: the model for the observed ids, the matrix shape and an optional per-epoch loss history."""

    model: Model
    shape: Shape
    history: DataFrame | None = None


def training_grid(
    observed: DataFrame, settings: Settings, order: Sequence[str], **options
) -> TrainingGrid:
    """Compute the matrix shape, then stratify and pack the observations. ``options`` are passed to ``TrainingGrid``."""
    shape = measure_shape(observed)
    return TrainingGrid(
        stratify(observed, settings.num_blocks, shape),
        shape,
        settings,
        order,
        **options,
    )


def sgd_pass(
    observed: DataFrame,
    model: Model,
    settings: Settings,
    epoch: int,
    stratum: int,
    order: Sequence[str] = (),
) -> Model:
    """Run one SGD pass over a single stratum and return only the updated vectors."""
    with training_grid(observed, settings, order, only_stratum=stratum) as grid:
        state = grid.train(
            grid.start(settings, model, epoch), settings, range(epoch, epoch + 1)
        )
    return state_to_model(state, settings.rank)


def factorize(
    observed: DataFrame,
    settings: Settings = Settings(),
    *,
    order: Sequence[str] = (),
    start: Model | None = None,
    track_loss: bool = False,
    progress_dir: str | None = None,
    save_every: int | None = None,
    on_save: Callable[[int, Fit], None] | None = None,
    tile_size: int | None = None,
) -> Fit:
    """Train for exactly ``settings.epochs`` epochs.

    Args:
        observed: the observations, with columns ``row_id``, ``col_id`` and ``rating``.
        settings: rank, blocks, epochs, step size decay and regularization penalty.
        order: columns that define the visit order within a block; ties are broken by cell and rating.
        start: warm-start model to use instead of seeded initialization. Missing ids start as zero vectors.
        track_loss: log each epoch's loss and RMSE once available, and return them. Does not affect the model.
        progress_dir: checkpoint directory. A later run with the same input and settings resumes from it.
        save_every: checkpoint interval in epochs; defaults to as many as fit into one Spark job.
        on_save: callback that receives the last completed epoch and its fit, before the checkpoint is committed.
        tile_size: maximum number of observations per task. Does not affect the model.

    Raises:
        Diverged: if a factor becomes NaN or infinite.
    """
    if save_every is not None and save_every < 1:
        raise InvalidSettings(f"save_every must be at least 1, not {save_every}")
    progress = Progress()
    input_metrics = Observation()
    shape = measure_shape(
        observed.observe(
            input_metrics, sum_of_hashes(*visit_order(order)).alias("checksum")
        )
    )
    if progress_dir is not None:
        run_id = fingerprint(
            input_metrics.get,
            start and checksum(start.vectors()),
            replace(settings, epochs=0),
            track_loss,
        )
        progress = DurableProgress(
            Versions(observed.sparkSession, f"{progress_dir}/{run_id}"), settings.epochs
        )
    state = progress.state
    if state is None or progress.epochs_done < settings.epochs:
        strata = stratify(observed, settings.num_blocks, shape)
        with TrainingGrid(strata, shape, settings, order, tile_size=tile_size) as grid:
            initial_model = (
                start if state is None else state_to_model(state, settings.rank)
            )
            state = grid.start(
                settings, initial_model, progress.epochs_done, track_loss
            )
            save_interval = save_every or grid.epochs_per_leg
            epoch_losses = Counter()
            recomputed_losses = {}
            if track_loss and progress.epochs_done:
                # The interrupted run may have computed part of its last epoch's loss without persisting it.
                recomputed_losses[progress.epochs_done - 1] = measure_fit(
                    observed, initial_model
                ).loss
            # Save once even with zero epochs, because the initial state is released when the grid closes.
            for first_epoch in range(
                progress.epochs_done, max(settings.epochs, 1), save_interval
            ):
                epochs = range(
                    first_epoch, min(first_epoch + save_interval, settings.epochs)
                )
                with progress.saving(epochs.stop) as save:
                    state = grid.train(state, settings, epochs, save, track_loss)
                    if track_loss:
                        epoch_losses.update(reported_losses(state))
                        for epoch in sorted(
                            epoch_losses.keys()
                            & range(first_epoch - 1, epochs.stop - 1)
                        ):
                            progress.losses[epoch] = recomputed_losses.get(
                                epoch, epoch_losses[epoch]
                            )
                            report_epoch(epoch, progress.losses[epoch], shape.n_obs)
                    if on_save and epochs:
                        on_save(
                            epochs[-1], Fit(state_to_model(state, settings.rank), shape)
                        )
    model = state_to_model(state, settings.rank)
    return Fit(
        model,
        shape,
        (
            _build_history(observed, model, progress.losses, settings.epochs)
            if track_loss
            else None
        ),
    )


def _history_row(
    epoch: int, loss: float, n_obs: int
) -> tuple[int, float, float | None]:
    return epoch, loss, math.sqrt(loss / n_obs) if n_obs else None


def report_epoch(
    epoch: int, loss: float, n_obs: int
) -> tuple[int, float, float | None]:
    """Log an epoch's loss and RMSE, and return them as a row of ``HISTORY_SCHEMA``."""
    row = _history_row(epoch, loss, n_obs)
    logger.info("epoch %d: loss %s, RMSE %s", *row)
    return row


def _build_history(
    observed: DataFrame, final_model: Model, losses: dict[int, float], epochs: int
) -> DataFrame:
    """Build the loss history. Each epoch's loss is known by the end of the next, so only the last needs a join."""
    n_obs, final_loss, _ = measure_fit(observed, final_model)
    rows = [
        _history_row(epoch, losses.get(epoch, 0.0), n_obs)
        for epoch in range(epochs - 1)
    ]
    if epochs:
        rows.append(report_epoch(epochs - 1, final_loss, n_obs))
    return small_table(observed.sparkSession, rows, HISTORY_SCHEMA)
