"""Stratified stochastic gradient descent (Gemulla et al., KDD 2011) as a chain of cogroups.

Observations are packed into tiles once (see ``packing``). During training, each vector is shuffled to the next tile
that needs it. The training *state* has the schema ``(key, due, block, features)``, where ``due`` and ``block`` are
the turn (training round) and task of that tile.

A *leg* is a checkpoint interval: a few turns that run as one Spark job and end in a durable write. Vectors that a
leg does not need remain in storage (see ``stopovers``). The driver holds the query plans of only one leg at a time,
regardless of the total number of turns.

When an epoch has many turns and no block is split, a large model's row vectors remain partition-local for the whole
leg, and only the column vectors are shuffled (see ``residents``).

A *co-partitioned* state (see ``TrainingGrid.settle``) is partitioned by an extra ``task`` column: row vectors are
co-located with their tiles, and column vectors are replicated to every task. Computing its loss and running its next
turn require no further shuffle.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorframe.functions.vectors import is_valid_vector, coalesce_to_zeros
from factorframe.model import Model
from factorframe.operators.factors import with_initial_vectors
from factorframe.operators.matrix import Shape
from factorframe.operators.scoring import measure_fit
from factorframe.plans.workspace import (
    Checkpoints,
    materialize,
    release_shuffle_files,
    save_and_measure,
    scratch_folder,
    num_shuffle_partitions,
)
from factorframe.training.packing import pack_strata
from factorframe.training.residents import partition_and_cache_tiles, train_in_place
from factorframe.training.settings import Diverged, Settings
from factorframe.training.stopovers import PartitionedStateStore
from factorframe.training.tiles import (
    LOSS_REPORT,
    PARCEL_SCHEMA,
    Turn,
    measure_tile,
    run_turn,
)

# Maximum factor values that a tile may reference. Up to rank 10, any 3.2 million observations fit within this limit.
VALUES_PER_TILE = 64_000_000
# Maximum observations in a block that is left unsplit because it has few enough vectors. Each takes about 17 bytes.
MAX_UNSPLIT_BLOCK_VISITS = 24_000_000
VECTORS_PER_IDLE_TASK = 1_000_000
MAX_RANK = 10_000_000
TURNS_PER_LEG = 12
# Partition-local rows cost a job and a cached copy per turn. Minimum turns per epoch and row bytes to justify that:
RESIDENT_TURNS_THRESHOLD = 5
ROW_BYTES_WORTH_STAYING = 16 << 20
EPOCHS_PER_WRITE = 4
STATE_SCHEMA = "key bigint, due bigint, block int, features array<double>"
IS_VECTOR = f"due < {LOSS_REPORT}"


def state_to_model(state: DataFrame, rank: int) -> Model:
    """Extract the model from a training state."""
    features = F.slice("features", 1, rank).alias("features")
    w = state.filter(f"key >= 0 AND {IS_VECTOR}").select(
        F.col("key").alias("id"), features
    )
    h = state.filter(f"key < 0 AND {IS_VECTOR}").select(
        F.bitwise_not("key").alias("id"), features
    )
    return Model(w, h, rank)


def reported_losses(state: DataFrame) -> dict[int, float]:
    """Return the squared loss per epoch recorded in this state. An epoch's loss may be split across two legs."""
    loss_records = state.filter(f"NOT {IS_VECTOR} AND block >= 0")
    return dict(loss_records.groupBy("block").agg(F.expr("sum(features[0])")).collect())


class TrainingGrid:
    """Stratified observations, packed for reuse across training runs. Use it as a context manager.

    Args:
        strata: observations labelled with ``row_block`` and ``stratum``.
        shape: the shape of the whole matrix.
        settings: provides the number of blocks used for the labels and the maximum rank that will be trained.
        order: columns that define the visit order within a block; ties are broken by cell and rating.
        tile_size: the maximum observations per task; defaults to as many as the rank allows.
        only_stratum: train on this stratum only. Degrees and step numbers still refer to the whole matrix.
    """

    def __init__(
        self,
        strata: DataFrame,
        shape: Shape,
        settings: Settings,
        order: Sequence[str],
        *,
        tile_size: int | None = None,
        only_stratum: int | None = None,
    ):
        if settings.rank > MAX_RANK:
            raise MemoryError(
                f"a task cannot hold even one observation's vectors of rank {settings.rank}"
            )
        num_blocks = settings.num_blocks
        max_unsplit_size = tile_size or MAX_UNSPLIT_BLOCK_VISITS
        tile_size = tile_size or math.ceil(
            VALUES_PER_TILE / (2 * max(settings.rank, 10))
        )
        self.shape = shape
        self._strata = strata
        self._spark = strata.sparkSession
        self._num_blocks = num_blocks
        self._tile_size = tile_size
        self._pinned: dict[int, tuple[DataFrame, int]] = {}
        self._placed: dict[int, RDD] = {}
        self._pinning = threading.Lock()
        self._most_at_once = max(
            num_shuffle_partitions(self._spark),
            self._spark.sparkContext.defaultParallelism,
        )
        self._parcel_schema = StructType.fromDDL(PARCEL_SCHEMA)
        self._folder = scratch_folder(self._spark)
        self._packing = pack_strata(
            strata,
            self._folder.path,
            n_obs=shape.n_obs,
            n_vectors=min(shape.n_rows + shape.n_cols, 2 * shape.n_obs),
            num_blocks=num_blocks,
            order=order,
            tile_size=tile_size,
            whole_size=max_unsplit_size,
            only_stratum=only_stratum,
        )
        self._turns_per_epoch = self._packing.turns_per_epoch
        self._first_turns = list(
            islice(self._packing.turns(), max(TURNS_PER_LEG, 2) + 1)
        )
        self._n_tasks = max(map(self._packing.width, self._first_turns), default=0)
        self.is_whole = only_stratum is None and self._packing.turns_per_stratum == 1
        # Each row must map to one task, and the replicated columns must fit a task and not outnumber the observations.
        has_few_columns = (
            shape.n_cols <= tile_size and shape.n_cols * self._n_tasks <= shape.n_obs
        )
        self.can_settle = (
            self.is_whole
            and has_few_columns
            and 0 < len(self._first_turns) <= TURNS_PER_LEG
        )

    def __enter__(self) -> TrainingGrid:
        return self

    def __exit__(self, *_) -> None:
        for tiles, _ in self._pinned.values():
            tiles.unpersist()
        for tiles_rdd in self._placed.values():
            tiles_rdd.unpersist()
        self._folder.remove()

    @property
    def epochs_per_leg(self) -> int:
        """The number of complete epochs that fit into one Spark job."""
        return TURNS_PER_LEG // max(
            len(list(islice(self._packing.turns(), TURNS_PER_LEG))), 1
        )

    def start(
        self,
        settings: Settings,
        model: Model | None = None,
        epoch: int = 0,
        track_loss: bool = False,
    ) -> DataFrame:
        """Initialize the state of all observed ids from the model (zeros if missing), or else from seeded vectors."""
        ids = self._packing.first_stops.selectExpr(
            "*",
            "if(key < 0, 'h', 'w') AS side",
            "if(key < 0, ~key, key) AS id",
            f"turn + {epoch * self._turns_per_epoch}L AS due",
        )
        if model is None:
            state = with_initial_vectors(ids, settings.rank, settings.seed)
        elif model.rank != settings.rank:
            raise ValueError(
                f"cannot train rank {settings.rank} from a model of rank {model.rank}"
            )
        else:
            state = ids.join(model.vectors(), ["side", "id"], "left")
        features = coalesce_to_zeros("features", settings.rank)
        if settings.nonnegative:
            features = F.transform(features, lambda value: F.abs(value))
        if track_loss and len(self._first_turns) > 2:
            features = F.flatten(F.array_repeat(features, 2))
        return state.select("key", "due", "block", features.alias("features"))

    def train(
        self,
        state: DataFrame,
        settings: Settings,
        epochs: range,
        save: Callable[[DataFrame], DataFrame] = materialize,
        track_loss: bool = False,
    ) -> DataFrame:
        """Run consecutive epochs and return the saved state. Raises ``Diverged`` if a value is not finite."""
        if settings.num_blocks != self._num_blocks:
            raise ValueError(
                f"the observations were packed for {self._num_blocks} blocks, not {settings.num_blocks}"
            )
        all_turns = (
            epoch * self._turns_per_epoch + turn
            for epoch in epochs
            for turn in self._packing.turns()
        )
        initial_turns = list(islice(all_turns, TURNS_PER_LEG + 1))
        state = state.filter(IS_VECTOR)
        with ExitStack() as stack:
            if len(initial_turns) > TURNS_PER_LEG:
                turns = range(initial_turns[0], epochs.stop * self._turns_per_epoch)
                state_store = stack.enter_context(
                    PartitionedStateStore(state, turns, TURNS_PER_LEG)
                )
                state = state_store.run(
                    lambda active_state, leg: self._travel(
                        active_state, settings, leg, track_loss
                    )
                )
            elif initial_turns and self._rows_stay(settings):
                state = stack.enter_context(
                    self._stay(state, settings, initial_turns, track_loss)
                )
            else:
                state = self._travel(state, settings, initial_turns, track_loss)
            is_invalid = F.expr(IS_VECTOR) & ~is_valid_vector(
                f"slice(features, 1, {settings.rank})", settings.rank
            )
            saved_state, counts = save_and_measure(
                state, save, broken=F.count_if(is_invalid)
            )
        self._release_shuffles(settings, len(initial_turns))
        if counts["broken"]:
            raise Diverged(
                f"{counts['broken']} vectors are not finite after epoch {epochs.stop - 1} with {settings}"
            )
        return saved_state

    def settle(self, state: DataFrame) -> DataFrame:
        """Co-partition the state with the tiles at an epoch boundary. Requires ``can_settle``."""
        if "task" in state.columns:
            return state
        task = F.expr(
            f"explode(if(key < 0, sequence(0, {self._n_tasks - 1}), array(block)))"
        )
        _, n_partitions = self._whole_tiles()[0]
        return (
            state.filter(IS_VECTOR)
            .withColumn("task", task)
            .repartitionById(n_partitions, "task")
        )

    def loss(self, state: DataFrame, rank: int) -> float:
        """Sum the squared residuals at an epoch boundary. If ``can_settle``, observations are not shuffled."""
        if not self.can_settle:
            return measure_fit(self._strata, state_to_model(state, rank)).loss
        vectors = self.settle(state).selectExpr(
            "task", "array(key) AS keys", f"slice(features, 1, {rank}) AS features"
        )
        cogroups = (
            vectors.groupBy("task").cogroup(tiles.groupBy("task"))
            for tiles, _ in self._whole_tiles()
        )
        losses = reduce(
            DataFrame.union,
            (cogroup.applyInArrow(measure_tile, "loss double") for cogroup in cogroups),
        )
        return sum(sorted(row.loss for row in losses.collect()))

    def _whole_tiles(self) -> list[tuple[DataFrame, int]]:
        """Return ``_tiles`` for every turn. Assumes that the epoch fits in one leg and no block is split."""
        n_idle_tasks = self._tasks_to_hold(self._n_tasks * len(self._first_turns))
        return [
            self._tiles(turn, min(self._n_tasks + n_idle_tasks, self._most_at_once))
            for turn in self._first_turns
        ]

    def _travel(
        self,
        state: DataFrame,
        settings: Settings,
        turns: Sequence[int],
        track_loss: bool,
    ) -> DataFrame:
        """Return the state after one leg. Each turn shuffles the vectors once, across as many tasks as it needs."""
        widths = {
            current: width
            for current in turns
            if (width := self._packing.width(current % self._turns_per_epoch))
        }
        if not widths:
            return state
        self._release_shuffles(settings, len(widths))
        leg = list(widths)
        n_idle_tasks = self._tasks_to_hold(sum(widths.values()))
        task_expr = f"if(due = {leg[0]}, block, {widths[leg[0]]} + pmod(hash(key), {n_idle_tasks}))"
        is_copartitioned = "task" in state.columns
        if is_copartitioned:
            state = state.filter("task = block")
            task_expr = "task"
        vector_batches = state.selectExpr(
            f"{task_expr} AS task", "due", "block", "array(key) AS keys", "features"
        )
        for current, next_turn in zip(leg, [*leg[1:], None]):
            idle = range(
                widths.get(next_turn, 0), widths.get(next_turn, 0) + n_idle_tasks
            )
            turn = self._turn(settings, current, next_turn, idle, track_loss)
            turn_no = current % self._turns_per_epoch
            tiles, n_partitions = self._tiles(
                turn_no, min(widths[current] + n_idle_tasks, self._most_at_once)
            )
            if not (is_copartitioned and current == leg[0]):
                vector_batches = vector_batches.repartitionById(n_partitions, "task")
            cogroup = vector_batches.groupBy("task").cogroup(tiles.groupBy("task"))
            vector_batches = cogroup.applyInArrow(
                _make_turn_function(settings, turn), self._parcel_schema
            )
        return vector_batches.selectExpr("keys[0] AS key", "due", "block", "features")

    def _rows_stay(self, settings: Settings) -> bool:
        row_bytes = 8 * settings.rank * min(self.shape.n_rows, self.shape.n_obs)
        return (
            self.is_whole
            and len(self._first_turns) >= RESIDENT_TURNS_THRESHOLD
            and row_bytes >= ROW_BYTES_WORTH_STAYING
        )

    @contextmanager
    def _stay(
        self, state: DataFrame, settings: Settings, leg: Sequence[int], track_loss: bool
    ) -> Iterator[DataFrame]:
        """Like ``_travel``, but shuffle row vectors once per leg. The state must be saved inside the ``with`` block."""
        self._release_shuffles(settings, len(leg))
        if "task" in state.columns:
            state = state.filter("task = block")
        vector_batches = state.selectExpr(
            "due", "block", "array(key) AS keys", "features"
        )
        turns = (
            self._turn(settings, current, None, range(self._n_tasks), track_loss)
            for current in leg
        )
        turns_with_tiles = [
            (turn, self._placed_tiles(turn.now % self._turns_per_epoch))
            for turn in turns
        ]
        with train_in_place(vector_batches, turns_with_tiles, settings) as trained:
            yield trained.selectExpr("keys[0] AS key", "due", "block", "features")

    def _turn(
        self,
        settings: Settings,
        current: int,
        next_turn: int | None,
        idle: range,
        track_loss: bool,
    ) -> Turn:
        epoch, turn_no = divmod(current, self._turns_per_epoch)
        has_block_groups = self._packing.square_side > 1
        stratum, tile_no = divmod(
            0 if has_block_groups else turn_no, self._packing.turns_per_stratum
        )
        first_step = (
            settings.first_step(self.shape.n_obs, epoch, stratum)
            + tile_no * self._tile_size
        )
        ends_two_turn_epoch = self._first_turns[1:] == [turn_no]
        loss_epoch = epoch if ends_two_turn_epoch else epoch - 1
        return Turn(
            current,
            next_turn,
            first_step,
            self.shape.n_obs,
            idle,
            loss_epoch if track_loss else None,
            ends_two_turn_epoch,
        )

    def _release_shuffles(self, settings: Settings, n_turns: int) -> None:
        """Clean up shuffle files before and after a leg, so executor disks hold only one leg's files at a time."""
        n_vectors = min(self.shape.n_rows + self.shape.n_cols, 2 * self.shape.n_obs)
        release_shuffle_files(self._spark, 8 * settings.rank * n_vectors * n_turns)

    def _tasks_to_hold(self, n_tiles: int) -> int:
        """Return the number of tasks needed to hold all vectors referenced by ``n_tiles`` tiles."""
        max_vectors = min(
            self.shape.n_rows + self.shape.n_cols,
            2 * self.shape.n_obs,
            2 * self._tile_size * n_tiles,
        )
        return math.ceil(max_vectors / min(self._tile_size, VECTORS_PER_IDLE_TASK))

    def _tiles(self, turn_no: int, n_partitions: int) -> tuple[DataFrame, int]:
        """Return a turn's tiles and their partition count.

        Tiles for up to one leg are cached, partitioned by task, which covers all of a short epoch. Tiles for the
        remaining turns, and lost cache partitions, are read from the shared folder.
        """
        with self._pinning:
            if turn_no in self._pinned:
                return self._pinned[turn_no]
            tiles = (
                self._stored_tiles(turn_no)
                .repartitionById(n_partitions, "task")
                .sortWithinPartitions("task")
            )
            if len(self._pinned) < TURNS_PER_LEG:
                self._pinned[turn_no] = tiles.persist(), n_partitions
            return tiles, n_partitions

    def _placed_tiles(self, turn_no: int) -> RDD:
        with self._pinning:
            if turn_no not in self._placed:
                self._placed[turn_no] = partition_and_cache_tiles(
                    self._stored_tiles(turn_no), self._n_tasks
                )
            return self._placed[turn_no]

    def _stored_tiles(self, turn_no: int) -> DataFrame:
        reader = self._spark.read.schema(
            "task int, piece int, touched binary, packed binary"
        )
        return reader.parquet(f"{self._packing.folder}/turn={turn_no}")


class MeasuredStates:
    """Caches and checkpoints the state of a run that is evaluated after every epoch. Use it as a context manager.

    If the grid allows it, each state is co-partitioned and cached, so one shuffle serves both the evaluation and the
    next turn. A checkpoint is also written every few epochs, from which a lost executor's partitions are recomputed.
    """

    def __init__(self, grid: TrainingGrid):
        self._grid = grid
        self._checkpoints = Checkpoints()
        self._n_saved = 0
        self._cached: list[DataFrame] = []

    def __enter__(self) -> MeasuredStates:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def save(self, state: DataFrame) -> DataFrame:
        """Materialize a state and retain it until the next one is saved."""
        if not self._grid.can_settle:
            return self.write(state)
        if self._n_saved and self._n_saved % EPOCHS_PER_WRITE == 0:
            state = self.write(state)
        self._n_saved += 1
        self._cached.append(self._grid.settle(state).persist())
        self._cached[-1].count()
        self._release(keep=1)
        return self._cached[-1]

    def write(self, state: DataFrame) -> DataFrame:
        """Checkpoint a state to durable storage so that it outlives the grid."""
        return self._checkpoints.save(state)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _make_turn_function(
    settings: Settings, turn: Turn
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda vector_batches, tiles: run_turn(vector_batches, tiles, settings, turn)
