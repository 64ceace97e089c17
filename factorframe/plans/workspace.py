"""Intermediate tables in the cluster's shared storage.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor loss
and give the optimizer the accurate size statistics it needs to choose between broadcast and shuffle joins.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorframe.filesystem import ManagedDirectory

# Intermediate tables are mostly ids, which compress better with this codec than with the default.
CODEC = "zstd"
PARSED_BYTES_PER_TASK = 256 << 10
SHUFFLE_BYTES_WORTH_RELEASING = 512 << 20

_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    directory = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not directory:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can read and write"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="factorframe-"))
        directory = context.getCheckpointDir()
    return directory.rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique output path under the shared directory."""
    return output_dir or f"{shared_folder(spark)}/outputs/{uuid.uuid4().hex}"


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing ``scratch_scope`` exits. Does nothing outside a scope."""
    _scope.get(ExitStack()).callback(callback)


def scratch_folder(spark: SparkSession) -> ManagedDirectory:
    """Return a new scratch directory, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    directory = ManagedDirectory(
        spark, f"{shared_folder(spark)}/scratch/{uuid.uuid4().hex}"
    )
    register_cleanup(directory.remove)
    return directory


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's intermediate tables and broadcasts on exit. Required for long-running applications."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path, compression=CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to durable storage, computing it once and truncating its lineage."""
    return Checkpoints().save(rows)


def save_and_measure(
    rows: DataFrame,
    save: Callable[[DataFrame], DataFrame] = materialize,
    **aggregates: Column,
) -> tuple[DataFrame, dict]:
    """Save the DataFrame and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    saved = save(
        rows.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        )
    )
    return saved, observation.get


class Checkpoints:
    """Rolling checkpoints for an iterative job. Each save deletes all but the latest ``keep`` checkpoints."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._folders: deque[ManagedDirectory] = deque()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write a new checkpoint and return a DataFrame that reads from it."""
        spark = rows.sparkSession
        directory = scratch_folder(spark)
        rows.write.mode("append").parquet(directory.path, compression=CODEC)
        self._folders.append(directory)
        self.discard(self._keep)
        return spark.read.schema(rows.schema).parquet(directory.path)

    def discard(self, keep: int = 0) -> None:
        """Delete all but the latest ``keep`` checkpoints."""
        while len(self._folders) > keep:
            self._folders.popleft().remove()


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has known size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct)), struct
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: close to the file size for scans, usually too high for derived plans."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_for_parsing(rows: DataFrame) -> DataFrame:
    """Repartition small text inputs that would otherwise be parsed on a single core. Larger inputs are unchanged."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = estimated_bytes(rows) // PARSED_BYTES_PER_TASK
    return (
        rows.repartition(min(n_tasks, n_cores)) if 1 < n_tasks < 8 * n_cores else rows
    )


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_shuffle_files(spark: SparkSession, shuffle_bytes: int) -> None:
    """Trigger a driver GC to clean up shuffle files of finished jobs, if they are large enough to justify the pause.

    Spark detects unused shuffles only when the driver JVM runs garbage collection. A loop that only submits jobs
    allocates so little memory that executor disks can fill up before a GC occurs.
    """
    if shuffle_bytes >= SHUFFLE_BYTES_WORTH_RELEASING:
        spark._jvm.System.gc()
