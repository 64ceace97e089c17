"""Versioned outputs that never overwrite or rename data.

Every write goes to its own subdirectory and is committed by a marker file. An interrupted job therefore
exposes no partial output, even on object stores, and earlier versions stay readable until their owner
removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from factorframe import filesystem

MARKER = "_COMPLETE"
PREFIX = "version-"
TOKEN_GLOB = "?" * 12


def sequence_label(number: int) -> str:
    """Return a zero-padded label that sorts in numeric order."""
    return f"{number:08d}"


@dataclass
class Draft:
    """An uncommitted version: its directory and the JSON metadata to commit with it."""

    path: str
    note: dict = field(default_factory=dict)


class Versions:
    """A directory of labelled, write-once versions. Supports one writer per label at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self, suffix: str = "") -> dict[str, str]:
        matches = filesystem.glob(
            self.spark, f"{filesystem.literal(self.root)}/{PREFIX}*{suffix}"
        )
        folders = [path.removesuffix(suffix) for path in matches]
        return dict(
            sorted(
                (path.rsplit("/", 1)[1].removeprefix(PREFIX).rsplit("-", 1)[0], path)
                for path in folders
            )
        )

    def complete(self) -> dict[str, str]:
        """Return the paths of all committed versions, keyed and sorted by label."""
        return self._folders(f"/{MARKER}")

    def find(self, label: str) -> str | None:
        """Return the path of the committed version with this label, if any."""
        matches = filesystem.glob(
            self.spark,
            f"{filesystem.literal(f'{self.root}/{PREFIX}{label}')}-{TOKEN_GLOB}/{MARKER}",
        )
        return matches[-1].removesuffix(f"/{MARKER}") if matches else None

    def attempted(self) -> list[str]:
        """Return the labels of all versions, including uncommitted ones."""
        return list(self._folders())

    def latest(self) -> str | None:
        """Return the path of the committed version with the highest label, if any."""
        return next(reversed(self.complete().values()), None)

    def next_label(self) -> str:
        """Return the next sequence label after all existing versions, including uncommitted ones."""
        return sequence_label(max(map(int, self.attempted()), default=-1) + 1)

    def note(self, path: str) -> dict:
        """Read the metadata committed with the version at ``path``."""
        return json.loads(filesystem.read_text(self.spark, f"{path}/{MARKER}"))

    @contextmanager
    def writing(self, label: str | None = None) -> Iterator[Draft]:
        """Yield a new draft version and commit it if the block exits without an error."""
        draft = Draft(
            f"{self.root}/{PREFIX}{label or self.next_label()}-{uuid.uuid4().hex[: len(TOKEN_GLOB)]}"
        )
        yield draft
        filesystem.write_text_atomic(
            self.spark, f"{draft.path}/{MARKER}", json.dumps(draft.note)
        )
