"""A model registry that stores numbered versions and tracks which one is live."""

from __future__ import annotations

from pyspark.sql import SparkSession

from factorframe.model import Model
from factorframe.sources.versions import Versions


class ModelRegistry:
    """A registry of immutable model versions. A release is a single small file, so W and H switch atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self._models = Versions(spark, f"{root}/models")
        self._releases = Versions(spark, f"{root}/releases")

    def versions(self) -> list[str]:
        """Return the labels of all stored versions, oldest first."""
        return list(self._models.complete())

    def add(self, model: Model) -> str:
        """Store a model as a new version without releasing it, and return its label."""
        label = self._models.next_label()
        with self._models.writing(label) as draft:
            model.save(draft.path)
            draft.note["rank"] = model.rank
        return label

    def get(self, label: str) -> Model:
        """Load a stored version, whether or not it is live."""
        path = self._models.complete()[label]
        return Model.load(self._models.spark, path, self._models.note(path)["rank"])

    def release(self, label: str) -> None:
        """Promote a stored version to live. Release an older version to roll back."""
        if label not in self.versions():
            raise KeyError(f"no model version {label}")
        with self._releases.writing() as draft:
            draft.note["version"] = label

    def live_version(self) -> str | None:
        """Return the label of the live version, or None before the first release."""
        latest_release = self._releases.latest()
        return latest_release and self._releases.note(latest_release)["version"]

    def live(self) -> Model:
        """Load the live model."""
        label = self.live_version()
        if label is None:
            raise LookupError("no model has been released yet")
        return self.get(label)
