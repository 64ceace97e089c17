"""Tests that long training runs do not accumulate shuffle files."""

import time
from pathlib import Path

from factorframe.training.settings import Settings
from factorframe.training.sgd import training_grid
from tests.support.frames import create_ratings_df
from tests.support.made_up import SMALL_RATINGS


def test_shuffle_files_are_cleaned_up_after_checkpoint(spark, monkeypatch):
    monkeypatch.setattr(
        "factorframe.plans.workspace.SHUFFLE_BYTES_WORTH_RELEASING", 0, raising=False
    )
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    settings = Settings(rank=2, num_blocks=1)
    with training_grid(create_ratings_df(spark, SMALL_RATINGS), settings, []) as grid:
        state = grid.train(grid.start(settings), settings, range(1))
        existing_files = list_shuffle_files()
        grid.train(state, settings, range(1, 3))
        new_files = list_shuffle_files() - existing_files
        grid.train(state, settings, range(1, 2))
        deadline = time.monotonic() + 20
        while list_shuffle_files() & new_files and time.monotonic() < deadline:
            time.sleep(0.1)
        assert existing_files and not list_shuffle_files() & new_files
