"""Tests that shuffling rows in compressed batches preserves the data and keeps shuffle size low."""

from collections.abc import Iterator

import pyarrow as pa
import pytest

from factorframe.plans.bundles import MAX_GROUPS, apply_to_groups, compress, decompress
from factorframe.search.co_rating import find_jaccard_neighbors
from factorframe.training.settings import Settings
from factorframe.training.sgd import training_grid
from tests.support.frames import generate_random_ratings
from tests.support.tables import assert_same_rows
from tests.support.traffic import traffic


@pytest.mark.parametrize("size", [1, 8, 203])
def test_compression_round_trips_any_length(size):
    assert decompress(compress(bytes(range(size)))).to_pybytes() == bytes(range(size))


@pytest.mark.parametrize("n_groups", [3, MAX_GROUPS + 1], ids=["bundled", "plain"])
def test_apply_to_groups_routes_rows_by_key(spark, n_groups):
    def add_group_key(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "key": pa.repeat(key[0], len(batch)),
                    "id": batch["id"],
                    "some": batch["some"],
                }
            )

    df = spark.range(0, 25_000, numPartitions=2).selectExpr(
        "id % 3 AS key", "id", "array(nullif(id % 4, 0)) AS some"
    )
    assert_same_rows(
        apply_to_groups(
            df,
            ["key"],
            add_group_key,
            "key bigint, id bigint, some array<bigint>",
            n_groups,
        ),
        df,
    )


def test_packing_disk_usage_per_observation_is_bounded(spark):
    ratings_df = generate_random_ratings(spark, 200_000, 2000, 400)
    with traffic(spark) as io_metrics, training_grid(
        ratings_df, Settings(), ["rating_id"]
    ):
        pass
    assert io_metrics.shuffled + io_metrics.written < 16 * 200_000


def test_sparse_matrix_routing_disk_usage_is_bounded(spark):
    ratings_df = generate_random_ratings(spark, 200_000, 100_000, 20_000)
    with traffic(spark) as io_metrics, training_grid(
        ratings_df, Settings(num_blocks=4), ["rating_id"]
    ):
        pass
    assert io_metrics.shuffled + io_metrics.written < 36 * 200_000


def test_jaccard_neighbors_shuffle_size_is_bounded(spark):
    with traffic(spark) as io_metrics:
        assert (
            find_jaccard_neighbors(
                generate_random_ratings(spark, 100_000, 5000, 10_000), 3, 10
            ).count()
            < 1000
        )
    assert io_metrics.shuffled < 80 * 100_000
