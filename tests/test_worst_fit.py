"""Tests for finding the IDs with the highest prediction error."""

from factorframe.operators import diagnostics
from tests.support.frames import (
    create_model,
    get_plan_nodes,
    create_ratings_df,
    inject_failure_at_call,
)
from tests.support.tables import assert_same_rows


def test_worst_fit_ids_avoids_sort_aggregate(spark, monkeypatch):
    ratings_df = create_ratings_df(
        spark, [(0, 0, 3.0), (0, 0, 5.0), (0, 0, 1.0), (1, 1, 1.0)]
    )
    save_calls = inject_failure_at_call(monkeypatch, diagnostics, "save_and_measure", 0)
    worst_fit_df = diagnostics.worst_fit_ids(
        ratings_df, create_model(spark, {0: [1.0]}, {0: [3.0]}), 1
    )
    assert_same_rows(worst_fit_df, [(side, 1, 0, 3, 8.0, 8 / 9, 1) for side in "wh"])
    assert not [
        node
        for df in (save_calls[0][0], worst_fit_df)
        for node in get_plan_nodes(df)
        if node.startswith("SortAggregate")
    ]
