"""Tests for computing score upper bounds for many queries against a cone tree index."""

import tracemalloc

import numpy as np

from factorframe.search.cones import normalize_vectors
from factorframe.search.matches import build_tree


def test_bounds_peak_memory_is_under_twice_result_size():
    rng = np.random.default_rng(0)
    targets, (unit_queries, norms) = normalize_vectors(rng.normal(size=(3000, 10)))[
        0
    ], normalize_vectors(rng.normal(size=(50_000, 10)))
    cone_index, _ = build_tree(targets, np.arange(3000), np.arange(3000), 64)
    reach = rng.uniform(0.2, 1.0, norms.shape)
    tracemalloc.start()
    try:
        bounds = cone_index.best_possible(unit_queries, norms, reach)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * bounds.nbytes
    sample_bounds = cone_index.best_possible(
        unit_queries[::97], norms[::97], reach[::97]
    )
    assert np.allclose(bounds[::97], sample_bounds, rtol=0, atol=1e-12)
