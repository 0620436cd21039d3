"""Tests for computing a fixed-size histogram across partitions."""

import numpy as np
import pytest

from cargotide.llm.corpus import SLAB_CELLS, compute_histogram


@pytest.mark.parametrize("size", [1, SLAB_CELLS + 1, 4 * SLAB_CELLS])
@pytest.mark.parametrize("numbers", [0, 2, 50_000])
def test_distributed_histogram_matches_numpy_bincount(spark, size, numbers):
    counts = compute_histogram(
        spark.range(0, numbers, 1, 3),
        lambda batch: -(batch["id"].to_numpy() ** 2) % size,
        size,
    )
    assert np.array_equal(
        counts, np.bincount(-(np.arange(numbers) ** 2) % size, minlength=size)
    )
