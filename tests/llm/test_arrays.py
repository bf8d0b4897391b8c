import numpy as np
import pytest

from wakemap.llm.arrays import distinct, stable_argsort


@pytest.mark.parametrize("dtype", [np.uint8, np.int32, np.int64, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 2, 1000])
def test_stable_argsort_and_distinct_match_numpy_when_only_low_bits_differ(dtype, size):
    min_value = np.iinfo(dtype).min
    max_value = np.iinfo(dtype).max
    candidates = np.array(
        [
            min_value,
            min_value + 1,
            min_value + 2,
            max_value // 2,
            max_value // 2 + 1,
            max_value - 1,
            max_value,
        ],
        dtype,
    )
    values = np.random.default_rng(size).choice(candidates, size)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()
    for actual, expected in zip(
        distinct(values), np.unique(values, return_index=True, return_counts=True)
    ):
        assert actual.tolist() == expected.tolist()
