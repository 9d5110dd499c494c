"""Sets at the similarity limit always share a key, whatever their sizes."""

import numpy as np
import pytest

from reviewscope.llm.similar import shared_groups


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for _ in range(4000):
        union = int(rng.integers(1, 400))
        members = np.unique(rng.integers(0, 2 ** 64, union, dtype=np.uint64))
        rng.shuffle(members)
        union = len(members)
        shared = -(-union * percent // 100)  # as few as the limit allows
        left = int(rng.integers(0, union - shared + 1)) if rng.random() < 0.7 else 0
        a, b = np.sort(members[:shared + left]), np.sort(np.append(members[:shared], members[shared + left:]))
        if len(a) != len(b) or (a != b).any():
            assert np.intersect1d(shared_groups(a, percent), shared_groups(b, percent)).size, (len(a), len(b), shared)
