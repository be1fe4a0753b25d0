"""The streamed estimate: exact while all edges fit, and close with a small sample."""

from __future__ import annotations

import datetime
import random
from trigon.streaming import sample


def test_limits_fall_only_when_needed():
    counts = {(1, 0): 2, (1, 5): 3, (2, 4): 2, (3, 5): 9, (3, 0): 1}
    assert sample.limits(counts, [1, 2, 3], 5) == {1: sample.STEPS, 2: 5, 3: 5}
