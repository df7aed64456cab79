"""Hashes of words and spans."""

from __future__ import annotations

import numpy as np
import pytest

from kibitz.llm import texts


@pytest.mark.parametrize("lane", [0, 1])
@pytest.mark.parametrize("size", [16, 1024, 4096])
def test_regular_spans_differ(lane, size):
    # Letters by the parity of their position's one bits, and the same with both letters swapped.
    parity = np.array([n.bit_count() % 2 for n in range(size)], np.uint8)
    data = np.concatenate([parity, 1 - parity, parity]) + np.uint8(97)
    starts = np.arange(3) * size
    first, swapped, again = texts.span_hashes(data, starts, starts + size, lane)
    assert first == again != swapped
