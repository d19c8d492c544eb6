"""Suffix arrays and common prefixes against sorted suffixes."""

import numpy as np
import pytest

from droughtlens.llm import suffix_sort


def shared(a: bytes, b: bytes, most: int) -> int:
    k = 0
    while k < min(len(a), len(b), most) and a[k] == b[k]:
        k += 1
    return k


@pytest.mark.parametrize("letters", [1, 2, 4, 250])
@pytest.mark.parametrize(("batch", "memory", "names"), [(16, 0, 1), (1 << 16, 1 << 20, 1 << 18)])
def test_order_and_common_prefixes(letters, batch, memory, names, monkeypatch):
    monkeypatch.setattr(suffix_sort, "BATCH", batch)
    monkeypatch.setattr(suffix_sort, "MEMORY_BYTES", memory)
    monkeypatch.setattr(suffix_sort, "FEW_NAMES", names)
    draw = np.random.default_rng(letters)
    for size in [0, 1, 2, *draw.integers(3, 300, 40)]:
        text = draw.integers(1, letters + 1, size).astype(np.uint8)
        for body in (text, np.tile(text[:size // 5], 5)):
            order, common = suffix_sort.suffix_array(np.append(body, np.zeros(9, np.uint8)), 20, 8)
            raw = body.tobytes() + b"\0"
            expected = sorted(range(len(raw)), key=lambda k: raw[k:])
            assert order.tolist() == expected
            assert common[1:len(raw)].tolist() == [
                shared(raw[a:], raw[b:], 20) for a, b in zip(expected, expected[1:], strict=False)]
