"""The strongest window of many districts at once, against every window of each."""

from __future__ import annotations

import math

import numpy as np

from boletim.operators.outbreaks import strongest_windows


def best_window(cases, nation):
    """The greatest score over all windows, the earliest first."""
    total, total_all, best = sum(cases), sum(nation), None
    for first in range(len(cases)):
        for last in range(first, len(cases)):
            c, s = sum(cases[first : last + 1]), sum(nation[first : last + 1])
            if c * total_all <= total * s:
                continue
            expected = total * s / total_all
            score = c * math.log(c / expected)
            if c < total:
                score += (total - c) * math.log((total - c) / (total - expected))
            if best is None or score > best[5] + 1e-9:
                best = (0, first, last, c, expected, score)
    return best


def test_many_districts_are_scanned_at_once():
    draw = np.random.default_rng(5)
    cases = draw.poisson(2, (40, 12)) * draw.integers(0, 2, (40, 12))
    cases[3], cases[4] = 0, [0, 5, 0, 0, 0, 0, 0, 0, 0, 5, 0, 0]
    nation = cases.sum(axis=0)
    nation[[1, 9]] = nation.max()
    found = list(zip(*(column.tolist() for column in strongest_windows(cases, nation)), strict=True))
    expected = [(k, *best_window(row, nation.tolist())[1:]) for k, row in enumerate(cases.tolist()) if best_window(row, nation.tolist())]
    assert [row[:4] for row in found] == [row[:4] for row in expected]
    assert np.allclose([row[4:] for row in found], [row[4:] for row in expected])
    assert 3 not in [row[0] for row in found]


def test_days_without_cases_have_no_window():
    assert [len(column) for column in strongest_windows(np.zeros((2, 0), int), np.zeros(0, int))] == [0] * 6
