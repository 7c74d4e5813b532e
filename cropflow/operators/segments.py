"""Splitting a short series of numbers into segments of steady level."""

from __future__ import annotations

import numpy as np


def level_segments(values: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the segments whose split of the series costs least over all splits.

    A segment costs the squared deviations from its mean plus 2 v ln(n), where
    v is the variance of the whole series and n its length. The best split up
    to each entry follows from those up to earlier ones. Of equally good
    splits, one with fewest segments is returned.
    """
    n = len(values)
    if not n or np.ptp(values) == 0:
        return [(0, n)] if n else []
    centred = np.asarray(values, float) - np.mean(values)
    spread = float(centred @ centred)
    price, tie = 2 * spread / n * np.log(n), 1e-9 * spread
    sums, squares = (np.append(0.0, np.cumsum(v)) for v in (centred, centred**2))
    cost, parts, last = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        starts = np.arange(end)
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + np.maximum(inside, 0) + price
        best = np.flatnonzero(total <= total.min() + tie)
        start = best[np.argmin(parts[best])]
        cost[end], parts[end], last[end] = total[start], parts[start] + 1, start
    found, end = [], n
    while end:
        found.append((int(last[end]), end))
        end = int(last[end])
    return found[::-1]
