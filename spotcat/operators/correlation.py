"""Correlation of each two series that hold a price on every day from their first to a common last one."""

from __future__ import annotations

import numpy as np

#: Share of a sum of squares below which a variance taken from it would lose too many digits.
LEAST_SHARE = 1e-4


def daily_prices(openings: list[np.ndarray], lasts: list[np.ndarray], prices: list[np.ndarray], first: int, days: int) -> np.ndarray:
    """A row per series with its price on each day from ``first`` on; NaN before its first price."""
    table = np.full((len(openings), days), np.nan)
    for row, starts, ends, values in zip(table, openings, lasts, prices, strict=True):
        order = np.argsort(starts)
        row[starts.min() - first:ends.max() - first + 1] = np.repeat(values[order], (ends - starts + 1)[order])
    return table


def _sums(table: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per series: first day, differences from the last price, and their sums and sums of squares from each day on."""
    begins = np.isnan(table).sum(axis=1)
    apart = np.nan_to_num(table - table[:, -1:])
    return begins, apart, np.cumsum(apart[:, ::-1], axis=1)[:, ::-1], np.cumsum(apart[:, ::-1] ** 2, axis=1)[:, ::-1]


def correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of each left with each right series; NaN where one has a single price."""
    (begins_a, a, sum_a, squares_a), (begins_b, b, sum_b, squares_b) = _sums(left), _sums(right)
    since = np.maximum(begins_a[:, None], begins_b)
    days = left.shape[1] - since
    i, j = np.indices(since.shape, sparse=True)
    sa, sb, qa, qb = sum_a[i, since], sum_b[j, since], squares_a[i, since], squares_b[j, since]
    var_a, var_b = qa - sa * sa / days, qb - sb * sb / days
    # A series has one price from a day on if it never differs from its last price.
    moves = (qa > 0) & (qb > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (a @ b.T - sa * sb / days) / np.sqrt(var_a * var_b)
    for x, y in zip(*np.nonzero(moves & ((var_a < LEAST_SHARE * qa) | (var_b < LEAST_SHARE * qb))), strict=True):
        p, q = a[x, since[x, y]:], b[y, since[x, y]:]
        p, q = p - p.mean(), q - q.mean()
        found[x, y] = p @ q / np.sqrt((p @ p) * (q @ q))
    return days, np.where(moves, np.clip(found, -1, 1), np.nan)
