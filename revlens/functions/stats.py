"""Closed-form and exact p-values for the drift tests (scalar helpers).

They take the few numbers a test statistic reduces to, so they run on the
driver over a table of at most one row per compared column.
"""

from __future__ import annotations

import math

import numpy as np


def ks_two_sample_pvalue(d: float, m: int, n: int) -> float:
    """Exact two-sided P(D >= d) for samples of sizes m and n from one continuous law.

    An ordering of both samples is a lattice path from (0, 0) to (m, n); the p-value is the share
    of paths that leave the band |i/m - j/n| < d. The band's whole-numbered limits for i, the rank in
    the smaller sample, change at most 2m times, and all steps between two changes are taken at once.
    Time and memory therefore depend on the smaller sample only.
    """
    if m <= 0 or n <= 0:
        return 1.0
    if m > n:
        m, n = n, m
    g = math.gcd(m, n)
    bound = int(round(d * (m // g * n))) * g  # a path leaves the band where |i*n - j*m| >= bound
    if bound <= 0:
        return 1.0
    lowest = lambda j: max(0, (j * m - bound) // n + 1)
    highest = lambda j: min(m, (j * m + bound - 1) // n)
    rises = {-((bound - 1 - i * n) // m) for i in range(m + 1)} | {-((-bound - i * n) // m) for i in range(m + 1)}
    changes = sorted({j for j in rises if 1 < j <= n} | {1, n + 1})

    # paths[i - low] weighs the paths that leave column j at height i. Each step up counts p and each
    # step right 1 - p, which keeps the sums near 1 without changing any share.
    p = m / (m + n)
    low, paths = 0, p ** np.arange(highest(0) + 1.0)
    for j, after in zip(changes, changes[1:]):
        start, stop, right = lowest(j), highest(j), after - j
        paths = paths[start - low:]
        if not len(paths):
            return 1.0
        up = np.arange(1.0, stop - start + 1)
        ways = np.exp(right * math.log1p(-p) + np.cumsum(np.log(np.append(1.0, (right + up - 1) / up * p))))
        low, paths = start, np.convolve(paths, ways)[:stop - start + 1]
    i = np.arange(1.0, m + 1)
    every_path = math.exp(math.fsum(np.log((n + i) / i * p)) + n * math.log1p(-p))
    return min(1.0, max(0.0, 1.0 - float(paths[m - low]) / every_path))


def _gamma_q(s: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(s, x)."""
    if x <= 0:
        return 1.0
    if x < s + 1:
        term = total = 1.0 / s
        k = s
        for _ in range(10000):
            k += 1
            term *= x / k
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + s * math.log(x) - math.lgamma(s)))
    tiny = 1e-300
    b = x + 1 - s
    c = 1 / tiny
    d = 1 / b
    f = d
    for i in range(1, 10000):
        an = -i * (i - s)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        f *= delta
        if abs(delta - 1) < 1e-16:
            break
    return f * math.exp(-x + s * math.log(x) - math.lgamma(s))


def chi2_sf(stat: float, dof: int) -> float:
    if math.isinf(stat):
        return 0.0
    return _gamma_q(dof / 2.0, stat / 2.0)


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))
