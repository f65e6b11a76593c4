"""Exact interpolated percentiles computed as distributed selections.

``F.percentile`` is exact but merges every distinct value of the column in a
single task. Here each pass is an ordinary aggregate: a histogram of at most
``buckets`` rows narrows the value range that holds the wanted rank, and once
that range holds few enough rows (``collect_limit``) they are fetched in order.
Nothing the driver receives grows with the data.

The definition is the linear one of ``percentile`` / ``quantile_cont``: sort
the n values ascending as v0..v(n-1), h = (n - 1) * p, and
q = v(floor h) + (h - floor h) * (v(floor h + 1) - v(floor h)).
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_V = "_v"


def _bucket(lo: float, hi: float, buckets: int):
    # Halves keep the width finite for any pair of finite doubles; the map is
    # monotone in v, so a bucket's [min, max] holds no value of another bucket.
    v = F.col(_V)
    pos = (v * 0.5 - F.lit(lo * 0.5)) / F.lit(hi * 0.5 - lo * 0.5) * F.lit(float(buckets))
    return F.least(F.greatest(F.floor(pos), F.lit(0)), F.lit(buckets - 1))


def _select(vals: DataFrame, n: int, lo: float, hi: float, k: int, buckets: int, collect_limit: int):
    """Return (v_k, v_{k+1}) (0-based; the second is None when k + 1 = n)."""
    below = 0  # values < lo
    inside = n  # values in [lo, hi]
    after = None  # least value > hi, when known
    while True:
        if lo == hi:
            nxt = lo if k + 1 < below + inside else after
            return lo, nxt
        if inside <= collect_limit:
            rows = [
                r[0]
                for r in vals.where(F.col(_V).between(lo, hi)).orderBy(_V).collect()
            ]
            i = k - below
            nxt = rows[i + 1] if i + 1 < len(rows) else after
            return rows[i], nxt
        hist = sorted(
            (r["b"], r["c"], r["mn"], r["mx"])
            for r in vals.where(F.col(_V).between(lo, hi))
            .groupBy(_bucket(lo, hi, buckets).alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min(_V).alias("mn"), F.max(_V).alias("mx"))
            .collect()
        )
        start = below
        for j, (_, c, mn, mx) in enumerate(hist):
            if start + c > k:
                after = hist[j + 1][2] if j + 1 < len(hist) else after
                below, inside, lo, hi = start, c, mn, mx
                break
            start += c
        else:
            raise RuntimeError("rank outside the value range")


def _interpolate(n: int, probs: list[float], value_at) -> list[float | None]:
    out: list[float | None] = []
    for p in probs:
        h = (n - 1) * float(p)
        k = int(math.floor(h))
        frac = h - k
        a, b = value_at(k)
        out.append(a + frac * (b - a) if frac > 0 and b is not None else a)
    return out


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: list[float],
    buckets: int = 1024,
    collect_limit: int = 20000,
    n: int | None = None,
) -> tuple[int, list[float | None]]:
    """Exact interpolated percentiles of ``column`` (NULL and NaN skipped).

    Returns (n, [q for each p]); every q is None when n is 0. Pass ``n`` when
    the count of non-NULL values is already known, to save a pass.

    Cheapest first: when the values number at most ``collect_limit``, or every
    wanted rank lies within ``collect_limit`` of the top, one top-k pass
    returns them in order; otherwise bounded histograms narrow the range.
    """
    vals = df.select(F.col(column).cast("double").alias(_V)).where(
        F.col(_V).isNotNull() & ~F.isnan(F.col(_V))
    )
    if n is None:
        head = [r[0] for r in vals.orderBy(_V).limit(collect_limit + 1).collect()]
        if len(head) <= collect_limit:
            n = len(head)
            if n == 0:
                return 0, [None for _ in probs]
            return n, _interpolate(n, probs, lambda k: (head[k], head[k + 1] if k + 1 < n else None))
        n = vals.count()
    if n == 0:
        return 0, [None for _ in probs]
    ranks = [int(math.floor((n - 1) * float(p))) for p in probs]
    top_need = max(n - k for k in ranks)
    if top_need <= collect_limit:
        # Every rank sits near the top: each task keeps its best rows and
        # only those are merged.
        top = [r[0] for r in vals.orderBy(F.col(_V).desc()).limit(top_need).collect()]
        return n, _interpolate(n, probs, lambda k: (top[n - 1 - k], top[n - 2 - k] if k + 1 < n else None))
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        st = vals.agg(F.min(_V).alias("lo"), F.max(_V).alias("hi")).first()
        memo: dict[int, tuple[float, float | None]] = {}

        def value_at(k: int):
            if k not in memo:
                memo[k] = _select(vals, n, st["lo"], st["hi"], k, buckets, collect_limit)
            return memo[k]

        return n, _interpolate(n, probs, value_at)
    finally:
        vals.unpersist()
