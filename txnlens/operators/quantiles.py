"""Exact and approximate quantiles that never gather a column into one task.

Spark's exact ``percentile`` merges one buffer of every distinct value into a single task,
which does not survive a table with billions of distinct amounts.  ``exact_quantiles``
instead narrows each wanted order statistic with distributed histograms:

1. one aggregate gives ``n``, ``min`` and ``max``;
2. each round buckets the values inside every open interval into ``buckets`` bins (a partial
   aggregate, so only ``buckets`` rows per target leave the executors), then keeps the single
   bin holding the wanted rank;
3. a rank is found once all values of its bin are equal.

Bins have equal widths where an interval's ends are close to each other, and equal ratios where
they are not, so that a few huge or tiny values cost one more round and not hundreds.  Infinite
values are counted apart; they take part in ranks and never widen an interval.

The driver only ever sees bounded histograms.  Each round is one scan of one column, and a
round shrinks the candidate set about ``buckets``-fold, so a trillion rows need four or five
scans.  Values are interpolated linearly at position ``p * (n - 1)``, like NumPy's default.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def clean_values(df: DataFrame, column: str | Column, weight: str | None = None) -> DataFrame:
    """A double column ``v`` without nulls or NaN, and how often each value counts, ``w``."""
    c = F.col(column) if isinstance(column, str) else column
    v = c.cast("double")
    return df.select(v.alias("v"), (F.col(weight) if weight else F.lit(1)).alias("w")).where(F.col("v").isNotNull() & ~F.isnan(F.col("v")))


# No finite double but zero is below exp(-745); with this added, logarithms keep the sign of the value.
_LOG_SHIFT = 746.0


def _is_wide(lo: float, hi: float) -> bool:
    return lo <= 0 <= hi or max(abs(lo), abs(hi)) > 4 * min(abs(lo), abs(hi))


def _scaled(v: Column, lo: float, hi: float) -> Column:
    """A value that grows with ``v`` and differs clearly at both ends of the interval."""
    if not _is_wide(lo, hi):
        return v
    return F.when(v == 0, F.lit(0.0)).otherwise(F.signum(v) * (F.log(F.abs(v)) + _LOG_SHIFT))


def _scaled_end(x: float, lo: float, hi: float) -> float:
    if not _is_wide(lo, hi):
        return x
    return math.copysign(math.log(abs(x)) + _LOG_SHIFT, x) if x else 0.0


def _resolve_ranks(values: DataFrame, ranks: Sequence[int], lo: float, hi: float, buckets: int, below: int = 0) -> dict[int, float]:
    # below counts values strictly left of lo's bin
    state = {k: {"lo": lo, "hi": hi, "below": below} for k in ranks}
    done: dict[int, float] = {}
    v = F.col("v")
    while len(done) < len(state):
        open_ranks = [k for k in state if k not in done]
        # targets sharing an interval share one histogram
        intervals: dict[tuple[float, float], list[int]] = {}
        for k in open_ranks:
            s = state[k]
            intervals.setdefault((s["lo"], s["hi"]), []).append(k)
        keys = list(intervals)
        tagged = []
        for i, (a, b) in enumerate(keys):
            inside = (v >= F.lit(a)) & (v <= F.lit(b))
            start, end = _scaled_end(a, a, b), _scaled_end(b, a, b)
            share = (_scaled(v, a, b) - F.lit(start)) / F.lit(end - start)
            bucket = F.greatest(F.least(F.floor(share * F.lit(float(buckets))), F.lit(buckets - 1)), F.lit(0))
            tagged.append(F.when(inside, F.struct(F.lit(i).alias("t"), bucket.alias("b"))))
        exploded = values.select(v, "w", F.explode(F.filter(F.array(*tagged), lambda x: x.isNotNull())).alias("x"))
        rows = (
            exploded.groupBy(F.col("x.t").alias("t"), F.col("x.b").alias("b"))
            .agg(F.sum("w").alias("n"), F.min(v).alias("mn"), F.max(v).alias("mx"))
            .collect()
        )
        by_target: dict[int, list] = {}
        for r in rows:
            by_target.setdefault(r["t"], []).append(r)
        for i, key in enumerate(keys):
            bins = sorted(by_target.get(i, []), key=lambda r: r["b"])
            for k in intervals[key]:
                s = state[k]
                cum = s["below"]
                for r in bins:
                    if cum + r["n"] > k:
                        if r["mn"] == r["mx"]:
                            done[k] = r["mn"]
                        else:
                            s.update(lo=r["mn"], hi=r["mx"], below=cum)
                        break
                    cum += r["n"]
                else:
                    raise RuntimeError("rank not found in histogram")
    return done


def exact_quantiles(
    df: DataFrame,
    column: str | Column,
    probabilities: Sequence[float],
    *,
    buckets: int = DEFAULT_BUCKETS,
    weight: str | None = None,
) -> list[float | None]:
    """Exact quantiles of a numeric column (nulls and NaN ignored), linearly interpolated.

    Returns one value per probability, or ``None`` for each when the column has no values.  With a
    whole-number column ``weight`` each row counts so many times.
    """
    values = clean_values(df, column, weight)
    v = F.col("v")
    finite = F.when(F.abs(v) < math.inf, v)
    stats = values.agg(
        F.sum("w").alias("n"),
        F.coalesce(F.sum(F.when(v == -math.inf, F.col("w"))), F.lit(0)).alias("low"),
        F.coalesce(F.sum(F.when(finite.isNotNull(), F.col("w"))), F.lit(0)).alias("finite"),
        F.min(finite).alias("lo"),
        F.max(finite).alias("hi"),
    ).first()
    n, low, lo, hi = stats["n"], stats["low"], stats["lo"], stats["hi"]
    if not n:
        return [None for _ in probabilities]
    positions = [p * (n - 1) for p in probabilities]
    ranks = sorted({int(math.floor(pos)) for pos in positions} | {int(math.ceil(pos)) for pos in positions})
    found = {k: -math.inf if k < low else math.inf for k in ranks}
    inner = [k for k in ranks if low <= k < low + stats["finite"]]
    if lo == hi:
        found.update(dict.fromkeys(inner, lo))
    else:
        found.update(_resolve_ranks(values, inner, lo, hi, buckets, low))
    out: list[float | None] = []
    for pos in positions:
        k0, k1 = int(math.floor(pos)), int(math.ceil(pos))
        a, b = found[k0], found[k1]
        t = pos - k0
        out.append(a if a == b else a * (1 - t) + b * t if math.isinf(b - a) else a + (b - a) * t)
    return out


def exact_median(df: DataFrame, column: str | Column, **kwargs) -> float | None:
    return exact_quantiles(df, column, [0.5], **kwargs)[0]


def approx_quantile_column(value: Column, probabilities: Sequence[float], accuracy: int = 10_000) -> Column:
    """Aggregate: approximate quantiles of ``value`` (NaN ignored), rank error about ``1 / accuracy``.

    One pass with a mergeable sketch per task; memory grows with ``accuracy``, not the data.
    """
    v = F.when(~F.isnan(value), value)
    return F.percentile_approx(v, list(probabilities), accuracy)
