"""Equal-width histograms per group, with empty bins emitted.

Bin edges are ``lo + i (hi - lo) / k`` for ``i < k`` and exactly ``hi`` for ``i = k``.
Bins are half-open ``[lower, upper)`` except the last, which also holds ``hi``. A value is
placed by ``floor((x - lo) / width)`` and then moved by one bin if floating-point rounding
put it on the wrong side of a computed edge, so placement always agrees with the edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkit.operators.quantiles import exact_quantiles
from fieldkit.session import materialize


def _edge(i: Column) -> Column:
    return F.when(i >= F.col("_k"), F.col("_hi")).otherwise(
        F.col("_lo") + i * ((F.col("_hi") - F.col("_lo")) / F.col("_k")))


def histogram_with_bins(values: DataFrame, by: Sequence[str], value: str, bins: DataFrame) -> DataFrame:
    """Count ``value`` into ``bins``: a table of ``*by, _lo, _hi, _k`` (one row per group).

    Returns ``*by, bin, lower, upper, count`` with every bin from 0 to k - 1."""
    by = list(by)
    plan = materialize(bins.select(*by, "_lo", "_hi", "_k"))
    x = values.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    j = x.join(plan, on=by, how="inner")
    width = (F.col("_hi") - F.col("_lo")) / F.col("_k")
    raw = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.floor((F.col("_x") - F.col("_lo")) / width)).cast("long")
    raw = F.when(raw < 0, F.lit(0)).when(raw > F.col("_k") - 1, F.col("_k") - 1).otherwise(raw)
    j = j.withColumn("_b", raw)
    j = j.withColumn("_b", F.when((F.col("_b") > 0) & (F.col("_x") < _edge(F.col("_b"))),
                                  F.col("_b") - 1).otherwise(F.col("_b")))
    j = j.withColumn("_b", F.when((F.col("_b") < F.col("_k") - 1) & (F.col("_x") >= _edge(F.col("_b") + 1)),
                                  F.col("_b") + 1).otherwise(F.col("_b")))
    counts = j.groupBy(*by, "_b").agg(F.count("*").alias("count"))
    grid = plan.select(*by, "_lo", "_hi", "_k",
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("_k") - 1)).alias("_b"))
    out = grid.join(counts, on=[*by, "_b"], how="left")
    return out.select(*by, F.col("_b").cast("int").alias("bin"),
                      _edge(F.col("_b")).alias("lower"), _edge(F.col("_b") + 1).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"))


def fixed_bin_histogram(values: DataFrame, by: Sequence[str], value: str, k: int) -> DataFrame:
    """``k`` equal-width bins from each group's minimum to its maximum."""
    by = list(by)
    if not by:
        values, by, drop = values.withColumn("_all", F.lit(0)), ["_all"], True
    else:
        drop = False
    stats = values.groupBy(*by).agg(F.min(F.col(value).cast("double")).alias("_lo"),
                                    F.max(F.col(value).cast("double")).alias("_hi"))
    stats = stats.where(F.col("_lo").isNotNull()).withColumn(
        "_k", F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.lit(k)).cast("long"))
    out = histogram_with_bins(values, by, value, stats)
    return out.drop("_all") if drop else out


def auto_bin_histogram(values: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Automatic bin width: ``min(max(fd, sq / 2), st)`` with Freedman-Diaconis
    ``fd = 2 IQR / cbrt(n)``, ``sq = (hi - lo) / sqrt(n)`` and Sturges
    ``st = (hi - lo) / (log2(n) + 1)``; ``k = ceil((hi - lo) / w)``, at least 1."""
    by = list(by)
    if not by:
        values, by, drop = values.withColumn("_all", F.lit(0)), ["_all"], True
    else:
        drop = False
    q = exact_quantiles(values, value, {"_q1": 0.25, "_q3": 0.75}, by=by)
    rng = values.groupBy(*by).agg(F.min(F.col(value).cast("double")).alias("_lo"),
                                  F.max(F.col(value).cast("double")).alias("_hi"))
    stats = q.join(rng, on=by, how="inner")
    n = F.col("n").cast("double")
    span = F.col("_hi") - F.col("_lo")
    fd = 2.0 * (F.col("_q3") - F.col("_q1")) / F.pow(n, F.lit(1.0 / 3.0))
    sq = span / F.sqrt(n)
    st = span / (F.log2(n) + 1.0)
    w = F.least(F.greatest(fd, sq / 2.0), st)
    k = F.when(span <= 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(span / w)))
    stats = stats.withColumn("_k", k.cast("long"))
    out = histogram_with_bins(values, by, value, stats)
    return out.drop("_all") if drop else out
