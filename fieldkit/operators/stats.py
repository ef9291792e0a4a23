"""Hypothesis tests and correlation as grouped aggregations.

Every test runs for many groups in one job (``by`` keys) and returns one row per group
with its statistic and p-value. Raw observations only feed native aggregates; the p-value
helpers in :mod:`fieldkit.functions.pvalues` see one row per group and test.

Definitions:

* Student's two-sample t test with pooled variance: ``df = n1 + n2 - 2``,
  ``sp2 = ((n1-1) v1 + (n2-1) v2) / df``, ``t = (m1 - m2) / sqrt(sp2 (1/n1 + 1/n2))``.
* D'Agostino-Pearson K2 from population skewness g1 and excess kurtosis g2
  (D'Agostino 1970; Anscombe & Glynn 1983; D'Agostino, Belanger & D'Agostino 1990),
  ``p = exp(-K2 / 2)``.
* Brown-Forsythe (median-centred Levene): one-way ANOVA F of ``|x - median of its sample|``.
* Mann-Whitney U from mid-ranks, normal approximation with tie correction and continuity
  correction 0.5, two-sided.
* Pearson r as ``sxy / sqrt(sxx syy)``, NULL for fewer than two pairs or a constant side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.functions.pvalues import f_upper_p, normal_two_sided_p, t_two_sided_p
from fieldkit.operators.positions import totals_before
from fieldkit.operators.quantiles import exact_quantiles


def _null_unless(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


def sample_moments(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group: n, mean, sample variance, population skewness and excess kurtosis."""
    v = F.col(value).cast("double")
    return (df.where(F.col(value).isNotNull())
              .groupBy(*by)
              .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var"),
                   F.var_pop(v).alias("var_pop"), F.skewness(v).alias("g1"),
                   F.kurtosis(v).alias("g2")))


def pooled_t(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column):
    """(t, df) columns of the pooled-variance Student statistic of sample 1 minus sample 2;
    t is NULL for fewer than two values in a sample or zero pooled variance."""
    n1d, n2d = n1.cast("double"), n2.cast("double")
    dof = n1d + n2d - 2
    sp2 = ((n1d - 1) * v1 + (n2d - 1) * v2) / dof
    ok = (n1 >= 2) & (n2 >= 2) & (sp2 > 0)
    t = _null_unless(ok, (m1 - m2) / F.sqrt(sp2 * (1 / n1d + 1 / n2d)))
    return t, dof


def t_test(df: DataFrame, by: Sequence[str], sample: str, value: str,
           first, second) -> DataFrame:
    """Two-sided pooled-variance t test of sample ``first`` minus sample ``second``."""
    by = list(by)
    drop = not by
    if drop:
        df, by = df.withColumn("_all", F.lit(0)), ["_all"]
    m = sample_moments(df.where(F.col(sample).isin(first, second)), [*by, sample], value)
    a = m.where(F.col(sample) == first).select(*by, *[F.col(c).alias(f"{c}_1") for c in ("n", "mean", "var")])
    b = m.where(F.col(sample) == second).select(*by, *[F.col(c).alias(f"{c}_2") for c in ("n", "mean", "var")])
    j = a.join(b, on=by, how="full")
    t, dof = pooled_t(F.col("n_1"), F.col("mean_1"), F.col("var_1"),
                      F.col("n_2"), F.col("mean_2"), F.col("var_2"))
    out = j.select(*by, t.alias("statistic"), dof.alias("dof")).select(
        *by, "statistic", t_two_sided_p(F.col("statistic"), F.col("dof")).alias("p_value"))
    return out.drop("_all") if drop else out


def k2_columns(n: Column, g1: Column, g2: Column, var_pop: Column):
    """(K2, p) of the D'Agostino-Pearson test; NULL for n < 8 or constant values."""
    n = n.cast("double")
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = F.sqrt(2.0 * (beta2 - 1)) - 1
    delta = 1.0 / F.sqrt(F.log(F.sqrt(w2)))
    alpha = F.sqrt(2.0 / (w2 - 1))
    yy = y / alpha
    z1 = delta * F.log(yy + F.sqrt(yy * yy + 1))
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (g2 + 3.0 - e) / F.sqrt(varb2)
    sqrtbeta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                 * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / sqrtbeta1 * (2.0 / sqrtbeta1 + F.sqrt(1 + 4.0 / (sqrtbeta1 * sqrtbeta1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4.0))
    ratio = (1 - 2.0 / a) / denom
    term2 = F.when(denom == 0, F.lit(None)).otherwise(
        F.signum(ratio) * F.pow(F.abs(ratio), F.lit(1.0 / 3.0)))
    z2 = (term1 - term2) / F.sqrt(2 / (9.0 * a))
    k2 = z1 * z1 + z2 * z2
    ok = (n >= 8) & (var_pop > 0)
    k2 = _null_unless(ok, k2)
    return k2, F.exp(-k2 / 2)


def normality_test(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """D'Agostino-Pearson K2 per group: ``*by, n, statistic, p_value``."""
    m = sample_moments(df, by, value)
    k2, p = k2_columns(F.col("n"), F.col("g1"), F.col("g2"), F.col("var_pop"))
    return m.select(*by, "n", k2.alias("statistic"), p.alias("p_value"))


def levene_test(df: DataFrame, by: Sequence[str], sample: str, value: str,
                small_groups: bool = False) -> DataFrame:
    """Brown-Forsythe test of equal spread across the samples of each group.

    ``small_groups`` declares that every sample has a known small bound on its size (for
    example one value per calendar day), so its median may be taken in one buffer."""
    by = list(by)
    keys = [*by, sample]
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_x"))
    if small_groups:
        med = vals.groupBy(*keys).agg(F.percentile("_x", 0.5).alias("_med"))
    else:
        med = exact_quantiles(vals, "_x", {"_med": 0.5}, by=keys).drop("n")
    z = vals.join(med, on=keys, how="inner").withColumn("_z", F.abs(F.col("_x") - F.col("_med")))
    per = z.groupBy(*keys).agg(F.count("_z").alias("_n"), F.avg("_z").alias("_zbar"),
                               (F.var_pop("_z") * F.count("_z")).alias("_ss"))
    g = per.groupBy(*by) if by else per.groupBy()
    tot = g.agg(F.sum("_n").alias("_N"), F.count("*").alias("_k"),
                (F.sum(F.col("_n") * F.col("_zbar")) / F.sum("_n")).alias("_grand"),
                F.sum("_ss").alias("_within"),
                F.collect_list(F.struct("_n", "_zbar")).alias("_parts"))
    between = F.aggregate(F.col("_parts"), F.lit(0.0),
                          lambda acc, s: acc + s["_n"] * F.pow(s["_zbar"] - F.col("_grand"), 2))
    d1 = (F.col("_k") - 1).cast("double")
    d2 = (F.col("_N") - F.col("_k")).cast("double")
    ok = (d1 > 0) & (d2 > 0) & (F.col("_within") > 0)
    stat = _null_unless(ok, (between / d1) / (F.col("_within") / d2))
    out = tot.select(*by, stat.alias("statistic"), d1.alias("_d1"), d2.alias("_d2"))
    return out.select(*by, "statistic", f_upper_p(F.col("statistic"), F.col("_d1"), F.col("_d2")).alias("p_value"))


def mann_whitney(df: DataFrame, by: Sequence[str], sample: str, value: str,
                 first, second, with_p: bool = True, min_size: int = 1, small_groups: bool = False) -> DataFrame:
    """Two-sided Mann-Whitney test; the statistic is U of sample ``first``. Without
    ``with_p`` the normal deviate ``_z`` is returned instead of the p-value. Samples
    smaller than ``min_size`` make the test undefined (NULL).

    Ranks come from counts per distinct value, accumulated over ranges of values, so that no task
    holds a whole group. ``small_groups`` declares that each group has a known small bound on its
    distinct values (for example one for each calendar day): then one window per group does it."""
    by = list(by)
    x = df.where(F.col(value).isNotNull() & F.col(sample).isin(first, second))
    if not by:
        x, by_, drop = x.withColumn("_all", F.lit(0)), ["_all"], True
    else:
        by_, drop = by, False
    counts = x.groupBy(*by_, value).agg(
        F.count("*").alias("_c"), F.sum(F.when(F.col(sample) == first, 1).otherwise(0)).alias("_c1"))
    if small_groups:
        w = Window.partitionBy(*by_).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        ranked = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    else:
        ranked = totals_before(counts, by_, [F.col(value)], "_c", "_before")
    ranked = ranked.withColumn("_mid", F.col("_before") + (F.col("_c") + 1) / 2.0)
    agg = ranked.groupBy(*by_).agg(
        F.sum("_c1").alias("_n1"), (F.sum("_c") - F.sum("_c1")).alias("_n2"),
        F.sum(F.col("_c1") * F.col("_mid")).alias("_r1"),
        F.sum(F.pow(F.col("_c").cast("double"), 3) - F.col("_c")).alias("_ties"))
    n1, n2 = F.col("_n1").cast("double"), F.col("_n2").cast("double")
    big_n = n1 + n2
    u1 = F.col("_r1") - n1 * (n1 + 1) / 2
    sigma = F.sqrt(n1 * n2 / 12.0 * ((big_n + 1) - F.col("_ties") / (big_n * (big_n - 1))))
    z = (F.abs(u1 - n1 * n2 / 2) - 0.5) / sigma
    z = F.when(z < 0, F.lit(0.0)).otherwise(z)
    ok = (n1 >= max(1, min_size)) & (n2 >= max(1, min_size))
    out = agg.select(*by_, _null_unless(ok, u1).alias("statistic"),
                     _null_unless(ok & (sigma > 0), z).alias("_z"))
    if with_p:
        out = out.select(*by_, "statistic", normal_two_sided_p(F.col("_z")).alias("p_value"))
    return out.drop("_all") if drop else out


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate: Pearson r over rows where both are non-NULL; NULL if undefined."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    sxy, sxx, syy = F.regr_sxy(yc, xc), F.regr_sxx(yc, xc), F.regr_syy(yc, xc)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
