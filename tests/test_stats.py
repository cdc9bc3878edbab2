"""Statistics against independent NumPy computations and known distribution values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.operators import cohorts, distributions, stats


def t_two_sided(t: float, df: float, steps: int = 4000) -> float:
    """Two-sided Student t tail by Simpson integration of the density from 0 to |t|."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    xs = np.linspace(0.0, abs(t), steps + 1)
    ys = c * (1 + xs * xs / df) ** (-(df + 1) / 2)
    h = abs(t) / steps
    area = h / 3 * (ys[0] + ys[-1] + 4 * ys[1:-1:2].sum() + 2 * ys[2:-1:2].sum())
    return max(0.0, 1.0 - 2.0 * area)


def k2_numpy(x: np.ndarray) -> float:
    """D'Agostino-Pearson K^2 from population moments, written out independently."""
    n = len(x)
    d = x - x.mean()
    m2, m3, m4 = (d**2).mean(), (d**3).mean(), (d**4).mean()
    b1, b2 = m3 / m2**1.5, m4 / m2**2
    y = b1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    z1 = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xx = (b2 - e) / math.sqrt(var)
    sb = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb * (2.0 / sb + math.sqrt(1 + 4.0 / sb**2))
    denom = 1 + xx * math.sqrt(2 / (a - 4.0))
    term2 = math.copysign(abs((1 - 2.0 / a) / denom) ** (1 / 3.0), denom)
    z2 = (1 - 2 / (9.0 * a) - term2) / math.sqrt(2 / (9.0 * a))
    return z1 * z1 + z2 * z2


@pytest.mark.parametrize("t,df,p", [(1.0, 1.0, 0.5), (2.228138851986, 10.0, 0.05), (0.0, 5.0, 1.0)])
def test_student_t_known_values(spark, t, df, p):
    got = spark.range(1).select(stats.student_t_two_sided_p(F.lit(t), F.lit(df)).alias("p")).first().p
    assert got == pytest.approx(p, abs=1e-9)


def _facts_from(spark, rows):
    return spark.createDataFrame(
        rows,
        "wikidata_id string, audience_average double, audience_percent double, critic_average double, "
        "critic_percent double, nominations bigint, wins bigint, oscar_nominations bigint, oscar_wins bigint",
    )


def _random_facts(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    aa = np.round(rng.uniform(0.1, 0.5, n), 2)
    ca = np.round(rng.beta(2, 3, n), 3)
    rows = []
    for i in range(n):
        o = int(rng.integers(0, 4)) if rng.random() < 0.2 else 0
        on = int(rng.integers(1, 5)) if rng.random() < 0.15 else 0
        rows.append((f"Q{i}", float(aa[i]), float(round(aa[i] * 2 + rng.normal(0, 0.05), 2)), float(ca[i]),
                     float(round(ca[i] + rng.normal(0, 0.1), 2)), int(rng.integers(0, 9)), int(rng.integers(0, 5)), on, o))
    return _facts_from(spark, rows), rows


def test_regression_matches_numpy(spark):
    facts, rows = _random_facts(spark)
    got = {r.pair: r for r in stats.regression_summary(facts).collect()}
    x = np.array([r[1] for r in rows]); y = np.array([r[2] for r in rows])
    slope, intercept = np.polyfit(x, y, 1)
    r = np.corrcoef(x, y)[0, 1]
    n = len(x)
    stderr = math.sqrt((1 - r * r) * ((y - y.mean()) ** 2).sum() / ((x - x.mean()) ** 2).sum() / (n - 2))
    a = got["audience"]
    assert a.n == n
    assert a.slope == pytest.approx(slope, rel=1e-9) and a.intercept == pytest.approx(intercept, rel=1e-9, abs=1e-12)
    assert a.r == pytest.approx(r, rel=1e-9) and a.stderr == pytest.approx(stderr, rel=1e-9)
    assert a.p_value == pytest.approx(t_two_sided(slope / stderr, n - 2), abs=1e-9)


def test_regression_null_rules(spark):
    const_x = _facts_from(spark, [(f"Q{i}", 0.3, 0.1 * i, 0.5, 0.5, 0, 0, 0, 0) for i in range(5)])
    a = {r.pair: r for r in stats.regression_summary(const_x).collect()}["audience"]
    assert a.slope is None and a.r is None and a.p_value is None and a.stderr is None
    two = _facts_from(spark, [("Q1", 0.1, 0.2, 0.5, 0.5, 0, 0, 0, 0), ("Q2", 0.2, 0.4, 0.6, 0.5, 0, 0, 0, 0)])
    a = {r.pair: r for r in stats.regression_summary(two).collect()}["audience"]
    assert a.n == 2 and a.slope is None
    c = {r.pair: r for r in stats.regression_summary(two).collect()}["critic"]
    assert c.slope is None  # n < 3


def test_cohort_t_test_matches_pooled_formula_and_swaps_sign(spark):
    facts, rows = _random_facts(spark)
    got = {r.metric: r for r in stats.cohort_t_test(facts).collect()}
    a = np.array([r[3] for r in rows if r[8] > 0]); b = np.array([r[3] for r in rows if r[8] == 0])
    df = len(a) + len(b) - 2
    s2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / df
    t = (a.mean() - b.mean()) / math.sqrt(s2 * (1 / len(a) + 1 / len(b)))
    c = got["critic_average"]
    assert (c.n1, c.n2) == (len(a), len(b))
    assert c.t == pytest.approx(t, rel=1e-9) and c.df == df
    assert c.p_value == pytest.approx(t_two_sided(t, df), abs=1e-9)
    swapped = facts.withColumn("oscar_wins", F.when(F.col("oscar_wins") > 0, 0).otherwise(1))
    s = {r.metric: r for r in stats.cohort_t_test(swapped).collect()}["critic_average"]
    assert s.t == pytest.approx(-t, rel=1e-9)


def test_t_test_empty_and_single_row_samples(spark):
    one = _facts_from(spark, [("Q1", 0.3, 0.5, 0.5, 0.5, 0, 0, 0, 2), ("Q2", 0.2, 0.5, 0.4, 0.5, 0, 0, 0, 0),
                              ("Q3", 0.4, 0.5, 0.6, 0.5, 0, 0, 0, 0)])
    r = {x.metric: x for x in stats.cohort_t_test(one).collect()}["critic_average"]
    assert r.n1 == 1 and r.df == 1.0 and r.t is not None
    none = _facts_from(spark, [("Q1", 0.3, 0.5, 0.5, 0.5, 0, 0, 0, 0)])
    r = {x.metric: x for x in stats.cohort_t_test(none).collect()}["critic_average"]
    assert r.n1 == 0 and r.t is None and r.p_value is None


def test_normality_matches_numpy(spark):
    facts, rows = _random_facts(spark, n=400)
    wanted = [c for c in cohorts.oscar_cohorts() if c[0] in ("winner", "nominee")]
    got = {(r.cohort, r.metric): r for r in stats.normality_test(facts, wanted).collect()}
    x = np.array([r[3] for r in rows if r[8] > 0])
    w = got[("winner", "critic_average")]
    d = x - x.mean()
    assert w.n == len(x)
    assert w.skewness == pytest.approx((d**3).mean() / (d**2).mean() ** 1.5, rel=1e-9)
    assert w.k2 == pytest.approx(k2_numpy(x), rel=1e-9)
    assert w.p_value == pytest.approx(math.exp(-k2_numpy(x) / 2), rel=1e-9)


def test_normality_small_or_constant_samples(spark):
    rows = [(f"Q{i}", 0.3, 0.5, 0.5, 0.5, 0, 0, 0, 1 if i < 5 else 0) for i in range(12)]
    wanted = [c for c in cohorts.oscar_cohorts() if c[0] in ("winner", "nominee")]
    got = {(r.cohort, r.metric): r for r in stats.normality_test(_facts_from(spark, rows), wanted).collect()}
    w = got[("winner", "critic_average")]
    assert w.n == 5 and w.k2 is None and w.skewness is None
    nom = got[("nominee", "audience_average")]
    assert nom.n == 0 and nom.kurtosis is None


def test_box_summary_matches_numpy(spark):
    facts, rows = _random_facts(spark, n=500)
    wanted = [c for c in cohorts.oscar_cohorts() if c[0] in ("winner", "nominee")]
    got = {(r.cohort, r.metric): r for r in distributions.box_summary(facts, wanted).collect()}
    x = np.array([r[1] for r in rows if r[7] > 0])
    q1, med, q3 = np.percentile(x, [25, 50, 75])
    b = got[("nominee", "audience_average")]
    assert (b.q1, b.median, b.q3) == pytest.approx((q1, med, q3), rel=1e-12)
    iqr = q3 - q1
    inside = x[(x >= q1 - 1.5 * iqr) & (x <= q3 + 1.5 * iqr)]
    assert b.whisker_low == inside.min() and b.whisker_high == inside.max()
    assert b.n_outliers == int(((x < inside.min()) | (x > inside.max())).sum())
    assert b.notch_low == pytest.approx(med - 1.57 * iqr / math.sqrt(len(x)))
    approx = {(r.cohort, r.metric): r for r in distributions.approx_box_summary(facts, wanted).collect()}
    a = approx[("nominee", "audience_average")]
    srt = np.sort(x)
    for q, p in ((a.q1, 0.25), (a.median, 0.5), (a.q3, 0.75)):
        ranks = np.nonzero(srt == q)[0]
        assert len(ranks) > 0 and np.min(np.abs(ranks - (len(x) - 1) * p)) <= 0.01 * len(x) + 1


def test_histogram_counts_sum_to_cohort_sizes(spark):
    facts, rows = _random_facts(spark)
    h = distributions.cohort_histogram(facts).collect()
    assert len(h) == 80
    totals = {}
    for r in h:
        totals[(r.comparison, r.metric, r.cohort)] = totals.get((r.comparison, r.metric, r.cohort), 0) + r.n
    n_win = sum(1 for r in rows if r[8] > 0)
    assert totals[("winner_vs_all", "critic_average", "winner")] == n_win
    assert totals[("all_vs_non_winner", "audience_average", "all")] == len(rows)
    x = np.array([r[3] for r in rows])
    counts, _ = np.histogram(x, bins=10, range=(x.min(), x.max()))
    got = [r.n for r in sorted(h, key=lambda r: r.bin) if (r.comparison, r.metric, r.cohort) == ("winner_vs_all", "critic_average", "all")]
    assert abs(int(np.abs(np.array(got) - counts).sum())) <= 2


def test_results_do_not_depend_on_partitioning(spark):
    facts, _ = _random_facts(spark)
    a = sorted(stats.regression_summary(facts).collect())
    b = sorted(stats.regression_summary(facts.repartition(7)).collect())
    assert [r.slope for r in a] == pytest.approx([r.slope for r in b], rel=1e-12)
