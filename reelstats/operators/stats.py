"""Regressions, least-squares fits, normality and t tests.

Every statistic is one distributed aggregation of sufficient statistics
(counts, means, centred sums, population moments) followed by closed-form
arithmetic on the few result rows.  Nothing is collected.

Two-sided Student t probabilities use the regularized incomplete beta
function, ``p = I_x(df/2, 1/2)`` with ``x = df / (df + t^2)``.  Spark SQL
has no built-in for it, so it is called through ``try_reflect`` on the
Apache Commons Math class that ships with Spark; it runs once per result
row, never per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions import awards as award_fn
from reelstats.operators.cohorts import Cohort, label_cohorts
from reelstats.session import materialize

AUDIENCE_PAIR = ("audience", "audience_average", "audience_percent")
CRITIC_PAIR = ("critic", "critic_average", "critic_percent")
SCORE_METRICS = ("audience_average", "critic_average")
# Unexplained share below which a fit can't be told from a perfect one in double precision.
ROUNDING = 1e-14


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t; null for null inputs."""
    x = df / (df + t * t)
    beta = F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (df / 2.0).cast("double"),
        F.lit(0.5),
    )
    return F.when(t.isNotNull() & df.isNotNull(), beta.try_cast("double"))


# ---------------------------------------------------------------- regression


def unpivot_pairs(df: DataFrame, pairs: Sequence[tuple[str, str, str]], name: str) -> DataFrame:
    """Unpivot (x, y) column pairs into rows of (name, x, y)."""
    stack = F.stack(
        F.lit(len(pairs)),
        *[v for p, x, y in pairs for v in (F.lit(p), F.col(x).cast("double"), F.col(y).cast("double"))],
    ).alias(name, "x", "y")
    return df.select("*", stack)


def _regression_sums(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, means and centred sums of x and y per key, from one aggregation.

    ``regr_*`` aggregates skip rows where either value is null.
    """
    return long.groupBy(*keys).agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_avgx("y", "x").alias("mx"),
        F.regr_avgy("y", "x").alias("my"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )


def _regression_columns(min_n: int) -> list[Column]:
    n = F.col("n").cast("double")
    ok = (F.col("n") >= min_n) & (F.col("sxx") != 0)
    slope = F.col("sxy") / F.col("sxx")
    r_raw = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    perfect = (1.0 - r_raw * r_raw) <= ROUNDING
    r = F.when(perfect, F.signum(F.col("sxy"))).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r_raw)))
    r_ok = ok & (F.col("syy") != 0)
    df = n - 2.0
    stderr = F.when(perfect, F.lit(0.0)).otherwise(
        F.sqrt(F.greatest(F.lit(0.0), (1.0 - r * r)) * F.col("syy") / F.col("sxx") / df)
    )
    t = slope / stderr
    p = F.when(stderr == 0, F.lit(0.0)).otherwise(student_t_two_sided_p(t, df))
    return [
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(r_ok, r).alias("r"),
        F.when(r_ok, p).alias("p_value"),
        F.when(ok, F.when(r_ok, stderr).otherwise(F.sqrt(F.col("syy") / F.col("sxx") / df))).alias("stderr"),
    ]


def regression(df: DataFrame, pairs: Sequence[tuple[str, str, str]], keys: Sequence[str] = ()) -> DataFrame:
    """Simple linear regression of y on x for each named pair, optionally per group key.

    slope = Sxy/Sxx, intercept = mean(y) - slope*mean(x),
    r = Sxy/sqrt(Sxx*Syy) clamped to [-1, 1],
    stderr = sqrt((1 - r^2)*Syy/Sxx/(n - 2)), and p_value the two-sided t
    probability of slope/stderr with n - 2 degrees of freedom (0 for a
    perfect fit).  All are null when n < 3 or Sxx = 0; r and p_value also
    when Syy = 0.
    """
    sums = _regression_sums(unpivot_pairs(df, pairs, "pair"), [*keys, "pair"])
    return sums.select(*keys, "pair", *_regression_columns(3))


def regression_summary(facts: DataFrame) -> DataFrame:
    """Percentage on average score, for audiences and for critics; both pairs appear even without films."""
    return every_row(regression(facts, [AUDIENCE_PAIR, CRITIC_PAIR]), "pair", ["audience", "critic"])


def every_row(results: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """One row per name: the result, or a count of 0 and nulls where no input row gave one."""
    out = grid(results, [(key, names)]).join(results, key, "left")
    return out.withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")).select(*results.columns)


def regression_by_cohort(facts: DataFrame, cohorts: Sequence[Cohort]) -> DataFrame:
    """The same regressions within each (possibly overlapping) cohort; every cohort and pair appears."""
    labelled = label_cohorts(facts, cohorts)
    fitted = regression(labelled, [AUDIENCE_PAIR, CRITIC_PAIR], keys=["cohort"])
    full = grid(facts, [("cohort", [c for c, _ in cohorts]), ("pair", ["audience", "critic"])])
    out = full.join(fitted, ["cohort", "pair"], "left")
    return out.select(
        "cohort", "pair", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "slope", "intercept", "r", "p_value", "stderr",
    )


def grid(anchor: DataFrame, dims: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """A small literal table holding every combination of the given values.

    Its size is the product of the literal lists, so joining it is cheap.
    """
    spark = anchor.sparkSession
    rows = [()]
    for _, values in dims:
        rows = [r + (v,) for r in rows for v in values]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n, _ in dims))


# ---------------------------------------------------------------- least squares


def ols_fit(facts: DataFrame) -> DataFrame:
    """Least-squares lines with intercept.

    audience: audience_percent on audience_average; critic: critic_percent
    on critic_average; nominee_critic_on_audience: critic_average on
    audience_average among Oscar nominees.  Null when n < 2 or Sxx = 0.
    """
    nominee = F.col("oscar_nominations") > 0
    rows = facts.select(
        "audience_average", "critic_average", "audience_percent", "critic_percent",
        F.when(nominee, F.col("audience_average")).alias("nom_x"),
        F.when(nominee, F.col("critic_average")).alias("nom_y"),
    )
    pairs = [
        ("audience", "audience_average", "audience_percent"),
        ("critic", "critic_average", "critic_percent"),
        ("nominee_critic_on_audience", "nom_x", "nom_y"),
    ]
    sums = _regression_sums(unpivot_pairs(rows, pairs, "fit"), ["fit"])
    ok = (F.col("n") >= 2) & (F.col("sxx") != 0)
    slope = F.col("sxy") / F.col("sxx")
    fits = sums.select(
        "fit",
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
    )
    return every_row(fits, "fit", [name for name, _, _ in pairs])


def ols_predict(facts: DataFrame) -> DataFrame:
    """Each clean row's fitted percent from the audience and critic lines.

    The coefficient table has one row per fit, a size fixed by the code,
    so it is broadcast to the rows.  The fit and the prediction both read the
    few columns they need from one materialized copy of the clean films.
    """
    facts = materialize(
        facts.select("wikidata_id", "audience_average", "audience_percent", "critic_average", "critic_percent", "oscar_nominations")
    )
    coef = F.broadcast(ols_fit(facts).filter(F.col("fit").isin("audience", "critic")).select("fit", "slope", "intercept"))
    long = unpivot_pairs(
        facts.select("wikidata_id", "audience_average", "audience_percent", "critic_average", "critic_percent"),
        [("audience", "audience_average", "audience_percent"), ("critic", "critic_average", "critic_percent")],
        "fit",
    ).select("wikidata_id", "fit", "x", "y")
    return long.join(coef, "fit", "left").select(
        "wikidata_id", "fit", "x", "y", (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted")
    )


# ---------------------------------------------------------------- moments


def unpivot_metrics(df: DataFrame, metrics: Sequence[str], keys: Sequence[str]) -> DataFrame:
    stack = F.stack(
        F.lit(len(metrics)), *[v for m in metrics for v in (F.lit(m), F.col(m).cast("double"))]
    ).alias("metric", "value")
    return df.select(*keys, stack)


def with_dagostino_k2(df: DataFrame, n: str, g1: str, b2: str, out: str = "k2") -> DataFrame:
    """Add the D'Agostino-Pearson K^2 statistic from n, skewness g1 and (non-excess) kurtosis b2.

    D'Agostino, Belanger and D'Agostino (1990): the sum of the squared
    z-scores of the skewness test and the kurtosis test.  The formula is
    built in stages of named columns so each intermediate is computed once.
    """
    nn = F.col(n).cast("double")
    staged = df.withColumns(
        {
            "_y": F.col(g1) * F.sqrt((nn + 1) * (nn + 3) / (6.0 * (nn - 2))),
            "_beta2": 3.0 * (nn * nn + 27 * nn - 70) * (nn + 1) * (nn + 3)
            / ((nn - 2) * (nn + 5) * (nn + 7) * (nn + 9)),
            "_x": (F.col(b2) - 3.0 * (nn - 1) / (nn + 1))
            / F.sqrt(24.0 * nn * (nn - 2) * (nn - 3) / ((nn + 1) * (nn + 1) * (nn + 3) * (nn + 5))),
            "_sb1": 6.0 * (nn * nn - 5 * nn + 2) / ((nn + 7) * (nn + 9))
            * F.sqrt(6.0 * (nn + 3) * (nn + 5) / (nn * (nn - 2) * (nn - 3))),
        }
    )
    staged = staged.withColumns(
        {
            "_w2": F.sqrt(2.0 * (F.col("_beta2") - 1)) - 1,
            "_a": 6.0 + 8.0 / F.col("_sb1") * (2.0 / F.col("_sb1") + F.sqrt(1 + 4.0 / (F.col("_sb1") * F.col("_sb1")))),
        }
    )
    staged = staged.withColumns(
        {
            "_ya": F.col("_y") / F.sqrt(2.0 / (F.col("_w2") - 1)),
            "_delta": 1.0 / F.sqrt(F.log(F.sqrt(F.col("_w2")))),
            "_ratio": (1 - 2.0 / F.col("_a")) / (1 + F.col("_x") * F.sqrt(2.0 / (F.col("_a") - 4.0))),
        }
    )
    staged = staged.withColumns(
        {
            "_z1": F.col("_delta") * F.log(F.col("_ya") + F.sqrt(F.col("_ya") * F.col("_ya") + 1)),
            "_z2": (
                1 - 2.0 / (9.0 * F.col("_a"))
                - F.signum(F.col("_ratio")) * F.pow(F.abs(F.col("_ratio")), 1.0 / 3.0)
            )
            / F.sqrt(2.0 / (9.0 * F.col("_a"))),
        }
    )
    temps = ["_y", "_beta2", "_x", "_sb1", "_w2", "_a", "_ya", "_delta", "_ratio", "_z1", "_z2"]
    return staged.withColumn(out, F.col("_z1") * F.col("_z1") + F.col("_z2") * F.col("_z2")).drop(*temps)


def normality_test(facts: DataFrame, cohorts: Sequence[Cohort], metrics: Sequence[str] = SCORE_METRICS) -> DataFrame:
    """Skewness, excess kurtosis and the D'Agostino-Pearson test per cohort and metric.

    Spark's ``skewness`` and ``kurtosis`` are the population forms m3/m2^1.5
    and m4/m2^2 - 3.  k2 and p_value are null when n < 8 or m2 = 0;
    skewness and kurtosis when n = 0 or m2 = 0.
    """
    long = unpivot_metrics(label_cohorts(facts, cohorts), metrics, ["cohort"])
    moments = long.groupBy("cohort", "metric").agg(
        F.count("value").alias("n"),
        F.var_pop("value").alias("m2"),
        F.skewness("value").alias("g1"),
        F.kurtosis("value").alias("g2"),
    )
    full = grid(facts, [("cohort", [c for c, _ in cohorts]), ("metric", list(metrics))])
    has_spread = F.col("n").isNotNull() & (F.col("n") > 0) & (F.col("m2") > 0)
    testable = has_spread & (F.col("n") >= 8)
    # The statistic only runs on testable rows: a null n keeps the formula
    # from dividing by zero on small samples.
    m = full.join(moments, ["cohort", "metric"], "left").withColumns(
        {"_b2": F.col("g2") + 3.0, "_n": F.when(testable, F.col("n"))}
    )
    m = with_dagostino_k2(m, "_n", "g1", "_b2")
    return m.select(
        "cohort",
        "metric",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(has_spread, F.col("g1")).alias("skewness"),
        F.when(has_spread, F.col("g2")).alias("kurtosis"),
        F.when(testable, F.col("k2")).alias("k2"),
        F.when(testable, F.exp(-F.col("k2") / 2.0)).alias("p_value"),
    )


# ---------------------------------------------------------------- t tests


def pooled_t_columns(n1: Column, n2: Column, m1: Column, m2: Column, v1: Column, v2: Column) -> list[Column]:
    """Pooled-variance two-sided t test from per-sample n, mean and sample variance.

    A one-row sample has no sample variance and adds 0 to the pooled sum.
    """
    df = (n1 + n2 - 2).cast("double")
    ss = F.coalesce((n1 - 1) * v1, F.lit(0.0)) + F.coalesce((n2 - 1) * v2, F.lit(0.0))
    s2 = F.try_divide(ss, df)
    ok = (df >= 1) & (n1 > 0) & (n2 > 0) & (s2 != 0)
    t = F.try_divide(m1 - m2, F.sqrt(s2 * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2))))
    return [
        F.when(ok, t).alias("t"),
        df.alias("df"),
        F.when(ok, student_t_two_sided_p(t, df)).alias("p_value"),
    ]


def cohort_t_test(facts: DataFrame, metrics: Sequence[str] = SCORE_METRICS) -> DataFrame:
    """Oscar winners (oscar_wins > 0) against all non-winners (oscar_wins = 0), per metric."""
    winner = F.col("oscar_wins") > 0
    other = F.col("oscar_wins") == 0
    long = unpivot_metrics(facts.withColumn("_w", winner).withColumn("_o", other), metrics, ["_w", "_o"])
    s = long.groupBy("metric").agg(
        F.count_if(F.col("_w") & F.col("value").isNotNull()).alias("n1"),
        F.count_if(F.col("_o") & F.col("value").isNotNull()).alias("n2"),
        F.avg(F.when(F.col("_w"), F.col("value"))).alias("mean1"),
        F.avg(F.when(F.col("_o"), F.col("value"))).alias("mean2"),
        F.var_samp(F.when(F.col("_w"), F.col("value"))).alias("v1"),
        F.var_samp(F.when(F.col("_o"), F.col("value"))).alias("v2"),
    )
    full = grid(facts, [("metric", list(metrics))])
    s = full.join(s, "metric", "left").select(
        "metric",
        F.coalesce(F.col("n1"), F.lit(0)).cast("bigint").alias("n1"),
        F.coalesce(F.col("n2"), F.lit(0)).cast("bigint").alias("n2"),
        "mean1", "mean2", "v1", "v2",
    )
    return s.select(
        "metric", "n1", "n2", "mean1", "mean2",
        *pooled_t_columns(F.col("n1"), F.col("n2"), F.col("mean1"), F.col("mean2"), F.col("v1"), F.col("v2")),
    )


def column_t_test(facts: DataFrame) -> DataFrame:
    """Rescaled average against rescaled percent, as independent samples, for audiences and critics."""
    pairs = [AUDIENCE_PAIR, CRITIC_PAIR]
    long = unpivot_pairs(facts, pairs, "pair")
    s = long.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("x").alias("n1"),
        F.count("y").alias("n2"),
        F.avg("x").alias("mean_average"),
        F.avg("y").alias("mean_percent"),
        F.var_samp("x").alias("v1"),
        F.var_samp("y").alias("v2"),
    )
    full = grid(facts, [("pair", [p for p, _, _ in pairs])])
    s = full.join(s, "pair", "left").select(
        "pair",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("n1"), F.lit(0)).alias("n1"),
        F.coalesce(F.col("n2"), F.lit(0)).alias("n2"),
        "mean_average", "mean_percent", "v1", "v2",
    )
    return s.select(
        "pair", "n", "mean_average", "mean_percent",
        *pooled_t_columns(F.col("n1"), F.col("n2"), F.col("mean_average"), F.col("mean_percent"), F.col("v1"), F.col("v2")),
    )


def cohort_means(facts: DataFrame) -> DataFrame:
    """Mean audience and critic averages of Oscar winners and of all non-winners."""
    cohorts = [("winner", F.col("oscar_wins") > 0), ("non_winner", F.col("oscar_wins") == 0)]
    s = label_cohorts(facts, cohorts).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("audience_average").alias("mean_audience_average"),
        F.avg("critic_average").alias("mean_critic_average"),
    )
    full = grid(facts, [("cohort", [c for c, _ in cohorts])])
    return full.join(s, "cohort", "left").select(
        "cohort",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "mean_audience_average",
        "mean_critic_average",
    )


def oscar_rating_tests(facts: DataFrame, metrics: Sequence[str] = SCORE_METRICS) -> DataFrame:
    """Winners against non-winners per score, beside the normality p-values of winners and nominees.

    Both tests come from one aggregation: per (cohort, metric), the count,
    mean, sample and population variances and the population skewness and
    kurtosis, for the winner, nominee and non-winner cohorts.  The t test
    and the two normality tests then follow row by row, with the null rules
    of ``cohort_t_test`` and ``normality_test``.
    """
    cohorts = [
        ("winner", F.col("oscar_wins") > 0),
        ("nominee", F.col("oscar_nominations") > 0),
        ("non_winner", F.col("oscar_wins") == 0),
    ]
    long = unpivot_metrics(label_cohorts(facts, cohorts), metrics, ["cohort"])
    stats_cols = ("n", "mean", "v", "m2", "g1", "g2")
    per_cohort = long.groupBy("cohort", "metric").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("v"),
        F.var_pop("value").alias("m2"),
        F.skewness("value").alias("g1"),
        F.kurtosis("value").alias("g2"),
    )
    wide = per_cohort.groupBy("metric").agg(
        *[F.max(F.when(F.col("cohort") == c, F.col(x))).alias(f"{c}_{x}") for c, _ in cohorts for x in stats_cols]
    )
    full = grid(facts, [("metric", list(metrics))])
    m = full.join(wide, "metric", "left")
    for c in ("winner", "nominee"):
        n = F.coalesce(F.col(f"{c}_n"), F.lit(0))
        testable = (n >= 8) & (F.col(f"{c}_m2") > 0)
        m = m.withColumns({f"_{c}_n": F.when(testable, n), f"_{c}_b2": F.col(f"{c}_g2") + 3.0})
        m = with_dagostino_k2(m, f"_{c}_n", f"{c}_g1", f"_{c}_b2", out=f"_{c}_k2")
        m = m.withColumn(f"{c}_normality_p", F.when(testable, F.exp(-F.col(f"_{c}_k2") / 2.0)))
    n1 = F.coalesce(F.col("winner_n"), F.lit(0))
    n2 = F.coalesce(F.col("non_winner_n"), F.lit(0))
    t_cols = pooled_t_columns(n1, n2, F.col("winner_mean"), F.col("non_winner_mean"), F.col("winner_v"), F.col("non_winner_v"))
    return m.select(
        "metric",
        F.col("winner_mean").alias("mean_winner"),
        F.col("non_winner_mean").alias("mean_non_winner"),
        t_cols[0],
        t_cols[2],
        F.col("winner_normality_p"),
        F.col("nominee_normality_p"),
    )


def oscar_counting_effect(facts: DataFrame, metrics: Sequence[str] = SCORE_METRICS) -> DataFrame:
    """Oscar winners against others, with single Oscars left out ('plural') and counted ('all').

    Both countings and all metrics come from one aggregation; the test and
    its null rules are those of ``cohort_t_test``.
    """
    countings = ("plural", "all")
    counts = F.stack(
        F.lit(len(countings)),
        *[
            v
            for name in countings
            for v in (F.lit(name), award_fn.oscar_wins("awards", name == "all"), award_fn.oscar_nominations("awards", name == "all"))
        ],
    ).alias("counting", "won", "named")
    groups = {"winners": F.col("won") > 0, "others": F.col("won") == 0, "nominees": F.col("named") > 0}
    counted = facts.select(*metrics, counts).select("*", *[test.alias(g) for g, test in groups.items()])
    value = F.col("value")
    sums = unpivot_metrics(counted, metrics, ["counting", *groups]).groupBy("counting", "metric").agg(
        *[F.count_if(F.col(g)).alias(f"n_{g}") for g in groups],
        *[F.avg(F.when(F.col(g), value)).alias(f"mean_{g}") for g in groups],
        *[F.var_samp(F.when(F.col(g), value)).alias(f"v_{g}") for g in groups],
    )
    rows = grid(facts, [("counting", countings), ("metric", list(metrics))]).join(sums, ["counting", "metric"], "left")
    rows = rows.withColumns({f"n_{g}": F.coalesce(f"n_{g}", F.lit(0)).cast("bigint") for g in groups})
    t, _, p_value = pooled_t_columns(*[F.col(f"{c}_{g}") for c in ("n", "mean", "v") for g in ("winners", "others")])
    return rows.select("counting", "metric", *[f"n_{g}" for g in groups], *[f"mean_{g}" for g in groups], t, p_value)


def director_oscar_t_test(profile: DataFrame) -> DataFrame:
    """Directors with Oscar wins against directors without, per mean score, by pooled t test.

    Sample 1 holds directors whose mean Oscar wins is above 0, sample 2
    those at 0; each director counts once, with its mean score over its
    credits.  The test and its null rules are those of ``cohort_t_test``.
    """
    metrics = [("audience_average", "avg_audience_average"), ("critic_average", "avg_critic_average")]
    winner = F.col("avg_oscar_wins") > 0
    other = F.col("avg_oscar_wins") == 0
    stack = F.stack(
        F.lit(len(metrics)), *[v for m, c in metrics for v in (F.lit(m), F.col(c))]
    ).alias("metric", "value")
    long = profile.select(winner.alias("_w"), other.alias("_o"), stack)
    s = long.groupBy("metric").agg(
        F.count_if(F.col("_w") & F.col("value").isNotNull()).alias("n1"),
        F.count_if(F.col("_o") & F.col("value").isNotNull()).alias("n2"),
        F.avg(F.when(F.col("_w"), F.col("value"))).alias("mean1"),
        F.avg(F.when(F.col("_o"), F.col("value"))).alias("mean2"),
        F.var_samp(F.when(F.col("_w"), F.col("value"))).alias("v1"),
        F.var_samp(F.when(F.col("_o"), F.col("value"))).alias("v2"),
    )
    full = grid(profile, [("metric", [m for m, _ in metrics])])
    s = full.join(s, "metric", "left").select(
        "metric",
        F.coalesce(F.col("n1"), F.lit(0)).cast("bigint").alias("n1"),
        F.coalesce(F.col("n2"), F.lit(0)).cast("bigint").alias("n2"),
        "mean1", "mean2", "v1", "v2",
    )
    return s.select(
        "metric", "n1", "n2", "mean1", "mean2",
        *pooled_t_columns(F.col("n1"), F.col("n2"), F.col("mean1"), F.col("mean2"), F.col("v1"), F.col("v2")),
    )


def genre_regression(labelled: DataFrame) -> DataFrame:
    """Percentage on average score, for audiences and critics, within each normalized genre label.

    A clean row counts once per distinct label of its film, as in the
    genre summary; the regression rules are those of ``regression_summary``.
    """
    return regression(labelled, [AUDIENCE_PAIR, CRITIC_PAIR], keys=["genre_label"])
