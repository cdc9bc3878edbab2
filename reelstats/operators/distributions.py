"""Tables behind box plots, histograms and scatter charts.

Each summary first reduces the clean rows to a value histogram, one row
per (group, distinct value) with its count.  That is the only pass over
the large input, it aggregates map-side before the shuffle, and its size
is bounded by the number of distinct scores rather than the number of
films.  Quartiles, fences, bins and outliers are then computed from the
histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.cohorts import Cohort, label_cohorts
from reelstats.operators.stats import SCORE_METRICS, grid
from reelstats.session import materialize

NOTCH_FACTOR = 1.57
WHISKER_FACTOR = 1.5
QUARTILES = (0.25, 0.5, 0.75)


def value_counts(facts: DataFrame, cohorts: Sequence[Cohort], metrics: Sequence[str] = SCORE_METRICS) -> DataFrame:
    """(cohort, metric, value, n): how many member rows hold each value."""
    stack = F.stack(
        F.lit(len(metrics)), *[v for m in metrics for v in (F.lit(m), F.col(m).cast("double"))]
    ).alias("metric", "value")
    long = label_cohorts(facts, cohorts).select("cohort", stack)
    return long.filter(F.col("value").isNotNull()).groupBy("cohort", "metric", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def _box_from_quartiles(counts: DataFrame, quartiles: DataFrame, cohorts, metrics) -> DataFrame:
    """Whiskers, notches and outlier counts from a quartile table and the value histogram.

    The whiskers are the extreme values inside the fences, so a value lies
    outside the whiskers exactly when it lies outside the fences; both come
    from one pass over the histogram.  ``quartiles`` has one row per
    (cohort, metric), a size fixed by the cohort and metric lists, so it is
    broadcast to the histogram.
    """
    q = quartiles.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {
            "lo_fence": F.col("q1") - WHISKER_FACTOR * F.col("iqr"),
            "hi_fence": F.col("q3") + WHISKER_FACTOR * F.col("iqr"),
        }
    )
    inside = (F.col("value") >= F.col("lo_fence")) & (F.col("value") <= F.col("hi_fence"))
    whiskers = (
        counts.join(F.broadcast(q.select("cohort", "metric", "lo_fence", "hi_fence")), ["cohort", "metric"])
        .groupBy("cohort", "metric")
        .agg(
            F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
            F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(~inside, F.col("n")).otherwise(0)).alias("n_outliers"),
        )
    )
    full = grid(counts, [("cohort", [c for c, _ in cohorts]), ("metric", list(metrics))])
    out = full.join(q, ["cohort", "metric"], "left").join(whiskers, ["cohort", "metric"], "left")
    half_notch = NOTCH_FACTOR * F.col("iqr") / F.sqrt(F.col("n").cast("double"))
    nonempty = F.coalesce(F.col("n"), F.lit(0)) > 0
    return out.select(
        "cohort",
        "metric",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.when(nonempty, F.col("median") - half_notch).alias("notch_low"),
        F.when(nonempty, F.col("median") + half_notch).alias("notch_high"),
        F.when(nonempty, F.coalesce(F.col("n_outliers"), F.lit(0))).cast("bigint").alias("n_outliers"),
    )


def box_summary(facts: DataFrame, cohorts: Sequence[Cohort], metrics: Sequence[str] = SCORE_METRICS) -> DataFrame:
    """Notched box statistics per cohort and metric with exact, linearly interpolated quartiles.

    ``percentile`` takes the histogram counts as frequencies, so the exact
    quartiles need only the distinct values, never the sorted rows.
    """
    # The histogram feeds three branches (quartiles, whiskers, the output
    # grid); it is small, so it is computed once and read back.
    counts = materialize(value_counts(facts, cohorts, metrics))
    quartiles = counts.groupBy("cohort", "metric").agg(
        F.sum("n").alias("n"),
        F.percentile(F.col("value"), F.array(*[F.lit(p) for p in QUARTILES]), F.col("n")).alias("qs"),
    ).select("cohort", "metric", "n", *[F.col("qs")[i].alias(n) for i, n in enumerate(("q1", "median", "q3"))])
    return _box_from_quartiles(counts, quartiles, cohorts, metrics)


def approx_box_summary(facts: DataFrame, cohorts: Sequence[Cohort], metrics: Sequence[str] = SCORE_METRICS) -> DataFrame:
    """Box statistics from quartiles that are member values, without sorting rows or interpolating.

    The clean films are read once, into value counts.  A quartile is the
    value of the row nearest to the exact quantile's place in sorted order,
    found from running counts of each cohort's distinct values.
    Whiskers, notches and outliers follow the exact rules applied to it.
    """
    counts = materialize(value_counts(facts, cohorts, metrics))
    group = Window.partitionBy("cohort", "metric")
    running = counts.withColumn("upto", F.sum("n").over(group.orderBy("value"))).withColumn("total", F.sum("n").over(group))
    names = ("q1", "median", "q3")
    quartiles = running.groupBy("cohort", "metric").agg(
        F.max("total").alias("n"),
        *[F.min(F.when(F.col("upto") > F.round(p * (F.col("total") - 1)), F.col("value"))).alias(name) for name, p in zip(names, QUARTILES)],
    )
    return _box_from_quartiles(counts, materialize(quartiles), cohorts, metrics)


def cohort_histogram(facts: DataFrame, metrics: Sequence[str] = SCORE_METRICS, bins: int = 10) -> DataFrame:
    """Ten shared bins per comparison and metric: winners against all films, all films against non-winners.

    lo and hi span both cohorts (widened by 0.5 each way when equal).  Edges
    are lo + i*(hi - lo)/bins; a value's bin is the number of interior edges
    at or below it, so bins are closed on the left and the last one also
    holds hi.  Every bin appears, empty ones with n = 0.
    """
    comparisons = [
        ("winner_vs_all", [("winner", F.col("oscar_wins") > 0), ("all", F.lit(True))]),
        ("all_vs_non_winner", [("all", F.lit(True)), ("non_winner", F.col("oscar_wins") == 0)]),
    ]
    members = F.array_compact(
        F.array(
            *[
                F.when(pred, F.struct(F.lit(comp).alias("comparison"), F.lit(name).alias("cohort")))
                for comp, cohorts in comparisons
                for name, pred in cohorts
            ]
        )
    )
    stack = F.stack(
        F.lit(len(metrics)), *[v for m in metrics for v in (F.lit(m), F.col(m).cast("double"))]
    ).alias("metric", "value")
    long = facts.select(F.explode(members).alias("m"), stack).filter(F.col("value").isNotNull())
    # Bounds and bins both read the histogram; it is small, so it is
    # computed once and read back.
    counts = materialize(
        long.groupBy("m.comparison", "m.cohort", "metric", "value").agg(F.count(F.lit(1)).alias("n"))
    )

    raw = counts.groupBy("comparison", "metric").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    bounds = raw.select(
        "comparison",
        "metric",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )

    def edge(i):
        return F.col("lo") + i * (F.col("hi") - F.col("lo")) / bins

    # bounds has one row per (comparison, metric): a size fixed by the code.
    binned = counts.join(F.broadcast(bounds), ["comparison", "metric"]).select(
        "comparison",
        "metric",
        "cohort",
        F.aggregate(
            F.sequence(F.lit(1), F.lit(bins - 1)),
            F.lit(0),
            lambda acc, i: acc + F.when(edge(i) <= F.col("value"), 1).otherwise(0),
        ).alias("bin"),
        "n",
    )
    per_bin = binned.groupBy("comparison", "metric", "cohort", "bin").agg(F.sum("n").alias("n"))

    spark = facts.sparkSession
    layout = spark.createDataFrame(
        [(comp, name, m) for comp, cohorts in comparisons for name, _ in cohorts for m in metrics],
        "comparison string, cohort string, metric string",
    )
    cells = (
        layout.join(bounds, ["comparison", "metric"], "left")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    )
    out = cells.join(per_bin, ["comparison", "metric", "cohort", "bin"], "left")
    return out.select(
        "comparison",
        "metric",
        "cohort",
        F.col("bin").cast("int"),
        edge(F.col("bin")).alias("bin_low"),
        edge(F.col("bin") + 1).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def cohort_scatter(facts: DataFrame) -> DataFrame:
    """Rating pairs counted per plot, cohort and exact (x, y) point."""
    from reelstats.operators.cohorts import scatter_oscar_cohorts, win_cohorts

    return scatter_points(
        facts,
        [
            ("audience_avg_vs_pct", "audience_average", "audience_percent", win_cohorts()),
            ("critic_avg_vs_pct", "critic_average", "critic_percent", win_cohorts()),
            ("audience_vs_critic_avg", "audience_average", "critic_average", scatter_oscar_cohorts()),
            ("audience_vs_critic_pct", "audience_percent", "critic_percent", scatter_oscar_cohorts()),
        ],
    )


def award_cohort_scatter(facts: DataFrame) -> DataFrame:
    """Audience against critic averages: films by general awards and by Oscars, directors by Oscar record.

    Film points are counted; directors are points of their own, named by
    ``director_id``.  Films and profiles read one stored copy of the films.
    """
    from reelstats.operators.cohorts import general_award_cohorts, nominee_winner_cohorts
    from reelstats.operators.directors import PROFILE_MEASURES, director_cohorts, director_credits, director_profile
    from reelstats.session import materialize

    facts = materialize(facts)
    averages = ("audience_average", "critic_average")
    films = scatter_points(
        facts,
        [("general_awards", *averages, general_award_cohorts()), ("oscars", *averages, nominee_winner_cohorts())],
    )
    profile = director_profile(director_credits(facts))
    directors = director_cohorts(profile, PROFILE_MEASURES[0][0], PROFILE_MEASURES[1][0]).select(
        F.lit("directors").alias("plot"),
        "cohort",
        "director_id",
        F.col(PROFILE_MEASURES[0][0]).alias("x"),
        F.col(PROFILE_MEASURES[1][0]).alias("y"),
        F.lit(1).cast("bigint").alias("n"),
    )
    return films.select("plot", "cohort", F.lit(None).cast("string").alias("director_id"), "x", "y", "n").unionByName(directors)


def scatter_points(facts: DataFrame, plots: Sequence[tuple[str, str, str, Sequence[Cohort]]]) -> DataFrame:
    """Rows counted per plot, cohort and exact (x, y) point, for plots given as (name, x column, y column, cohorts).

    The output size is bounded by the distinct score pairs, whatever the
    number of films.
    """
    points = F.array_compact(
        F.array(
            *[
                F.when(
                    pred,
                    F.struct(
                        F.lit(plot).alias("plot"),
                        F.lit(name).alias("cohort"),
                        F.col(x).cast("double").alias("x"),
                        F.col(y).cast("double").alias("y"),
                    ),
                )
                for plot, x, y, cohorts in plots
                for name, pred in cohorts
            ]
        )
    )
    exploded = facts.select(F.explode(points).alias("p"))
    return exploded.groupBy("p.plot", "p.cohort", "p.x", "p.y").agg(F.count(F.lit(1)).alias("n"))
