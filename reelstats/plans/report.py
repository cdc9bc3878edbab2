"""Every rating statistic of the analysis in one long table.

Rows are (section, cohort, subject, statistic, value): for example
("regression", "all", "audience", "slope", 2.97).  The clean film table is
computed once and reused through a reliable checkpoint by the sections,
each of which is one small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators import cohorts, distributions, stats
from reelstats.session import ensure_checkpoint_dir


def _long(df: DataFrame, section: str, cohort, subject, values: list[str]) -> DataFrame:
    """Unpivot the named statistic columns of a result table into report rows."""
    stack = F.stack(F.lit(len(values)), *[x for v in values for x in (F.lit(v), F.col(v).cast("double"))]).alias(
        "statistic", "value"
    )
    return df.select(
        F.lit(section).alias("section"),
        (cohort if not isinstance(cohort, str) else F.lit(cohort)).cast("string").alias("cohort"),
        subject.cast("string").alias("subject"),
        stack,
    )


def rating_statistics_report(facts: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(facts.sparkSession)
    facts = facts.checkpoint(eager=True)
    winner_nominee = [c for c in cohorts.oscar_cohorts() if c[0] in ("winner", "nominee")]
    reg_cols = ["n", "slope", "intercept", "r", "p_value", "stderr"]
    parts = [
        _long(stats.regression_summary(facts), "regression", "all", F.col("pair"), reg_cols),
        _long(stats.regression_by_cohort(facts, cohorts.win_cohorts()), "regression", F.col("cohort"), F.col("pair"), reg_cols),
        _long(stats.ols_fit(facts), "ols_fit", "all", F.col("fit"), ["n", "slope", "intercept"]),
        _long(stats.normality_test(facts, winner_nominee), "normality", F.col("cohort"), F.col("metric"),
              ["n", "skewness", "kurtosis", "k2", "p_value"]),
        _long(stats.cohort_t_test(facts), "t_test_winner_vs_non_winner", "winner|non_winner", F.col("metric"),
              ["n1", "n2", "mean1", "mean2", "t", "df", "p_value"]),
        _long(stats.column_t_test(facts), "t_test_average_vs_percent", "all", F.col("pair"),
              ["n", "mean_average", "mean_percent", "t", "df", "p_value"]),
        _long(stats.cohort_means(facts), "cohort_means", F.col("cohort"), F.lit("scores"),
              ["n_rows", "mean_audience_average", "mean_critic_average"]),
        _long(distributions.box_summary(facts, winner_nominee), "box", F.col("cohort"), F.col("metric"),
              ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "notch_low", "notch_high", "n_outliers"]),
        _long(
            distributions.cohort_histogram(facts).withColumn(
                "subject", F.concat_ws("|", "comparison", "metric", F.col("bin").cast("string"))
            ),
            "histogram", F.col("cohort"), F.col("subject"), ["bin_low", "bin_high", "n"],
        ),
        _long(
            distributions.cohort_scatter(facts).withColumn(
                "subject", F.concat_ws("|", "plot", F.col("x").cast("string"), F.col("y").cast("string"))
            ),
            "scatter", F.col("cohort"), F.col("subject"), ["n"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
