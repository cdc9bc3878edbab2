"""The statistics report holds every section, and its figures equal the individual queries."""

from __future__ import annotations

import pytest

from reelstats.plans import jobs


def test_report_sections_and_values(spark, sf0001):
    report = jobs.rating_statistics_report(spark, sf0001).collect()
    sections = {r.section for r in report}
    assert sections == {
        "regression", "ols_fit", "normality", "t_test_winner_vs_non_winner", "t_test_average_vs_percent",
        "cohort_means", "box", "histogram", "scatter",
    }
    slope = next(r.value for r in report if (r.section, r.cohort, r.subject, r.statistic) == ("regression", "all", "audience", "slope"))
    direct = {r.pair: r for r in jobs.regression_summary(spark, sf0001).collect()}["audience"].slope
    assert slope == pytest.approx(direct, rel=1e-12)
    hist = [r for r in report if r.section == "histogram" and r.statistic == "n"]
    assert len(hist) == 80
