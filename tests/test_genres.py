"""Genre labels of film rows, and the plans of the jobs that use them."""

from __future__ import annotations

import pytest

from reelstats.operators.genres import with_genre_label
from reelstats.plans import jobs


def test_each_row_counts_once_per_distinct_label(spark):
    labels = [("g1", "Crime Film"), ("g2", " crime film "), ("g3", "drama"), ("g4", "null"), ("g5", None), ("g3", "drama"), (None, "western")]
    films = [
        ("a", ["g2", "g1", "g3", "g2", None]),
        ("a", ["g2", "g1", "g3", "g2", None]),
        ("b", ["g4", "g5", "g9"]),
        ("c", []),
        ("d", None),
        ("e", ["g2"]),
    ]
    genres = spark.createDataFrame(labels, "wikidata_id string, genre_label string")
    rows = with_genre_label(spark.createDataFrame(films, "wikidata_id string, genre array<string>"), genres).collect()
    found = sorted((r.wikidata_id, r.genre_label) for r in rows)
    assert found == [("a", "crime film"), ("a", "crime film"), ("a", "drama"), ("a", "drama"), ("e", "crime film")]


@pytest.mark.parametrize("job", [jobs.genre_rating_summary, jobs.director_top_genre, jobs.director_genre_profile])
def test_genre_jobs_scan_each_input_once(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 4
