"""Hand-written expectations for written tables, near-perfect fits, odd dates and CSV texts with line breaks."""

from __future__ import annotations

import datetime
import re

import pytest

from reelstats import schemas
from reelstats.functions.dates import release_timestamp
from reelstats.operators import crawl, stats, summaries
from reelstats.operators.bayes import gaussian_nb_classify
from reelstats.plans import jobs
from reelstats.sources.files import read_headerless_csv, write_headerless_csv
from reelstats.sources.tables import table_stream_path

FACTS = "audience_average double, audience_percent double, critic_average double, critic_percent double, oscar_nominations long"


def test_nearly_perfect_fit_keeps_its_error(spark):
    rows = [(float(x), x + 1e-5 * (x % 2), float(x), float(x), 0) for x in range(7)]
    found = {r.pair: r for r in stats.regression_summary(spark.createDataFrame(rows, FACTS)).collect()}
    # Residuals of the seven points: squared sum 1e-10 * 12 / 7, over 5 degrees of freedom and Sxx = 28.
    assert found["audience"].stderr == pytest.approx((1e-10 * 12 / 7 / 5 / 28) ** 0.5, rel=1e-2)
    assert (found["critic"].r, found["critic"].p_value, found["critic"].stderr) == (1.0, 0.0, 0.0)


def test_fixed_rows_without_films(spark):
    none = spark.createDataFrame([], FACTS)
    assert sorted(tuple(r) for r in stats.regression_summary(none).collect()) == [("audience", 0, *[None] * 5), ("critic", 0, *[None] * 5)]
    assert {(r.fit, r.n, r.slope) for r in stats.ols_fit(none).collect()} == {(f, 0, None) for f in ("audience", "critic", "nominee_critic_on_audience")}


def test_date_followed_by_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2007-04-18",), ("2007-04-18\n",)], "d string")
    found = [r[0] for r in df.select(release_timestamp("d").cast("date")).collect()]
    assert found == [datetime.date(2007, 4, 18), None]


def test_csv_text_with_line_breaks_stays_one_row(spark, scratch):
    rows = [("tt1", 'two\nlines, "quoted"'), ("tt2", "plain")]
    write_headerless_csv(spark.createDataFrame(rows, "id string, text string"), f"{scratch}/csv")
    assert sorted(tuple(r) for r in read_headerless_csv(spark, f"{scratch}/csv", multi_line=True).collect()) == rows


def test_stream_path_names_only_its_own_table(spark, scratch):
    for name in ("ratings.parquet", "ratings.parquet_old"):
        spark.range(3).write.parquet(f"{scratch}/{name}")
    assert spark.read.parquet(table_stream_path(scratch, "ratings")).count() == 3


def test_constant_features_are_classified_by_frequency(spark):
    train = spark.createDataFrame([("a", 1, 1, 0), ("b", 1, 1, 0), ("c", 1, 1, 2)], "wikidata_id string, nominations long, wins long, label long")
    assert {r.prediction for r in gaussian_nb_classify(train, train).collect()} == {0}


def test_written_tables_are_replaced_on_rerun(spark, sf0001, scratch):
    first = jobs.director_profile(spark, sf0001)
    files = first.inputFiles()
    assert files and all("director_profile" in f for f in files)
    expected = sorted(map(tuple, first.collect()))
    assert sorted(map(tuple, jobs.director_profile(spark, sf0001).collect())) == expected


def test_pairs_of_directors_and_cast(spark):
    # Films and people are made up for the test.
    rows = [("f1", ["d", "d", None], ["a", "b", "a", "null"], 0.5, 0.7), ("f1", ["d"], ["a"], 0.7, 0.9), ("f2", ["d", "a"], ["a"], 0.9, 0.2), ("f3", None, ["a"], 0.1, 0.1)]
    facts = spark.createDataFrame(rows, "wikidata_id string, director array<string>, cast_member array<string>, audience_average double, critic_average double")
    found = {(r.director_id, r.cast_id): (r.n_films, round(r.avg_audience_average, 9), round(r.avg_critic_average, 9)) for r in summaries.cast_director_pairs(facts).collect()}
    assert found == {("d", "a"): (2, 0.7, 0.6), ("d", "b"): (1, 0.5, 0.7), ("a", "a"): (1, 0.9, 0.2)}


def test_pairs_from_repeated_and_missing_ids(spark):
    # Films and people are made up for the test: f1 is listed under two film ids and with another cast, one film has no id.
    rows = [
        ("f1", "tt1", ["d"], ["a", "b"], 0.2, 0.4), ("f1", "tt1", ["d"], ["a", "b"], 0.4, 0.4), ("f1", "tt2", ["d"], ["a", "c"], 0.9, None),
        (None, "tt3", ["d"], ["a", "e"], 0.5, 0.6), ("f2", "tt4", ["d"], ["a"], 0.5, None), ("f2", "tt4", ["d"], ["c"], None, None), ("f3", "tt5", ["d"], [], 1.0, 1.0),
    ]
    facts = spark.createDataFrame(rows, "wikidata_id string, imdb_id string, director array<string>, cast_member array<string>, audience_average double, critic_average double")
    found = {r.cast_id: tuple(x if x is None else round(x, 9) for x in r[2:]) for r in summaries.cast_director_pairs(facts).collect()}
    assert found == {"a": (2, 0.5, 0.466666667), "b": (1, 0.3, 0.4), "c": (2, 0.9, None), "e": (0, 0.5, 0.6)}
    assert summaries.cast_director_pairs(facts.limit(0)).count() == 0


def test_pairs_are_shuffled_once(spark, sf0001):
    plan = jobs.cast_director_pairs(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(director_id", plan)) == 1


def test_film_records_carry_only_what_they_show(spark, sf0001):
    shown = jobs.film_master(spark, sf0001)
    assert not {"omdb_plot", "omdb_genres"} & set(re.findall(r"\w+", shown._jdf.queryExecution().executedPlan().toString()))


def test_film_records_from_repeated_and_odd_fetches(spark):
    # Films, pages and award texts are made up for the test.
    old, new = datetime.datetime(2017, 1, 1), datetime.datetime(2017, 2, 1)
    films = [("Q1", "tt1", "m/c"), ("Q2", "tt1", "m/gone"), ("Q3", "tt2", None), ("Q4", None, None), ("Q4", "tt3", None)]
    movies = spark.createDataFrame([(q, None, tt, page, *[None] * 9) for q, tt, page in films], schemas.MOVIES)
    ratings = [
        ("m/a", "tt1", float("nan"), None, 5, 1.0, 1, new), ("m/a", "tt1", float("nan"), None, 5, 1.0, 1, new), ("m/a", "tt2", 1.0, 1, 1, 1.0, 1, old),
        ("m/b", "tt1", 2.0, 2, 2, 2.0, 2, new), ("m/c", "tt1", 3.0, 3, 3, 3.0, 3, old), ("m/d", None, 4.0, 4, 4, 4.0, 4, new),
    ]
    awards = [("tt1", "3 wins", "Drama", "x", old), ("tt1", None, "Drama", "y", new), ("tt2", "2 wins", None, None, new), ("tt2", "1 win", "War", "z", old), (None, "9 wins", None, None, new)]
    found = crawl.film_master(movies, spark.createDataFrame(ratings, schemas.RATINGS), spark.createDataFrame(awards, schemas.AWARDS))
    rows = sorted(((r.wikidata_id, r.imdb_id or "", r.linked_by, r.rating_page_id, r.audience_ratings, r.awards, r.wins) for r in found.collect()))
    assert rows == [
        ("Q1", "tt1", "page", "m/c", 3, None, 0),
        ("Q2", "tt1", "film", "m/a", 5, None, 0),
        ("Q3", "tt2", "none", None, None, "2 wins", 2),
        ("Q4", "", "none", None, None, None, 0),
        ("Q4", "tt3", "none", None, None, None, 0),
    ]
    latest = {r.imdb_id: tuple(r)[1:] for r in crawl.dedupe_awards(spark.createDataFrame(awards, schemas.AWARDS)).collect()}
    assert latest == {"tt1": (None, "Drama", "y", new), "tt2": ("2 wins", None, None, new)}
