"""Page histories, genre filling, forecasts, Oscar counting and CSV exports on small rows made up for these tests."""

from __future__ import annotations

import datetime
import math
import os
import re
from collections import Counter

import numpy as np
from compare import diff, duckdb_rows

from reelstats import schemas
from reelstats.operators import crawl, forecast, plots, prepare, stats
from reelstats.operators.forecast_sql import EARLIER_RECORDS_SQL
from reelstats.plans import jobs
from reelstats.sources import files
from reelstats.sources.tables import read_inputs, read_table


def test_history_splits_where_values_change_and_return(spark):
    day = [datetime.datetime(2018, 1, d) for d in range(1, 6)]
    nan = float("nan")
    rows = [
        ("m/a", None, nan, 1, 1, None, 5, day[0]),
        ("m/a", None, nan, 1, 1, None, 5, day[1]),
        ("m/a", None, nan, 2, 1, None, 5, day[3]),
        ("m/a", None, nan, 1, 1, None, 5, day[4]),
        ("m/a", None, nan, 1, 1, None, 5, day[2]),  # delivered late
        ("m/a", None, nan, 1, 1, None, 5, day[2]),  # delivered twice
    ]
    got = crawl.ratings_history(spark.createDataFrame(rows, schemas.RATINGS)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.audience_percent, r.n_fetches) for r in got] == [
        (day[0], day[3], 1, 3), (day[3], day[4], 2, 1), (day[4], None, 1, 1)
    ]


def likeliest_genres(rows) -> dict:
    """Multinomial naive Bayes in plain Python, one film at a time."""
    films = []
    for r in rows:
        names = {g.strip() for g in (r.omdb_genres or "").split(",")} - {"", "N/A"}
        plot = (r.omdb_plot or "").strip()
        films.append((r.imdb_id, names, re.findall(r"[^\W\d_]+", plot.lower()) if plot != "N/A" else []))
    examples = [(g, words) for _, names, words in films if words for g in names]
    prior, counts = Counter(g for g, _ in examples), {g: Counter() for g, _ in examples}
    for g, words in examples:
        counts[g].update(words)
    vocabulary = set().union(*counts.values()) if counts else set()
    out = {}
    for film, names, words in films:
        if words and not names:
            known = sorted(w for w in words if w in vocabulary)
            costs = [
                (-math.log(prior[g] / len(examples))
                 - sum(math.log((c[w] + 1) / (c.total() + len(vocabulary))) for w in known), g)
                for g, c in counts.items()
            ]
            low = min(costs, default=(0, None))[0]
            out[film] = min((g for cost, g in costs if cost - low < 1e-9), default=None)
    return out


def test_missing_genres_equal_plain_naive_bayes(spark, odd):
    latest = crawl.dedupe_awards(read_table(spark, odd, "awards"))
    want = likeliest_genres(latest.collect())
    assert len(want) > 10
    assert {r.imdb_id: r.predicted_genre for r in plots.fill_missing_genres(latest).collect()} == want


def test_missing_genres_ties_unseen_words_and_no_examples(spark):
    columns = "imdb_id string, omdb_genres string, omdb_plot string"
    rows = [("t1", "Western, Drama", "A duel"), ("t2", None, "duel DUEL"), ("t3", " , N/A", "zebra"), ("t4", None, " N/A "), ("t5", None, None)]
    got = {r.imdb_id: r.predicted_genre for r in plots.fill_missing_genres(spark.createDataFrame(rows, columns)).collect()}
    assert got == {"t2": "Drama", "t3": "Drama"}
    alone = plots.fill_missing_genres(spark.createDataFrame(rows[1:2], columns)).collect()
    assert [(r.imdb_id, r.predicted_genre) for r in alone] == [("t2", None)]


def test_forecast_uses_earlier_credits_only(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = jobs.critic_score_forecast(spark, folder).collect()
        _, films = duckdb_rows(EARLIER_RECORDS_SQL, folder)
        assert diff([tuple(r)[:5] for r in rows], [f for f in films if f[1] >= 2016]) == []
        train = [f for f in films if f[1] < 2016]
        mean = np.mean([f[4] for f in train])

        def design(fs, mean=mean):
            return np.array([[1, mean if f[2] is None else f[2], mean if f[3] is None else f[3]] for f in fs])

        line = np.linalg.lstsq(design(train), np.array([f[4] for f in train]), rcond=None)[0]
        assert np.allclose([r.prediction for r in rows], design([tuple(r) for r in rows]) @ line)


def test_forecast_without_training_films(spark, odd):
    t = read_inputs(spark, odd)
    late = prepare.movie_facts(t.movies, t.ratings, t.awards).filter("release_year >= 2016")
    rows = forecast.critic_score_forecast(late).collect()
    assert rows and all(r.prediction is None for r in rows)


def test_single_oscars_count_only_when_asked(spark, sf0001):
    rows = [("Won 1 Oscar.", 8.0, 7.0), ("Won 2 Oscars.", 6.0, 7.0), ("Nominated for 1 Oscar.", 5.0, 7.0), (None, 4.0, 7.0)]
    films = spark.createDataFrame(rows, "awards string, audience_average double, critic_average double")
    got = {(r.counting, r.metric): r for r in stats.oscar_counting_effect(films).collect()}
    assert len(got) == 4
    plural, every = got["plural", "audience_average"], got["all", "audience_average"]
    assert (plural.n_winners, plural.n_others, plural.n_nominees, plural.mean_winners) == (1, 3, 0, 6.0)
    assert (every.n_winners, every.n_others, every.n_nominees, every.mean_winners) == (2, 2, 1, 7.0)
    # Means 7 and 4.5 with variances 2 and 0.5: 2.5 / sqrt(1.25).
    assert math.isclose(every.t, 2.5 / math.sqrt(1.25)) and got["all", "critic_average"].t is None
    assert [r.n_others for r in stats.oscar_counting_effect(films.limit(0)).collect()] == [0] * 4
    plain = {r.metric: (r.n1, r.n2, r.t, r.p_value) for r in jobs.cohort_t_test(spark, sf0001).collect()}
    for r in jobs.oscar_counting_effect(spark, sf0001).filter("counting = 'plural'").collect():
        assert np.allclose([r.n_winners, r.n_others, r.t, r.p_value], plain[r.metric])


def test_csv_keeps_every_text(spark, scratch):
    texts = [None, "", " padded ", 'a "quote", and comma', "two\nlines", "carriage\r\nreturn", "lone\rreturn", "back\\slash", '\\"', "#", "žluť 映画", "null", "\t"]
    table = spark.createDataFrame([(i, t, [t, "x"] if i % 2 else None) for i, t in enumerate(texts)], "i int, t string, l array<string>")
    path = os.path.join(scratch, "texts")
    files.write_csv_with_header(table, path, rows_per_file=4)
    back = files.read_csv_with_header(spark, path, table.schema)
    assert sorted(back.collect()) == sorted(table.collect())
