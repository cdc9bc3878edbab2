"""Cleaning and join rules on hand-made rows.

All ids, titles and texts below are made up for the tests.
"""

from __future__ import annotations

import math

from reelstats import schemas
from reelstats.operators import directors, prepare


def _movie(wid, imdb, label="T", title="T (film)", date="2015-12-31", director=("D1",), cast=("A1",)):
    return (wid, label, imdb, None, title, date, list(director) if director is not None else None,
            list(cast) if cast is not None else None, ["G1"], "C1", None, None, None)


def _rating(page, imdb, aa=3.0, ap=60, ca=6.0, cp=70):
    import datetime

    return (page, imdb, aa, ap, 100, ca, cp, datetime.datetime(2017, 1, 1))


def _award(imdb, text="1 win & 2 nominations."):
    import datetime

    return (imdb, text, None, None, datetime.datetime(2017, 1, 1))


def _facts(spark, movies, ratings, awards):
    m = spark.createDataFrame(movies, schemas.MOVIES)
    r = spark.createDataFrame(ratings, schemas.RATINGS)
    a = spark.createDataFrame(awards, schemas.AWARDS)
    return prepare.movie_facts(m, r, a)


def test_join_multiplicities_and_drops(spark):
    movies = [
        _movie("Q1", "tt1"),  # no ratings: dropped by the range rules
        _movie("Q2", "tt2"),  # two ratings rows: two output rows
        _movie("Q3", "tt3"),  # no award row: dropped
        _movie("Q4", None),   # null id matches nothing
    ]
    ratings = [_rating("m/2a", "tt2"), _rating("m/2b", "tt2", aa=4.0), _rating("m/3", "tt3"), _rating("m/x", None)]
    awards = [_award("tt1"), _award("tt2"), _award(None)]
    rows = _facts(spark, movies, ratings, awards).collect()
    assert sorted(r.wikidata_id for r in rows) == ["Q2", "Q2"]
    assert sorted(r.audience_average for r in rows) == [0.3, 0.4]


def test_text_and_array_rules(spark):
    movies = [
        _movie("Q1", "tt1", label=None),
        _movie("Q2", "tt2", label="null"),
        _movie("Q3", "tt3", label=""),         # empty title passes
        _movie("Q4", "tt4", label="NULL"),     # case-sensitive
        _movie("Q5", "tt5", director=None),
        _movie("Q6", "tt6", director=()),
        _movie("Q7", "tt7", director=("null", "D1")),
        _movie("Q8", "tt8", director=("D1", "D1")),
        _movie("Q9", "tt9", director=("D1", None)),
        _movie("Q10", "tt10", cast=()),
        _movie("Q11", "tt11", date="unknown"),  # kept, with a null year
    ]
    ids = [f"tt{i}" for i in range(1, 12)]
    facts = _facts(spark, movies, [_rating(f"m/{i}", i) for i in ids], [_award(i) for i in ids])
    kept = sorted(r.wikidata_id for r in facts.collect())
    assert kept == sorted(["Q3", "Q4", "Q8", "Q9", "Q11"])
    years = {r.wikidata_id: r.release_year for r in facts.collect()}
    assert years["Q11"] is None and years["Q3"] == 2015
    credits = directors.director_credits(facts).collect()
    per_film = {}
    for c in credits:
        per_film.setdefault(c.wikidata_id, []).append(c.director_id)
    assert per_film["Q8"] == ["D1", "D1"]
    assert per_film["Q9"] == ["D1"]


def test_rating_ranges(spark):
    cases = [
        ("tt1", dict(ap=100)),        # raw percent 100 is kept
        ("tt2", dict(ap=150)),        # and so is 150
        ("tt3", dict(aa=-1.0)),       # negative average dropped
        ("tt4", dict(ca=100.0)),      # raw average 100 dropped
        ("tt5", dict(ca=math.nan)),   # NaN dropped
        ("tt6", dict(cp=None)),       # null dropped
        ("tt7", dict(ap=-1)),
        ("tt8", dict(ca=99.99999999999999)),  # just under 100: kept
        ("tt9", dict(cp=9999)),               # 99.99 after rescaling: kept
        ("tt10", dict(cp=10000)),             # exactly 100 after rescaling: dropped
        ("tt11", dict(aa=-0.0)),              # negative zero is not below 0: kept
    ]
    movies = [_movie(f"Q{i}", imdb) for i, (imdb, _) in enumerate(cases)]
    ratings = [_rating(f"m/{imdb}", imdb, **kw) for imdb, kw in cases]
    facts = _facts(spark, movies, ratings, [_award(imdb) for imdb, _ in cases])
    assert sorted(r.imdb_id for r in facts.collect()) == ["tt1", "tt11", "tt2", "tt8", "tt9"]


def test_null_award_text_gives_zero_counts(spark):
    facts = _facts(spark, [_movie("Q1", "tt1")], [_rating("m/1", "tt1")], [_award("tt1", None)])
    r = facts.first()
    assert (r.awards, r.nominations, r.wins, r.oscar_nominations, r.oscar_wins) == (None, 0, 0, 0, 0)


def test_filter_rejections_counts_each_rule(spark):
    movies = [_movie("Q1", "tt1", label=None, director=()), _movie("Q2", "tt2"), _movie("Q3", "tt3")]
    ratings = [_rating("m/1", "tt1"), _rating("m/2", "tt2", ca=math.nan)]
    awards = [_award("tt1"), _award("tt2"), _award("tt3")]
    m = spark.createDataFrame(movies, schemas.MOVIES)
    r = spark.createDataFrame(ratings, schemas.RATINGS)
    a = spark.createDataFrame(awards, schemas.AWARDS)
    got = {row.rule: row.n_failing for row in prepare.filter_rejections(m, r, a).collect()}
    assert got["label"] == 1 and got["director"] == 1
    # tt3 has no ratings: every score rule fails for it; tt2 fails the critic average only.
    assert got["critic_average"] == 2 and got["audience_average"] == 1
    assert got["any"] == 3


def test_movie_facts_plan_has_no_python_and_prunes_columns(spark, sf0001):
    from reelstats.plans import jobs

    df = jobs.director_profile(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    ratings_scan = [line for line in plan.splitlines() if "ratings" in line and "ReadSchema" in line]
    for line in ratings_scan:
        assert "fetched_at" not in line.split("ReadSchema")[1]


def test_source_profile_counts_copies_with_nulls_and_nan(spark):
    from reelstats.operators import crawl

    # Made-up crawl rows: two exact copies with NaN and null fields, one re-fetch, one null key.
    rows = [
        _rating("m/a", None, aa=math.nan, cp=None),
        _rating("m/a", None, aa=math.nan, cp=None),
        _rating("m/a", "tt1", aa=2.0),
        _rating("m/b", "tt2"),
        (None, "tt3", 1.0, 1, 1, 1.0, 1, _rating("x", "y")[7]),
    ]
    df = spark.createDataFrame(rows, schemas.RATINGS)
    r = crawl.profile_source(df, "ratings", "rotten_tomatoes_id").first()
    assert (r.n_rows, r.n_null_key, r.n_distinct_keys, r.n_repeated_rows, r.n_repeated_keys) == (5, 1, 2, 1, 1)


def test_score_ranges_reach_the_ratings_scan(spark, sf0001):
    from reelstats.plans import jobs

    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = jobs._facts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "critic_percent" in line]
    assert pushed, plan
    assert "LessThanOrEqual(critic_percent,10000)" in pushed[0]
    assert "GreaterThanOrEqual(audience_average,0.0)" in pushed[0]
