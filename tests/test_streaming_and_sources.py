"""Streaming jobs against their batch counterparts, with stops and restarts; file round trips."""

from __future__ import annotations

import os

from compare import diff

from reelstats.operators import crawl, directors, prepare
from reelstats.plans import jobs
from reelstats.sources import files
from reelstats.sources.tables import read_inputs, read_table
from reelstats.streaming import jobs as stream_jobs


def _split_into_files(df, folder, parts):
    """Write the rows as ``parts`` files in their current order, one file per write."""
    from pyspark.sql import functions as F

    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = indexed.agg(F.min("_i"), F.max("_i")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for p in range(parts):
        chunk = indexed.filter((F.col("_i") >= lo + p * step) & (F.col("_i") < lo + (p + 1) * step)).drop("_i")
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{p:03d}"))


def test_ratings_upsert_survives_restart(spark, odd, scratch):
    ratings = read_table(spark, odd, "ratings")
    src = os.path.join(scratch, "src")
    staged = os.path.join(scratch, "staged")
    _split_into_files(ratings, staged, 4)
    os.makedirs(src)
    work = os.path.join(scratch, "work")
    # First run sees two files, one micro-batch each; the second run resumes with the rest.
    for p in ("part000", "part001"):
        os.rename(os.path.join(staged, p), os.path.join(src, p))
    half = stream_jobs.ratings_latest_upsert(spark, src + "/*", work, max_files_per_trigger=1)
    assert diff(half.collect(), crawl.dedupe_ratings(spark.read.parquet(src + "/*")).collect()) == []
    for p in ("part002", "part003"):
        os.rename(os.path.join(staged, p), os.path.join(src, p))
    got = stream_jobs.ratings_latest_upsert(spark, src + "/*", work, max_files_per_trigger=1)
    again = stream_jobs.ratings_latest_upsert(spark, src + "/*", work, max_files_per_trigger=1)
    expected = crawl.dedupe_ratings(ratings)
    assert diff(got.collect(), expected.collect()) == []
    assert diff(again.collect(), expected.collect()) == []


def test_award_counts_stream_appends_each_row_once(spark, odd, scratch):
    awards = read_table(spark, odd, "awards")
    src = os.path.join(scratch, "src")
    _split_into_files(awards, src, 3)
    work = os.path.join(scratch, "work")
    stream_jobs.award_counts_stream(spark, src + "/*", work, max_files_per_trigger=1)
    got = stream_jobs.award_counts_stream(spark, src + "/*", work, max_files_per_trigger=1)
    expected = jobs.award_features(spark, odd)
    assert diff(got.collect(), expected.collect()) == []


def test_incremental_facts_and_profile_equal_batch(spark, odd, scratch):
    t = read_inputs(spark, odd)
    rsrc, asrc = os.path.join(scratch, "r"), os.path.join(scratch, "a")
    _split_into_files(t.ratings, rsrc, 3)
    _split_into_files(t.awards, asrc, 2)
    facts = stream_jobs.movie_facts_incremental(spark, t.movies, rsrc + "/*", asrc + "/*", os.path.join(scratch, "f"), 1)
    batch = prepare.movie_facts(t.movies, t.ratings, t.awards).select(*facts.columns)
    assert diff(facts.collect(), batch.collect()) == []
    profile = stream_jobs.director_profile_stream(spark, t.movies, rsrc + "/*", asrc + "/*", os.path.join(scratch, "p"), 1)
    expected = directors.director_profile(directors.director_credits(prepare.movie_facts(t.movies, t.ratings, t.awards)))
    assert diff(profile.collect(), expected.collect()) == []


def test_profile_stream_keeps_only_what_it_averages(spark, scratch):
    import datetime

    from reelstats import schemas

    # Made-up films and crawl rows: one film without an id, one listed twice, one without award text.
    day = datetime.datetime(2017, 3, 1)
    films = [("Q1", "tt1", ["a", None, "a"]), ("Q2", "tt2", ["a", "b"]), ("Q2", "tt2", ["b"]), ("Q3", None, ["c"])]
    movies = spark.createDataFrame(
        [(q, "x", tt, None, "x", "2001-01-01", people, ["z"], *[None] * 5) for q, tt, people in films], schemas.MOVIES
    )
    ratings = [("m/1", "tt1", 2.0, 50, 1, 4.0, 50, day), ("m/2", "tt2", 5.0, 50, 1, 1.0, 50, day), ("m/3", None, 1.0, 1, 1, 1.0, 1, day)]
    awards = [("tt1", "Won 2 Oscars. Another 3 wins & 5 nominations.", None, None, day), ("tt2", None, None, None, day), (None, "3 wins", None, None, day)]
    spark.createDataFrame(ratings, schemas.RATINGS).coalesce(1).write.parquet(f"{scratch}/r/0")
    spark.createDataFrame(awards, schemas.AWARDS).coalesce(1).write.parquet(f"{scratch}/a/0")
    profile = stream_jobs.director_profile_stream(spark, movies, f"{scratch}/r/*", f"{scratch}/a/*", f"{scratch}/w")
    found = {r.director_id: [round(x, 9) for x in r[1:]] for r in profile.collect()}
    assert found == {"a": [0.3, 0.3, 3.333333333, 2.0, 1.333333333, 0.0], "b": [0.5, 0.1, 0.0, 0.0, 0.0, 0.0]}
    state = spark.read.format("statestore").option("path", f"{scratch}/w/checkpoint")
    kept = {side: set(state.option("joinSide", side).load().schema["value"].dataType.names) for side in ("left", "right")}
    assert kept["left"] - {"matched"} == {"r_imdb_id", "director", "audience_average", "critic_average"}
    assert kept["right"] - {"matched"} == {"imdb_id", "nominations", "wins", "oscar_nominations", "oscar_wins"}


def test_daily_counts_accept_late_rows(spark, scratch):
    import datetime

    from reelstats import schemas

    # Made-up crawl rows: three pages fetched on two days.
    day = datetime.datetime(2017, 3, 1, 12)
    early = [("m/a", "tt1", 1.0, 1, 1, 1.0, 1, day), ("m/b", "tt2", 1.0, 1, 1, 1.0, 1, day)]
    later = [("m/a", "tt1", 1.0, 1, 1, 1.0, 1, day + datetime.timedelta(days=30))]
    # Arrives after rows 30 days newer, for the first day: still counted.
    late = [("m/c", "tt3", 1.0, 1, 1, 1.0, 1, day), ("m/a", "tt1", 1.0, 1, 1, 1.0, 1, day)]
    src = os.path.join(scratch, "src")
    for i, rows in enumerate((early, later, late)):
        spark.createDataFrame(rows, schemas.RATINGS).coalesce(1).write.parquet(os.path.join(src, f"p{i}"))
    got = {r.fetch_day: (r.n_rows, r.n_pages) for r in
           stream_jobs.daily_fetch_counts(spark, src + "/*", os.path.join(scratch, "w"), max_files_per_trigger=1).collect()}
    assert got[datetime.date(2017, 3, 1)] == (4, 3)
    assert got[datetime.date(2017, 3, 31)] == (1, 1)


def test_repeated_batch_is_merged_once(spark, scratch):
    def add(current, batch):
        return current.unionByName(batch).groupBy().sum("n").toDF("n")

    for batch_id, n in ((0, 1), (1, 10), (1, 10), (2, 100), (2, 100)):
        stream_jobs.merge_batch(scratch, "n bigint", spark.createDataFrame([(n,)], "n bigint"), batch_id, add)
        got = stream_jobs.read_version(spark, scratch, "n bigint")[0].collect()
        assert [r.n for r in got] == [[1, 11, 111][batch_id]]


def test_daily_counts_close_old_days(spark, scratch):
    import datetime

    from reelstats import schemas

    # Made-up fetches of two pages, 100 days apart per file.
    src, days = os.path.join(scratch, "src"), [datetime.datetime(2017, 1, 1) + datetime.timedelta(days=100 * i) for i in range(3)]
    for i, day in enumerate(days):
        rows = [(page, "tt1", 1.0, 1, 1, 1.0, 1, day) for page in ("m/a", "m/b", "m/b")]
        spark.createDataFrame(rows, schemas.RATINGS).coalesce(1).write.parquet(os.path.join(src, f"p{i}"))
    work = os.path.join(scratch, "w")
    got = stream_jobs.daily_fetch_counts(spark, src + "/*", work, max_files_per_trigger=1).collect()
    assert sorted((r.fetch_day, r.n_rows, r.n_pages) for r in got) == [(d.date(), 3, 2) for d in days]
    pages, _ = stream_jobs.read_version(spark, os.path.join(work, "pages"), stream_jobs.PAGE_COUNTS)
    assert pages.filter("fetch_day = '2017-01-01'").count() == 1


def test_json_round_trip(spark, odd, scratch):
    movies = read_table(spark, odd, "movies")
    path = os.path.join(scratch, "movies_json")
    files.write_json_lines(movies, path)
    assert any(name.endswith(".gz") for name in os.listdir(path))
    back = files.read_json_lines(spark, path, movies.schema)
    assert diff(back.collect(), movies.collect()) == []


def test_headerless_csv_reads_as_text(spark, odd, scratch):
    awards = read_table(spark, odd, "awards")
    path = os.path.join(scratch, "awards_csv")
    files.write_headerless_csv(awards, path)
    back = files.read_headerless_csv(spark, path)
    assert back.columns == ["_c0", "_c1", "_c2", "_c3", "_c4"]
    assert all(f.dataType.simpleString() == "string" for f in back.schema.fields)
    from pyspark.sql import functions as F

    want = awards.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("imdb_id", "omdb_awards", "omdb_genres", "omdb_plot")])
    assert diff(back.select("_c0", "_c1", "_c2", "_c3").collect(), want.collect()) == []


def test_sink_csv_round_trip_and_overwrite(spark, sf0001):
    first = jobs.sink_csv(spark, sf0001).collect()
    second = jobs.sink_csv(spark, sf0001).collect()
    expected = jobs.director_profile(spark, sf0001).collect()
    assert diff(first, expected, digits=12) == [] and diff(second, expected, digits=12) == []


def test_full_analysis_run_replaces_outputs(spark, sf0001):
    a = {r.output: r.n_rows for r in jobs.full_analysis_run(spark, sf0001).collect()}
    b = {r.output: r.n_rows for r in jobs.full_analysis_run(spark, sf0001).collect()}
    assert a == b
    assert a["movie_facts"] == jobs.movie_facts(spark, sf0001).count()
    assert a["train"] + a["test"] <= a["movie_facts"]
    assert a["prediction_table"] == a["test"]


def test_streams_over_an_empty_folder(spark, scratch):
    from reelstats import schemas

    src = os.path.join(scratch, "src")
    os.makedirs(src)
    movies = spark.createDataFrame([], schemas.MOVIES)
    assert stream_jobs.ratings_latest_upsert(spark, src, os.path.join(scratch, "a")).count() == 0
    assert stream_jobs.award_counts_stream(spark, src, os.path.join(scratch, "b")).count() == 0
    assert stream_jobs.daily_fetch_counts(spark, src, os.path.join(scratch, "c")).count() == 0
    assert stream_jobs.director_profile_stream(spark, movies, src, src, os.path.join(scratch, "d")).count() == 0


def test_a_small_batch_leaves_most_files_unchanged(spark, scratch):
    from pathlib import Path

    def upsert(current, batch):
        return current.unionByName(batch).groupBy("k").max("v").toDF("k", "v")

    def files_now():
        return {path: path.stat().st_mtime_ns for path in Path(scratch).rglob("*.parquet")}

    schema, rows = "k long, v long", {k: 0 for k in range(2000)}
    stream_jobs.merge_batch(scratch, schema, spark.createDataFrame(list(rows.items()), schema), 0, upsert, "k")
    before = files_now()
    for batch_id, changed in ((1, {5: 1, 3000: 1}), (2, {5: 2}), (2, {5: 2}), (3, {})):
        stream_jobs.merge_batch(scratch, schema, spark.createDataFrame(list(changed.items()), schema), batch_id, upsert, "k")
        rows |= changed
        assert dict(stream_jobs.read_version(spark, scratch, schema)[0].collect()) == rows
    after = files_now()
    assert sum(after.get(path) == time for path, time in before.items()) >= len(before) - 2
    emptied = stream_jobs.merge_batch(scratch, schema, spark.createDataFrame([(5, 3)], schema), 4, lambda _, batch: batch.limit(0), "k")
    left = {row.k for row in stream_jobs.read_version(spark, scratch, schema)[0].collect()}
    gone = spark.createDataFrame(list(rows.items()), schema).filter(stream_jobs.bucket_of("k").isin(emptied)).collect()
    assert left == set(rows) - {row.k for row in gone} and 5 not in left
