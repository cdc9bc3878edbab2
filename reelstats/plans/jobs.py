"""Jobs that read the four raw inputs from a folder and return one result each.

Every job takes ``(spark, folder)``, where the folder holds
``movies.parquet``, ``ratings.parquet``, ``awards.parquet`` and
``genres.parquet``, and returns a lazy DataFrame; the caller decides when
and where to run it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import awards as award_fn
from reelstats.functions import dates, nested
from reelstats.operators import cohorts, crawl, directors, distributions, genres, prepare, stats, summaries
from reelstats.sources import read_inputs, read_table


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_inputs(spark, folder)
    return prepare.movie_facts(t.movies, t.ratings, t.awards)


def _credits(spark: SparkSession, folder: str) -> DataFrame:
    return directors.director_credits(_facts(spark, folder))


def _labelled_facts(spark: SparkSession, folder: str) -> DataFrame:
    return genres.with_genre_label(_facts(spark, folder), read_table(spark, folder, "genres"))


# ---------------------------------------------------------------- clean films


def _written(spark: SparkSession, job: str, folder: str, df: DataFrame) -> DataFrame:
    """Write a result table to its place in the shared folder, replacing an earlier one, and read it back."""
    import os

    path = os.path.join(_work_dir(spark, job, folder), "table")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def movie_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The clean film table, written to the shared folder for other jobs."""
    return _written(spark, "movie_facts", folder, _facts(spark, folder))


def director_credits(spark: SparkSession, folder: str) -> DataFrame:
    return _credits(spark, folder)


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    return directors.director_profile(_credits(spark, folder))


def director_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The director profile table, written to the shared folder for other jobs."""
    return _written(spark, "director_profile", folder, _profile(spark, folder))


def join_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = read_inputs(spark, folder)
    return prepare.join_ratings(t.movies, t.ratings)


def join_awards(spark: SparkSession, folder: str) -> DataFrame:
    t = read_inputs(spark, folder)
    return prepare.join_awards(prepare.join_ratings(t.movies, t.ratings), t.awards)


def join_director_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return directors.join_director_metrics(_credits(spark, folder))


def join_genre_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = read_inputs(spark, folder)
    return genres.join_genre_labels(t.movies, t.genres)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.project_columns(read_table(spark, folder, "ratings"))


def rescale_ratings(spark: SparkSession, folder: str) -> DataFrame:
    r = read_table(spark, folder, "ratings")
    return prepare.rescale_ratings(r).select(
        "rotten_tomatoes_id", "imdb_id", "fetched_at", "audience_average", "audience_percent",
        "audience_ratings", "critic_average", "critic_percent",
    )


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return directors.drop_incomplete_rows(_credits(spark, folder))


def filter_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    m = read_table(spark, folder, "movies")
    return prepare.filter_required_fields(m).select("wikidata_id", "label", "enwiki_title", "publication_date")


def filter_required_arrays(spark: SparkSession, folder: str) -> DataFrame:
    m = read_table(spark, folder, "movies")
    return prepare.filter_required_arrays(m).select("wikidata_id", "director", "cast_member")


def filter_rating_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.filter_rating_ranges(rescale_ratings(spark, folder))


def filter_rejections(spark: SparkSession, folder: str) -> DataFrame:
    t = read_inputs(spark, folder)
    return prepare.filter_rejections(t.movies, t.ratings, t.awards)


# ---------------------------------------------------------------- cohorts


def split_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.split_by_year(_facts(spark, folder))


def win_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_sizes(_facts(spark, folder), cohorts.win_cohorts())


def oscar_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_sizes(_facts(spark, folder), cohorts.oscar_cohorts())


def nominee_winner_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_sizes(_facts(spark, folder), cohorts.nominee_winner_cohorts())


def general_award_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_sizes(_facts(spark, folder), cohorts.general_award_cohorts())


def director_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return directors.director_cohorts(_profile(spark, folder))


# ---------------------------------------------------------------- sources and crawl


def source_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = read_inputs(spark, folder)
    return crawl.source_validation(
        [
            ("movies", t.movies, "wikidata_id"),
            ("ratings", t.ratings, "rotten_tomatoes_id"),
            ("awards", t.awards, "imdb_id"),
            ("genres", t.genres, "wikidata_id"),
        ]
    )


def dedupe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.dedupe_ratings(read_table(spark, folder, "ratings"))


def dedupe_awards(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.dedupe_awards(read_table(spark, folder, "awards"))


# ---------------------------------------------------------------- scalar functions


def release_year(spark: SparkSession, folder: str) -> DataFrame:
    m = read_table(spark, folder, "movies")
    return m.select("wikidata_id", "publication_date", dates.release_year("publication_date").alias("release_year"))


def release_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    m = read_table(spark, folder, "movies")
    return m.select("wikidata_id", "publication_date", dates.release_timestamp("publication_date").alias("release_ts"))


def cast_nested_columns(spark: SparkSession, folder: str) -> DataFrame:
    m = read_table(spark, folder, "movies")
    return m.select(
        "wikidata_id",
        nested.array_as_text("filming_location").alias("filming_location_text"),
        nested.as_text_array("director").alias("director"),
    )


def _award_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "awards").select("imdb_id", "fetched_at", "omdb_awards")


def oscar_wins(spark: SparkSession, folder: str) -> DataFrame:
    return _award_rows(spark, folder).withColumn("oscar_wins", award_fn.oscar_wins())


def award_wins(spark: SparkSession, folder: str) -> DataFrame:
    return _award_rows(spark, folder).withColumn("wins", award_fn.wins())


def award_nominations(spark: SparkSession, folder: str) -> DataFrame:
    return _award_rows(spark, folder).withColumn("nominations", award_fn.nominations())


def oscar_nominations(spark: SparkSession, folder: str) -> DataFrame:
    return _award_rows(spark, folder).withColumn("oscar_nominations", award_fn.oscar_nominations())


def award_features(spark: SparkSession, folder: str) -> DataFrame:
    return _award_rows(spark, folder).withColumns(award_fn.award_count_columns())


def award_wins_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return _award_rows(spark, folder).withColumn("wins", award_fn.wins_with_fallback())


# ---------------------------------------------------------------- statistics


def cohort_means(spark: SparkSession, folder: str) -> DataFrame:
    return stats.cohort_means(_facts(spark, folder))


def regression_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stats.regression_summary(_facts(spark, folder))


def regression_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return stats.regression_by_cohort(_facts(spark, folder), cohorts.win_cohorts())


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ols_fit(_facts(spark, folder))


def ols_predict(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ols_predict(_facts(spark, folder))


def _winner_nominee():
    return [c for c in cohorts.oscar_cohorts() if c[0] in ("winner", "nominee")]


def normality_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.normality_test(_facts(spark, folder), _winner_nominee())


def cohort_t_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.cohort_t_test(_facts(spark, folder))


def column_t_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.column_t_test(_facts(spark, folder))


def oscar_rating_tests(spark: SparkSession, folder: str) -> DataFrame:
    return stats.oscar_rating_tests(_facts(spark, folder))


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.box_summary(_facts(spark, folder), _winner_nominee())


def approx_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.approx_box_summary(_facts(spark, folder), _winner_nominee())


def cohort_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.cohort_histogram(_facts(spark, folder))


def cohort_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.cohort_scatter(_facts(spark, folder))


# ---------------------------------------------------------------- profiles and summaries


def director_critic_means(spark: SparkSession, folder: str) -> DataFrame:
    return directors.director_critic_means(_credits(spark, folder))


def director_filmography(spark: SparkSession, folder: str) -> DataFrame:
    return directors.director_filmography(_credits(spark, folder))


def director_award_record(spark: SparkSession, folder: str) -> DataFrame:
    return directors.director_award_record(_credits(spark, folder))


def director_top_genre(spark: SparkSession, folder: str) -> DataFrame:
    return directors.director_top_genre(_labelled_facts(spark, folder))


def genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.genre_rating_summary(_labelled_facts(spark, folder))


def cast_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.cast_profile(_facts(spark, folder))


def cast_director_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring collaborations of directors and cast members."""
    return summaries.cast_director_pairs(_facts(spark, folder))


def country_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.country_rating_summary(_facts(spark, folder))


def release_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.release_year_summary(_facts(spark, folder))


# ---------------------------------------------------------------- classifiers


def _feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier feature table, checkpointed to the shared folder.

    Every classifier reads it several times (fit aggregates, extent,
    positions, scoring); the checkpoint computes the clean-film pipeline
    once and cuts the lineage, so a lost executor re-reads the files
    instead of re-running the joins.
    """
    from reelstats.operators.features import feature_table
    from reelstats.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return feature_table(_facts(spark, folder)).checkpoint(eager=True)


def _year_split(spark: SparkSession, folder: str):
    from reelstats.operators.features import split_by_year as split

    return split(_feature_rows(spark, folder))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import features

    return features.feature_table(_facts(spark, folder))


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import features

    return features.random_split(features.feature_table(_facts(spark, folder)), seed=42, test_share=0.25)


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import neighbours

    train, test = _year_split(spark, folder)
    return neighbours.knn_classify(train, test, k=40)


def approx_knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import neighbours

    train, test = _year_split(spark, folder)
    return neighbours.knn_classify(train, test, k=40, approximate=True)


def gaussian_nb_classify(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import bayes

    train, test = _year_split(spark, folder)
    return bayes.gaussian_nb_classify(train, test)


def _svm_rows(test: DataFrame, positions: DataFrame) -> DataFrame:
    from reelstats.operators import neighbours
    from reelstats.operators.features import FEATURES, LABEL

    return neighbours.predict_rows(test, positions).select(
        "wikidata_id", *FEATURES, F.col(LABEL).alias("truth"), F.col("prediction").cast("bigint")
    )


def kernel_svm_classify(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import svm

    train, test = _year_split(spark, folder)
    return _svm_rows(test, svm.kernel_svm_positions(train, test, c=10.0, gamma=0.5))


def linear_svm_classify(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import svm

    train, test = _year_split(spark, folder)
    return _svm_rows(test, svm.linear_svm_positions(train, test, c=0.001))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import features

    train, test = _year_split(spark, folder)
    return features.standardize_features(train, test)


def prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import evaluate

    train, test = _year_split(spark, folder)
    return evaluate.prediction_table(train, test)


def model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import evaluate

    train, test = _year_split(spark, folder)
    return evaluate.model_accuracy(train, test)


def misclassified_rows(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import evaluate

    return evaluate.misclassified_rows(knn_classify(spark, folder))


def compare_models_by_year(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import evaluate

    train, test = _year_split(spark, folder)
    return evaluate.compare_models(train, test)


def compare_models_random(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import evaluate, features

    split = features.random_split(_feature_rows(spark, folder), seed=42, test_share=0.25)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    return evaluate.compare_models(train, test)


# ---------------------------------------------------------------- outputs and streams


def _work_dir(spark: SparkSession, job: str, folder: str, layout: int = 2) -> str:
    """A fixed location in the shared folder for one job over one input folder.

    Fixed, so that a rerun finds the previous checkpoint and output and
    resumes or replaces them instead of starting a second copy.  ``layout``
    is that of the job's tables and stream state: outputs in an older layout
    stay untouched, and their jobs begin anew.
    """
    import hashlib
    import os

    from reelstats.session import shared_folder

    tag = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_folder(spark), "reelstats", f"layout-{layout}", job, tag)


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the director profile as CSV with a header line and read it back."""
    import os

    from reelstats.sources.files import read_csv_with_header, write_csv_with_header

    profile = _profile(spark, folder)
    path = os.path.join(_work_dir(spark, "sink_csv", folder), "director_profile")
    write_csv_with_header(profile, path)
    return read_csv_with_header(spark, path, profile.schema)


def export_tables_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Film facts, director credits, training and test films as CSV folders for other tools.

    Returns all four read back, with the columns that they share and the
    credits' director; ``output`` names the folder.
    """
    import os
    from functools import reduce

    from reelstats.session import materialize
    from reelstats.sources.files import read_csv_with_header, write_csv_with_header

    facts = materialize(_facts(spark, folder))
    tables = {
        "movie_facts": facts,
        "director_credits": directors.director_credits(facts),
        "train": facts.filter(F.col("release_year") < 2016),
        "test": facts.filter(F.col("release_year") >= 2016),
    }
    shared = [c for c in facts.columns if c in directors.CREDIT_COLUMNS]
    base = _work_dir(spark, "export_tables_csv", folder)
    parts = []
    for name, table in tables.items():
        write_csv_with_header(table, os.path.join(base, name))
        back = read_csv_with_header(spark, os.path.join(base, name), table.schema)
        director = F.col("director_id") if "director_id" in back.columns else F.lit(None).cast("string")
        parts.append(back.select(F.lit(name).alias("output"), director.alias("director_id"), *shared))
    return reduce(DataFrame.unionByName, parts)


def full_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis from the four Parquet inputs of ``folder``, written to the shared folder."""
    import os

    from reelstats.plans.analysis import run_full_analysis
    from reelstats.sources.tables import table_path

    return run_full_analysis(
        spark,
        table_path(folder, "movies"),
        table_path(folder, "awards"),
        table_path(folder, "ratings"),
        table_path(folder, "genres"),
        os.path.join(_work_dir(spark, "full_analysis_run", folder), "outputs"),
    )


def rating_statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.plans.report import rating_statistics_report as report

    return report(_facts(spark, folder))


def ratings_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.sources.tables import table_stream_path
    from reelstats.streaming import jobs as stream_jobs

    return stream_jobs.ratings_latest_upsert(spark, table_stream_path(folder, "ratings"), _work_dir(spark, "ratings_latest_upsert", folder))


def awards_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.sources.tables import table_stream_path
    from reelstats.streaming import jobs as stream_jobs

    return stream_jobs.awards_latest_upsert(spark, table_stream_path(folder, "awards"), _work_dir(spark, "awards_latest_upsert", folder))


def award_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.sources.tables import table_stream_path
    from reelstats.streaming import jobs as stream_jobs

    return stream_jobs.award_counts_stream(spark, table_stream_path(folder, "awards"), _work_dir(spark, "award_counts_stream", folder))


def movie_facts_incremental(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.sources.tables import table_stream_path
    from reelstats.streaming import jobs as stream_jobs

    return stream_jobs.movie_facts_incremental(
        spark, read_table(spark, folder, "movies"), table_stream_path(folder, "ratings"), table_stream_path(folder, "awards"),
        _work_dir(spark, "movie_facts_incremental", folder),
    )


def director_profile_stream(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.sources.tables import table_stream_path
    from reelstats.streaming import jobs as stream_jobs

    return stream_jobs.director_profile_stream(
        spark, read_table(spark, folder, "movies"), table_stream_path(folder, "ratings"), table_stream_path(folder, "awards"),
        _work_dir(spark, "director_profile_stream", folder, layout=3),
    )


def daily_fetch_counts(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.sources.tables import table_stream_path
    from reelstats.streaming import jobs as stream_jobs

    return stream_jobs.daily_fetch_counts(spark, table_stream_path(folder, "ratings"), _work_dir(spark, "daily_fetch_counts", folder))


# ---------------------------------------------------------------- further analyses


def director_oscar_t_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.director_oscar_t_test(_profile(spark, folder))


def genre_regression(spark: SparkSession, folder: str) -> DataFrame:
    return stats.genre_regression(_labelled_facts(spark, folder))


def director_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    return directors.director_genre_profile(_labelled_facts(spark, folder))


def film_master(spark: SparkSession, folder: str) -> DataFrame:
    t = read_inputs(spark, folder)
    return crawl.film_master(t.movies, t.ratings, t.awards)


def ratings_history(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.ratings_history(read_table(spark, folder, "ratings"))


def critic_score_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import forecast

    return forecast.critic_score_forecast(_facts(spark, folder))


def fill_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    from reelstats.operators import plots

    return plots.fill_missing_genres(crawl.dedupe_awards(read_table(spark, folder, "awards")))


def oscar_counting_effect(spark: SparkSession, folder: str) -> DataFrame:
    return stats.oscar_counting_effect(_facts(spark, folder))


def director_after_first_oscar(spark: SparkSession, folder: str) -> DataFrame:
    return directors.director_after_first_oscar(_credits(spark, folder))


def award_cohort_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.award_cohort_scatter(_facts(spark, folder))


def rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How closely averages track percentages by order alone."""
    from reelstats.operators import ranks

    return ranks.rank_correlation(_facts(spark, folder))


def winners_vs_similar_films(spark: SparkSession, folder: str) -> DataFrame:
    """Oscar winners against non-winners of their year and genres; writes winners and the films like them.

    In the written tables, a winner's similar films are those with its release_year and genres as winner_genres.
    """
    from reelstats.operators import matching

    films = _written(spark, "scored_films", folder, matching.scored_films(_facts(spark, folder)))
    sets = _written(spark, "similar_genre_sets", folder, matching.similar_genre_sets(films))
    others = films.filter("not winner").withColumnRenamed("genres", "similar_genres")
    _written(spark, "similar_films", folder, others.join(sets.withColumnRenamed("genres", "winner_genres"), ["release_year", "similar_genres"]).drop("winner"))
    return matching.paired_test(_written(spark, "winner_matches", folder, matching.winner_matches(films, sets)))


def winner_difference_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """How certain the score difference between Oscar winners and other films is."""
    from reelstats.operators import matching

    return matching.winner_difference_intervals(_facts(spark, folder))


def link_pages_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest film for each ratings page that names none."""
    from reelstats.operators import titles

    return titles.link_pages_by_title(dedupe_ratings(spark, folder), read_table(spark, folder, "movies"))


def oscar_circle_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Directors and cast members by their ties to Oscar-winning films."""
    from reelstats.operators import circles

    return circles.oscar_circle_ranking(_facts(spark, folder))


def ratings_at_award_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetch of award text with the scores known at that moment."""
    return crawl.ratings_at_award_fetch(read_table(spark, folder, "ratings"), read_table(spark, folder, "awards"))


def score_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Jumps of audience and critic percentages, from the ratings crawl as a stream."""
    from reelstats.sources.tables import table_stream_path
    from reelstats.streaming import jobs as stream_jobs

    return stream_jobs.score_change_alerts(spark, table_stream_path(folder, "ratings"), _work_dir(spark, "score_change_alerts", folder))


def predict_oscars_from_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Whether scores alone predict Oscar wins; writes every test row's truth and predictions."""
    from reelstats.operators import evaluate, features

    scores = ["audience_percent", "critic_average", "critic_percent"]
    facts = movie_facts(spark, folder)
    train, test = features.split_by_year(facts.select("wikidata_id", "release_year", *scores, F.col("oscar_wins").cast("bigint").alias(features.LABEL)))
    predicted = _written(spark, "oscars_from_scores", folder, evaluate.predictions_from(train, test, scores, cell=1 / 128))
    return evaluate.winner_scores(predicted, train.count())
