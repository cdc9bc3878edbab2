"""Group summaries of clean films: by genre label, country, release year and cast member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.prepare import PLACEHOLDER


def _rating_summary_aggs(extra: list[Column] | None = None) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("wikidata_id").alias("n_films"),
        F.avg("audience_average").alias("mean_audience_average"),
        F.avg("critic_average").alias("mean_critic_average"),
        F.count_if(F.col("oscar_wins") > 0).alias("n_oscar_winner_rows"),
    ]
    return aggs + (extra or [])


def genre_rating_summary(labelled: DataFrame) -> DataFrame:
    """Ratings and Oscar success per normalized genre label.

    ``labelled`` holds each clean row once per distinct label of its film.
    """
    return labelled.groupBy("genre_label").agg(*_rating_summary_aggs())


def country_rating_summary(facts: DataFrame) -> DataFrame:
    """Ratings and Oscar success per country of origin; null countries form one group.

    One country can hold a large share of all films; the aggregation is
    partial per task before the shuffle, so the hot key costs one row per
    task.  Distinct films are counted through an expand on (country, film),
    which also aggregates map-side.
    """
    return facts.groupBy("country_of_origin").agg(*_rating_summary_aggs())


def release_year_summary(facts: DataFrame) -> DataFrame:
    """Ratings and Oscar success per release year; null years form one group."""
    return facts.groupBy("release_year").agg(
        *_rating_summary_aggs([F.count_if(F.col("oscar_nominations") > 0).alias("n_oscar_nominee_rows")])
    )


def cast_profile(facts: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Per cast member: credits, distinct films and mean scores and Oscar wins over credits.

    A credit is a non-null, non-placeholder element of ``cast_member``;
    repeated elements are repeated credits.
    """
    credits = facts.select(
        F.explode("cast_member").alias("cast_id"), "wikidata_id", "audience_average", "critic_average", "oscar_wins"
    ).filter(F.col("cast_id").isNotNull() & (F.col("cast_id") != placeholder))
    return credits.groupBy("cast_id").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.countDistinct("wikidata_id").alias("n_films"),
        F.avg("audience_average").alias("avg_audience_average"),
        F.avg("critic_average").alias("avg_critic_average"),
        F.avg("oscar_wins").alias("avg_oscar_wins"),
    )


def cast_director_pairs(facts: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Per director and cast member: the distinct clean films they share and the mean scores over their rows.

    A row counts once per pair, even if it lists a person repeatedly; null
    and placeholder elements form no pair.  A film is far smaller than its
    pairs, so rows are first summed per film and films brought together by
    id.  Each task then marks a film's pairs once, and only sums per pair
    are left to shuffle.
    """

    def people(name: str) -> Column:
        return F.array_distinct(F.filter(name, lambda p: p.isNotNull() & (p != placeholder)))

    scores = ("audience_average", "critic_average")
    # The joins leave clean films partitioned by imdb id, so with it as a key the rows are summed where they are.
    keys = [c for c in ("imdb_id", "wikidata_id") if c in facts.columns]
    # Rows with and without a score stay apart, so one count serves both scores.
    known = [F.col(c).isNotNull() for c in scores]
    films = facts.groupBy(*keys, people("director").alias("directors"), people("cast_member").alias("cast"), *known).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in scores]
    )
    # All partitions are kept: adaptive execution would merge them by the size of films, before these grow into pairs.
    by_film = films.repartition(int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "wikidata_id")
    led = by_film.select(F.explode("directors").alias("director_id"), "cast", "wikidata_id", "n", *scores)
    pairs = led.select("director_id", F.explode("cast").alias("cast_id"), "wikidata_id", "n", *scores)
    same_film = Window.partitionBy("wikidata_id", "director_id", "cast_id").orderBy("wikidata_id")
    return pairs.withColumn("nth", F.row_number().over(same_film)).groupBy("director_id", "cast_id").agg(
        F.count_if((F.col("nth") == 1) & F.col("wikidata_id").isNotNull()).alias("n_films"),
        *[(F.sum(c) / F.sum(F.when(F.col(c).isNotNull(), F.col("n")))).alias(f"avg_{c}") for c in scores],
    )
