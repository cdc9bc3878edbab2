"""Oscar winners against the films most like them, and how certain their score difference is."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.stats import SCORE_METRICS, grid, student_t_two_sided_p, unpivot_metrics

#: Resamples in all, and those that one task draws.
RESAMPLES, TASK_RESAMPLES = 4000, 250
#: Genres up to which a film's set is looked up by its parts; their number doubles with every genre.
FEW_GENRES = 8


def scored_films(facts: DataFrame) -> DataFrame:
    """One row per film with a release year: genres (distinct, sorted), mean scores and whether any of its rows won an Oscar."""
    genres = F.sort_array(F.array_distinct(F.filter(F.coalesce("genre", F.array().cast("array<string>")), lambda g: g.isNotNull())))
    return facts.where(F.col("release_year").isNotNull()).groupBy("wikidata_id").agg(
        F.min("release_year").alias("release_year"),
        F.min(genres).alias("genres"),
        (F.max("oscar_wins") > 0).alias("winner"),
        *[F.avg(m).alias(m) for m in SCORE_METRICS],
    )


def genre_parts(genres: str) -> Column:
    """Every choice of one genre or more from a sorted set, in its order."""
    choices = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(genres)).cast("int") - 1)
    return F.transform(choices, lambda c: F.filter(genres, lambda g, i: F.getbit(c, i) == 1))


def greatest_overlaps(pairs: DataFrame) -> DataFrame:
    """The rows of each winner's year and genres that tie for the greatest overlap."""
    most = F.max("overlap").over(Window.partitionBy("release_year", "genres"))
    return pairs.withColumn("most", most).where("overlap = most").drop("most")


def similar_by_parts(winners: DataFrame, others: DataFrame) -> DataFrame:
    """The most similar sets among those of up to ``FEW_GENRES`` genres, found by the genres that they share.

    Of all sets that hold a part of a winner's genres the smallest overlap most.  So a winner reads one size for each
    of its parts, and only the sets behind the best parts are fetched: these share just that part, or a larger
    one would be better.
    """
    few = lambda df, name: df.where(F.size(name).between(1, FEW_GENRES)).select("*", F.explode(genre_parts(name)).alias("part"))
    offered = few(others, "similar_genres").withColumn("size", F.size("similar_genres"))
    smallest = offered.groupBy("release_year", "part").agg(F.min("size").alias("size"))
    overlap = F.size("part") / (F.size("genres") + F.col("size") - F.size("part"))
    best = greatest_overlaps(few(winners, "genres").join(smallest, ["release_year", "part"]).withColumn("overlap", overlap))
    return best.join(offered, ["release_year", "part", "size"]).select("release_year", "genres", "similar_genres", "overlap")


def similar_by_genre(winners: DataFrame, others: DataFrame) -> DataFrame:
    """The overlap of all sets that share a genre where one of them has more than ``FEW_GENRES``."""
    each = lambda df, name: df.select("*", F.explode(name).alias("genre"))
    many = lambda df, name: df.where(F.size(name) > FEW_GENRES)
    year = ["release_year", "genre"]
    met = each(many(winners, "genres"), "genres").join(each(others, "similar_genres"), year)
    met = met.unionByName(each(winners.where(F.size("genres") <= FEW_GENRES), "genres").join(each(many(others, "similar_genres"), "similar_genres"), year))
    counted = met.groupBy("release_year", "genres", "similar_genres").agg(F.count(F.lit(1)).alias("shared"))
    either = F.size("genres") + F.size("similar_genres") - F.col("shared")
    return counted.withColumn("overlap", F.col("shared") / either).drop("shared")


def similar_genre_sets(films: DataFrame) -> DataFrame:
    """(release_year, genres, similar_genres, overlap): for each winner's genres, those of other films of the year that overlap most.

    Overlap is shared genres by genres in either.  Sets are compared instead of films, so a year's most common
    genres cost no more than their distinct combinations; all sets that tie for the greatest overlap are kept.
    """
    winners = films.where("winner").select("release_year", "genres").distinct()
    others = films.where("not winner").select("release_year", F.col("genres").alias("similar_genres")).distinct()
    return greatest_overlaps(similar_by_parts(winners, others).unionByName(similar_by_genre(winners, others)))


def winner_matches(films: DataFrame, sets: DataFrame) -> DataFrame:
    """Every winner with its similar films: their number, the overlap, their genre sets and the mean scores of both sides."""
    others = films.where("not winner").groupBy("release_year", F.col("genres").alias("similar_genres")).agg(
        F.count(F.lit(1)).alias("films"), *[F.sum(m).alias(m) for m in SCORE_METRICS]
    )
    similar = sets.join(others, ["release_year", "similar_genres"]).groupBy("release_year", "genres").agg(
        F.sum("films").alias("n_similar"),
        F.max("overlap").alias("overlap"),
        F.sort_array(F.collect_list("similar_genres")).alias("similar_genres"),
        *[(F.sum(m) / F.sum("films")).alias(f"similar_{m}") for m in SCORE_METRICS],
    )
    return films.where("winner").drop("winner").join(similar, ["release_year", "genres"], "left")


def paired_test(matches: DataFrame) -> DataFrame:
    """Per score, winners against the mean of their similar films, by a paired t test."""
    values = [v for m in SCORE_METRICS for v in (F.lit(m), F.col(m), F.col(f"similar_{m}"))]
    long = matches.select(F.stack(F.lit(len(SCORE_METRICS)), *values).alias("metric", "own", "similar"))
    matched = lambda c: F.when(F.col("similar").isNotNull(), c)
    apart = F.col("own") - F.col("similar")
    sums = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_winners"),
        F.count("similar").alias("n_matched"),
        F.avg(matched(F.col("own"))).alias("mean_winners"),
        F.avg("similar").alias("mean_similar"),
        F.avg(apart).alias("apart"),
        F.stddev_samp(apart).alias("spread"),
        F.max(F.abs(apart)).alias("largest"),
    )
    testable = (F.col("n_matched") >= 2) & (F.col("spread") > 1e-12 * F.greatest("largest", F.lit(1.0)))
    found = grid(matches, [("metric", list(SCORE_METRICS))]).join(sums, "metric", "left")
    found = found.withColumn("t", F.when(testable, F.col("apart") / (F.col("spread") / F.sqrt("n_matched"))))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    p_value = student_t_two_sided_p(F.col("t"), (F.col("n_matched") - 1).cast("double"))
    return found.select("metric", count("n_winners"), count("n_matched"), "mean_winners", "mean_similar", "t", p_value.alias("p_value"))


def winner_difference_intervals(facts: DataFrame) -> DataFrame:
    """Per score, winners' mean less that of other films, with a 95 % bootstrap interval that resamples whole films.

    Films that add the same rows and sums to both sides are interchangeable, so a resample draws how often each
    such record occurs, from a multinomial distribution, instead of film by film.  Draws depend on the records
    alone: a rerun gives the same interval.  Resamples that lack a side are left out; without one in the data
    all three values are null.
    """
    won = F.col("oscar_wins") > 0
    long = unpivot_metrics(facts.withColumn("won", won), SCORE_METRICS, ["wikidata_id", "won"])
    side = lambda which, c: F.sum(F.when(F.col("won") == which, c).otherwise(0))
    films = long.groupBy("metric", "wikidata_id").agg(
        side(True, 1).alias("winner_rows"), side(False, 1).alias("other_rows"),
        # Rounded, so that the order in which a film's rows were added doesn't make it a record of its own.
        F.round(side(True, F.col("value")), 9).alias("winner_sum"), F.round(side(False, F.col("value")), 9).alias("other_sum"),
    )
    record = ["winner_rows", "other_rows", "winner_sum", "other_sum"]
    records = films.groupBy("metric", *record).agg(F.count(F.lit(1)).alias("films"))
    parts = F.explode(F.sequence(F.lit(1), F.lit(RESAMPLES // TASK_RESAMPLES))).alias("part")

    def resample(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in record])
        films, values = table["films"].to_numpy(), np.column_stack([table[c].to_numpy().astype(float) for c in record])
        rng = np.random.default_rng([SCORE_METRICS.index(key[0].as_py()), key[1].as_py()])
        sums = np.zeros((TASK_RESAMPLES, len(record)))
        draws, left = np.full(TASK_RESAMPLES, films.sum()), films.sum()
        for count, row in zip(films, values, strict=True):
            drawn = rng.binomial(draws, min(1.0, count / left))
            sums += drawn[:, None] * row
            draws, left = draws - drawn, left - count
        whole = sums[(sums[:, 0] > 0) & (sums[:, 1] > 0)]
        return pa.table({"metric": pa.array([key[0].as_py()] * len(whole), type=pa.string()), "apart": whole[:, 2] / whole[:, 0] - whole[:, 3] / whole[:, 1]})

    drawn = records.select("*", parts).groupBy("metric", "part").applyInArrow(resample, "metric string, apart double")
    limits = drawn.groupBy("metric").agg(F.percentile("apart", F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
    total = lambda s: F.sum(F.col("films") * F.col(f"{s}_sum").cast("decimal(18,9)")).cast("double")
    means = records.groupBy("metric").agg(
        F.sum("films").alias("n_films"),
        *[F.try_divide(total(s), F.sum(F.col("films") * F.col(f"{s}_rows")).cast("double")).alias(s) for s in ("winner", "other")],
    )
    full = grid(facts, [("metric", list(SCORE_METRICS))]).join(means, "metric", "left").join(limits, "metric", "left")
    return full.select(
        "metric", F.coalesce("n_films", F.lit(0)).cast("bigint").alias("n_films"), (F.col("winner") - F.col("other")).alias("difference"),
        F.col("limits")[0].alias("low"), F.col("limits")[1].alias("high"),
    )
