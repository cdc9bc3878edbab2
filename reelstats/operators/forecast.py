"""Forecast critic scores of later films from the earlier record of the people who made them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.prepare import PLACEHOLDER
from reelstats.session import materialize

RECORDS = ("director_record", "cast_record")


def critic_score_forecast(facts: DataFrame, cutoff: int = 2016) -> DataFrame:
    """Forecast of critic_average for films from ``cutoff`` on, by least squares over earlier films.

    The two inputs are the mean critic scores of all credits that the
    film's directors, and its cast, had in earlier years.  Where nobody has
    an earlier credit the record stays null in the result and the model
    takes the training films' mean score.  Without training films every
    prediction is null.
    """
    films = materialize(
        facts.filter(F.col("release_year").isNotNull()).select(
            F.monotonically_increasing_id().alias("row_id"),
            "wikidata_id", "release_year", "director", "cast_member", "critic_average",
        )
    )
    directors = F.filter("director", lambda p: p.isNotNull())
    cast = F.filter("cast_member", lambda p: p.isNotNull() & (p != PLACEHOLDER))
    rated = (
        films.select("row_id", "wikidata_id", "release_year", "critic_average")
        .join(earlier_record(films, directors, RECORDS[0]), "row_id", "left")
        .join(earlier_record(films, cast, RECORDS[1]), "row_id", "left")
    )
    rated = materialize(rated)
    train, test = rated.filter(F.col("release_year") < cutoff), rated.filter(F.col("release_year") >= cutoff)
    return test.select(
        "wikidata_id",
        "release_year",
        *RECORDS,
        F.col("critic_average").alias("truth"),
        fitted_score(train).alias("prediction"),
    )


def earlier_record(films: DataFrame, people: Column, name: str) -> DataFrame:
    """Per film row, the mean critic score over its people's credits of earlier years; rows without any are left out.

    Credits are summed per person and year, so running totals go over a
    person's years, not credits, and every film finds its people's totals by
    person and year.  A person listed twice has two credits but is looked up once.
    """
    key = ["person", "release_year"]
    before = Window.partitionBy("person").orderBy("release_year").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        films.select(F.explode(people).alias("person"), "release_year", "critic_average")
        .groupBy(*key)
        .agg(F.sum("critic_average").alias("score"), F.count(F.lit(1)).alias("n"))
        .select(*key, F.sum("score").over(before).alias("score"), F.sum("n").over(before).alias("n"))
        .filter(F.col("n").isNotNull())
    )
    listed = films.select("row_id", "release_year", F.explode(F.array_distinct(people)).alias("person"))
    return listed.join(totals, key).groupBy("row_id").agg((F.sum("score") / F.sum("n")).alias(name))


def fitted_score(train: DataFrame) -> Column:
    """The least-squares plane through the training rows as a column over both records.

    One aggregation gives means and covariances; only these reach the
    driver.  The pseudo-inverse also solves records that are constant or
    equal to each other.
    """
    mean = train.agg(F.avg("critic_average")).first()[0]
    if mean is None:
        return F.lit(None).cast("double")
    x = [F.coalesce(F.col(r), F.lit(mean)) for r in RECORDS]
    y = F.col("critic_average")
    sums = train.agg(
        *[F.avg(a) for a in x], *[F.covar_pop(a, b) for a in x for b in x], *[F.covar_pop(a, y) for a in x]
    ).first()
    centre, spread, shared = np.array(sums[:2]), np.array(sums[2:6]).reshape(2, 2), np.array(sums[6:])
    slopes = np.linalg.pinv(spread, rcond=1e-12, hermitian=True) @ shared
    return sum((F.lit(float(b)) * a for a, b in zip(x, slopes)), F.lit(float(mean - slopes @ centre)))
