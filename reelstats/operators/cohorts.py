"""Named cohorts of clean film rows and their sizes.

A cohort is a named predicate.  Cohorts may overlap, so membership is
turned into a long form: each row is repeated once per cohort it meets,
with the cohort name in a ``cohort`` column.  Grouping by that column then
computes every cohort in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Cohort = tuple[str, Column]


def _c(name: str) -> Column:
    return F.col(name)


def win_cohorts() -> list[Cohort]:
    """General-award cohorts: no wins, some wins, and some wins plus an Oscar."""
    return [
        ("no_wins", _c("wins") == 0),
        ("some_wins", _c("wins") > 0),
        ("oscar_winners", (_c("wins") > 0) & (_c("oscar_wins") > 0)),
    ]


def oscar_cohorts() -> list[Cohort]:
    """Oscar cohorts.  ``non_winner`` includes nominees; ``neither`` does not."""
    return [
        ("nominee", _c("oscar_nominations") > 0),
        ("winner", _c("oscar_wins") > 0),
        ("neither", (_c("oscar_nominations") == 0) & (_c("oscar_wins") == 0)),
        ("non_winner", _c("oscar_wins") == 0),
    ]


def nominee_winner_cohorts() -> list[Cohort]:
    """No Oscar mention, Oscar nominees, and nominees whose text also names a win."""
    return [
        ("neither", (_c("oscar_nominations") == 0) & (_c("oscar_wins") == 0)),
        ("nominee", _c("oscar_nominations") > 0),
        ("nominee_winner", (_c("oscar_nominations") > 0) & (_c("oscar_wins") > 0)),
    ]


def general_award_cohorts() -> list[Cohort]:
    """No award at all, some nomination, some win."""
    return [
        ("no_award", (_c("wins") == 0) & (_c("nominations") == 0)),
        ("some_nomination", _c("nominations") > 0),
        ("some_win", _c("wins") > 0),
    ]


def scatter_oscar_cohorts() -> list[Cohort]:
    """The Oscar cohorts drawn in the audience-against-critic scatter charts."""
    return [
        ("neither", (_c("oscar_nominations") == 0) & (_c("oscar_wins") == 0)),
        ("nominee", _c("oscar_nominations") > 0),
        ("winner", _c("oscar_wins") > 0),
    ]


def cohort_names(cohorts: Sequence[Cohort]) -> Column:
    """Array of the names of the cohorts a row meets; nulls in a predicate mean 'not met'."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in cohorts]))


def label_cohorts(df: DataFrame, cohorts: Sequence[Cohort], name: str = "cohort") -> DataFrame:
    """Long form: one row per (cohort, member row)."""
    return df.select(F.explode(cohort_names(cohorts)).alias(name), "*")


def cohort_sizes(facts: DataFrame, cohorts: Sequence[Cohort]) -> DataFrame:
    """Per cohort, member rows and distinct films; every cohort appears, empty ones with zeros.

    Rows are first reduced per (cohort, film) with a map-side partial
    aggregate, so a film repeated by the joins is shuffled once per task.
    Cohort sizes are then a single aggregation over per-film counts, and
    the zero-filled output comes from conditional sums over that small
    table, which always yields one row per cohort.
    """
    per_film = (
        label_cohorts(facts, cohorts)
        .groupBy("cohort", "wikidata_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sums = per_film.agg(
        *[
            x
            for i, (name, _) in enumerate(cohorts)
            for x in (
                F.coalesce(F.sum(F.when(F.col("cohort") == name, F.col("n"))), F.lit(0)).alias(f"r{i}"),
                F.count_if((F.col("cohort") == name) & F.col("wikidata_id").isNotNull()).alias(f"f{i}"),
            )
        ]
    )
    stack = F.stack(
        F.lit(len(cohorts)),
        *[x for i, (name, _) in enumerate(cohorts) for x in (F.lit(name), F.col(f"r{i}"), F.col(f"f{i}"))],
    ).alias("cohort", "n_rows", "n_films")
    return sums.select(stack).select(
        "cohort", F.col("n_rows").cast("bigint"), F.col("n_films").cast("bigint")
    )


def split_by_year(facts: DataFrame, cutoff: int = 2016) -> DataFrame:
    """Sizes and year ranges of the train (year < cutoff) and test (year >= cutoff) splits.

    Rows with a null year are in neither split.  Both splits always appear.
    """
    cohorts = [
        ("train", F.col("release_year") < cutoff),
        ("test", F.col("release_year") >= cutoff),
    ]
    labelled = label_cohorts(facts.select("wikidata_id", "release_year"), cohorts, "split")
    per_film = labelled.groupBy("split", "wikidata_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("release_year").alias("lo"),
        F.max("release_year").alias("hi"),
    )
    stats = per_film.agg(
        *[
            x
            for i, (name, _) in enumerate(cohorts)
            for x in (
                F.coalesce(F.sum(F.when(F.col("split") == name, F.col("n"))), F.lit(0)).alias(f"r{i}"),
                F.count_if((F.col("split") == name) & F.col("wikidata_id").isNotNull()).alias(f"f{i}"),
                F.min(F.when(F.col("split") == name, F.col("lo"))).alias(f"lo{i}"),
                F.max(F.when(F.col("split") == name, F.col("hi"))).alias(f"hi{i}"),
            )
        ]
    )
    stack = F.stack(
        F.lit(len(cohorts)),
        *[
            x
            for i, (name, _) in enumerate(cohorts)
            for x in (F.lit(name), F.col(f"r{i}"), F.col(f"f{i}"), F.col(f"lo{i}"), F.col(f"hi{i}"))
        ],
    ).alias("split", "n_rows", "n_films", "min_year", "max_year")
    return stats.select(stack).select(
        "split",
        F.col("n_rows").cast("bigint"),
        F.col("n_films").cast("bigint"),
        F.col("min_year").cast("int"),
        F.col("max_year").cast("int"),
    )
