"""Director credits and per-director profiles.

A credit is one (director, clean film row) pair.  Co-directors each get
full credit, and a film row repeated by the joins counts once per repeat.
Every profile is a single ``groupBy`` whose partial aggregation runs before
the shuffle, so a prolific director costs one partial row per task rather
than one shuffled row per credit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


CREDIT_COLUMNS = (
    "director_id",
    "wikidata_id",
    "imdb_id",
    "label",
    "audience_average",
    "critic_average",
    "audience_percent",
    "critic_percent",
    "awards",
    "release_year",
    "nominations",
    "wins",
    "oscar_nominations",
    "oscar_wins",
)

# Profile measures, in output order, with the credit column each averages.
PROFILE_MEASURES = (
    ("avg_audience_average", "audience_average"),
    ("avg_critic_average", "critic_average"),
    ("avg_nominations", "nominations"),
    ("avg_wins", "wins"),
    ("avg_oscar_wins", "oscar_wins"),
    ("avg_oscar_nominations", "oscar_nominations"),
)

REQUIRED_CREDIT_VALUES = (
    "director_id",
    "label",
    "audience_average",
    "critic_average",
    "audience_percent",
    "critic_percent",
    "release_year",
)


def director_credits(facts: DataFrame) -> DataFrame:
    """One row per non-null director element of every clean film row.

    Repeated elements give repeated credits and element text is kept as is,
    so a later element that reads ``null`` is a credit too.
    """
    carried = [c for c in CREDIT_COLUMNS if c != "director_id"]
    return (
        facts.select(F.explode("director").alias("director_id"), *carried)
        .filter(F.col("director_id").isNotNull())
        .select(*CREDIT_COLUMNS)
    )


def drop_incomplete_rows(credits: DataFrame, required: Sequence[str] = REQUIRED_CREDIT_VALUES) -> DataFrame:
    """Drop credits missing a value the profile and statistics need.

    NaN counts as present and null award text does not drop a row.
    """
    return credits.filter(_all_not_null(required))


def _all_not_null(cols: Sequence[str]):
    pred = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        pred = pred & F.col(c).isNotNull()
    return pred


def director_profile(credits: DataFrame) -> DataFrame:
    """Per director, unweighted means of both averages and all four award counts."""
    return credits.groupBy("director_id").agg(*[F.avg(src).alias(name) for name, src in PROFILE_MEASURES])


def join_director_metrics(credits: DataFrame) -> DataFrame:
    """Six separately aggregated per-director means matched on director id.

    This is the keyed form of placing six grouped results side by side.
    Each input aggregates the same credits by the same key, so after the
    first shuffle the joins find both sides already partitioned by
    ``director_id``; ``director_profile`` computes the same table in one
    aggregation and is the cheaper choice.
    """
    from reelstats.session import materialize

    # Six aggregations read the credits; they are computed once and read back.
    credits = materialize(credits.select("director_id", *[src for _, src in PROFILE_MEASURES]))
    parts = [credits.groupBy("director_id").agg(F.avg(src).alias(name)) for name, src in PROFILE_MEASURES]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "director_id", "inner")
    return out.select("director_id", *[n for n, _ in PROFILE_MEASURES])


def director_cohorts(profile: DataFrame, *carried: str) -> DataFrame:
    """(cohort, director) memberships: nominated, winner, or neither, with any ``carried`` profile columns.

    A director can be both nominated and a winner; the long form comes from
    exploding the names of the cohorts each profile row meets.
    """
    names = F.array_compact(
        F.array(
            F.when(F.col("avg_oscar_nominations") > 0, F.lit("nominated")),
            F.when(F.col("avg_oscar_wins") > 0, F.lit("winner")),
            F.when((F.col("avg_oscar_nominations") == 0) & (F.col("avg_oscar_wins") == 0), F.lit("neither")),
        )
    )
    return profile.select(F.explode(names).alias("cohort"), "director_id", *carried)


def director_critic_means(credits: DataFrame) -> DataFrame:
    """Per director, mean critic average and mean critic percent over all credits."""
    return credits.groupBy("director_id").agg(
        F.avg("critic_average").alias("mean_critic_average"),
        F.avg("critic_percent").alias("mean_critic_percent"),
    )


def director_filmography(credits: DataFrame) -> DataFrame:
    """Per director, aligned lists of titles and scores ordered by title, then scores.

    One sorted array of structs keeps the three lists aligned.  The lists
    hold one entry per credit, so their size is the director's credit
    count: this table is a report of filmographies, and a director with an
    extreme number of credits makes an equally long row.
    """
    entry = F.struct(
        F.col("label").alias("t"), F.col("audience_average").alias("a"), F.col("critic_average").alias("c")
    )
    grouped = credits.groupBy("director_id").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.array_sort(F.collect_list(entry)).alias("films"),
        F.avg("audience_average").alias("mean_audience_average"),
        F.avg("critic_average").alias("mean_critic_average"),
    )
    return grouped.select(
        "director_id",
        "n_credits",
        F.col("films.t").alias("titles"),
        F.col("films.a").alias("audience_averages"),
        F.col("films.c").alias("critic_averages"),
        "mean_audience_average",
        "mean_critic_average",
    )


def director_award_record(credits: DataFrame) -> DataFrame:
    """Per director: credits, distinct films, summed award counts, first and last year."""
    return credits.groupBy("director_id").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.countDistinct("wikidata_id").alias("n_films"),
        F.sum("oscar_wins").alias("sum_oscar_wins"),
        F.sum("oscar_nominations").alias("sum_oscar_nominations"),
        F.sum("wins").alias("sum_wins"),
        F.sum("nominations").alias("sum_nominations"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    )


def director_after_first_oscar(credits: DataFrame) -> DataFrame:
    """Per director with an Oscar-winning film: film counts and mean scores before and after that first year.

    Credits are first summed per director and year.  A film has one release
    year, so its distinct films add up over years, and finding the first
    Oscar year only has to look at a director's years, not credits.
    """
    scores = ("audience", "critic")
    years = (
        credits.filter(F.col("release_year").isNotNull())
        .groupBy("director_id", "release_year")
        .agg(
            F.countDistinct("wikidata_id").alias("films"),
            F.count(F.lit(1)).alias("n"),
            *[F.sum(f"{s}_average").alias(s) for s in scores],
            F.max(F.col("oscar_wins") > 0).alias("won"),
        )
    )
    first = F.min(F.when(F.col("won"), F.col("release_year"))).over(Window.partitionBy("director_id"))
    dated = years.withColumn("first_oscar_year", first).filter(F.col("first_oscar_year").isNotNull())
    sides = {
        "before": F.col("release_year") < F.col("first_oscar_year"),
        "after": F.col("release_year") > F.col("first_oscar_year"),
    }

    def total(side: str, c: str):
        return F.sum(F.when(sides[side], F.col(c)))

    return dated.groupBy("director_id", "first_oscar_year").agg(
        *[F.coalesce(total(side, "films"), F.lit(0)).alias(f"n_films_{side}") for side in sides],
        *[(total(side, s) / total(side, "n")).alias(f"avg_{s}_{side}") for s in scores for side in sides],
    )


def labelled_credits(labelled: DataFrame) -> DataFrame:
    """One row per director credit and distinct genre label of its film, from clean rows with their labels."""
    credits = labelled.select(
        F.explode("director").alias("director_id"), "wikidata_id", "genre_label", "audience_average", "critic_average"
    )
    return credits.filter(F.col("director_id").isNotNull())


def director_top_genre(labelled: DataFrame) -> DataFrame:
    """Each director's most credited genre label; ties go to the smallest label.

    ``labelled`` holds each clean row once per distinct label of its film.
    Counting is a two-key aggregation, and the winner per director is a
    ``min_by`` over (negated count, label), an aggregate with a map-side
    partial step, so no window has to hold a director's rows.
    """
    per_label = labelled_credits(labelled).groupBy("director_id", "genre_label").agg(F.count(F.lit(1)).alias("n"))
    best = per_label.groupBy("director_id").agg(
        F.min_by(F.struct("genre_label", "n"), F.struct(-F.col("n"), F.col("genre_label"))).alias("best")
    )
    return best.select(
        "director_id",
        F.col("best.genre_label").alias("top_genre"),
        F.col("best.n").cast("bigint").alias("n_credits"),
    )


def director_genre_profile(labelled: DataFrame) -> DataFrame:
    """Per director and normalized genre label: credits, distinct films and mean scores.

    Each credit counts once per distinct label of its film, as in the top
    genre table; this is the full table that the top genre is read from,
    showing how far a director specialises.
    """
    return labelled_credits(labelled).groupBy("director_id", "genre_label").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.countDistinct("wikidata_id").alias("n_films"),
        F.avg("audience_average").alias("mean_audience_average"),
        F.avg("critic_average").alias("mean_critic_average"),
    )
