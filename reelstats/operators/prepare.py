"""Clean and join the raw inputs into the film table every analysis reads.

The clean film table pairs each film item with every aggregator rating of
its imdb id and every award-text row of that id, rescales the scores, and
keeps rows that pass the cleaning rules.  Repeated ids on either side
multiply rows on purpose: the analysis counts every pairing.

Plan shape: both joins use the same key, so one hash partitioning of
``imdb_id`` serves both when the sort-merge strategy is chosen, and the
award text is parsed once per award row before the join multiplies it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions import awards as award_fn
from reelstats.functions.dates import release_year

RATING_COLUMNS = (
    "audience_average",
    "audience_percent",
    "audience_ratings",
    "critic_average",
    "critic_percent",
)
AVERAGE_COLUMNS = ("audience_average", "critic_average")
PERCENT_COLUMNS = ("audience_percent", "critic_percent")
REQUIRED_TEXT = ("label", "enwiki_title", "publication_date")
REQUIRED_ARRAYS = ("director", "cast_member")
PLACEHOLDER = "null"

MOVIE_FACT_COLUMNS = (
    "wikidata_id",
    "imdb_id",
    "label",
    "enwiki_title",
    "publication_date",
    "director",
    "cast_member",
    "genre",
    "country_of_origin",
    "based_on",
    "awards",
    "audience_average",
    "audience_percent",
    "audience_ratings",
    "critic_average",
    "critic_percent",
    "release_year",
    "nominations",
    "wins",
    "oscar_nominations",
    "oscar_wins",
)


# ---------------------------------------------------------------- predicates


def present(c: str, placeholder: str = PLACEHOLDER) -> Column:
    """Non-null and not exactly the placeholder text (case-sensitive, untrimmed)."""
    return F.col(c).isNotNull() & (F.col(c) != F.lit(placeholder))


def first_element_present(c: str, placeholder: str = PLACEHOLDER) -> Column:
    """The array has a first element that is non-null and not the placeholder.

    ``get`` gives null for a null or empty array instead of failing the way
    ANSI array indexing does.
    """
    first = F.get(F.col(c), 0)
    return first.isNotNull() & (first != F.lit(placeholder))


def in_range(c: str, low: float, high: float) -> Column:
    """``low <= c < high``; null fails, and NaN fails because it sorts above every number."""
    return (F.col(c) >= F.lit(low)) & (F.col(c) < F.lit(high))


def _all(preds: Sequence[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


# ---------------------------------------------------------------- projections


def project_columns(ratings: DataFrame, columns: Sequence[str] = ("imdb_id",) + RATING_COLUMNS) -> DataFrame:
    """Keep only the rating columns the analysis uses, values as stored."""
    return ratings.select(*columns)


def rescale_ratings(
    ratings: DataFrame,
    average_divisor: float = 10.0,
    percent_divisor: float = 100.0,
) -> DataFrame:
    """Divide both averages by ``average_divisor`` and both percents by ``percent_divisor``.

    Both averages share one divisor although their raw scales differ (0-5
    for audiences, 0-10 for critics); the divisor is a parameter so callers
    can choose otherwise.  Vote counts and all other columns are unchanged.
    """
    scaled = {c: F.col(c) / F.lit(float(average_divisor)) for c in AVERAGE_COLUMNS}
    scaled.update({c: F.col(c) / F.lit(float(percent_divisor)) for c in PERCENT_COLUMNS})
    return ratings.withColumns(scaled)


# ---------------------------------------------------------------- filters


def filter_required_fields(
    movies: DataFrame, columns: Sequence[str] = REQUIRED_TEXT, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Keep rows whose text columns are all present and not the placeholder."""
    return movies.filter(_all([present(c, placeholder) for c in columns]))


def filter_required_arrays(
    movies: DataFrame, columns: Sequence[str] = REQUIRED_ARRAYS, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Keep rows whose arrays each have a usable first element; later elements are not tested."""
    return movies.filter(_all([first_element_present(c, placeholder) for c in columns]))


def rating_range_predicate(
    average_bounds: tuple[float, float] = (0.0, 10.0),
    percent_bounds: tuple[float, float] = (0.0, 100.0),
) -> Column:
    preds = [in_range(c, *average_bounds) for c in AVERAGE_COLUMNS]
    preds += [in_range(c, *percent_bounds) for c in PERCENT_COLUMNS]
    return _all(preds)


def filter_rating_ranges(
    rescaled: DataFrame,
    average_bounds: tuple[float, float] = (0.0, 10.0),
    percent_bounds: tuple[float, float] = (0.0, 100.0),
) -> DataFrame:
    """Keep rescaled rows whose averages and percents lie in the half-open ranges.

    The bounds apply after rescaling, so raw percents up to 9,999 pass while
    a raw average of 100 fails.
    """
    return rescaled.filter(rating_range_predicate(average_bounds, percent_bounds))


def raw_range_prefilter(
    ratings: DataFrame,
    average_divisor: float = 10.0,
    percent_divisor: float = 100.0,
    average_bounds: tuple[float, float] = (0.0, 10.0),
    percent_bounds: tuple[float, float] = (0.0, 100.0),
) -> DataFrame:
    """A filter on the raw scores that keeps every row the rescaled range rules can keep.

    Comparisons of stored columns with literals reach the Parquet reader,
    which skips row groups whose statistics exclude them; the exact rules
    still run on the rescaled values afterwards.  The upper bound carries a
    small margin so that rounding in the division can never make this
    filter stricter than the exact one.
    """
    preds = []
    for cols, divisor, (low, high) in (
        (AVERAGE_COLUMNS, average_divisor, average_bounds),
        (PERCENT_COLUMNS, percent_divisor, percent_bounds),
    ):
        for c in cols:
            bound = high * divisor * (1 + 1e-9)
            if isinstance(ratings.schema[c].dataType, T.IntegralType):
                # Whole-number columns compare with a whole-number literal, which
                # keeps the comparison free of casts and so pushable.
                bound = math.floor(bound)
            upper = F.col(c) <= F.lit(bound)
            preds.append(upper & (F.col(c) >= F.lit(0)) if low >= 0 else upper)
    return ratings.filter(_all(preds))


# ---------------------------------------------------------------- joins


def join_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left-join raw ratings to every film by imdb id, one row per pair.

    Films with a null imdb id cannot match anything, so they bypass the
    join and are added back with null ratings.  Routing them around keeps
    them from piling into the single shuffle partition that null keys hash
    to.
    """
    cols = ["wikidata_id", "imdb_id"]
    scores = project_columns(ratings).filter(F.col("imdb_id").isNotNull())
    keyed = movies.filter(F.col("imdb_id").isNotNull()).select(*cols)
    unkeyed = movies.filter(F.col("imdb_id").isNull()).select(
        *cols, *[F.lit(None).cast(ratings.schema[c].dataType).alias(c) for c in RATING_COLUMNS]
    )
    joined = keyed.join(scores, "imdb_id", "left").select(*cols, *RATING_COLUMNS)
    return joined.unionByName(unkeyed)


def join_awards(films_with_ratings: DataFrame, awards: DataFrame) -> DataFrame:
    """Inner-join award text by imdb id, one row per pair; unmatched films drop out."""
    text = awards.select("imdb_id", F.col("omdb_awards").alias("awards"))
    return films_with_ratings.join(text, "imdb_id", "inner").select(
        "wikidata_id", "imdb_id", "audience_average", "critic_average", "awards"
    )


# ---------------------------------------------------------------- clean films


def award_text_counts(awards: DataFrame) -> DataFrame:
    """Award rows keyed by imdb id with the text and its four parsed counts."""
    return awards.filter(F.col("imdb_id").isNotNull()).select(
        "imdb_id",
        F.col("omdb_awards").alias("awards"),
        *[c.alias(n) for n, c in award_fn.award_count_columns("omdb_awards").items()],
    )


def movie_facts(movies: DataFrame, ratings: DataFrame, awards: DataFrame) -> DataFrame:
    """The clean, enriched film table.

    Semantically: films left-joined to ratings, inner-joined to award text,
    ratings rescaled, then the text, array and range rules applied.  A film
    without ratings would carry null scores, which the range rules reject,
    so the ratings side is filtered first and joined inner; Catalyst would
    reach the same plan, and writing it this way keeps the range filter
    next to the ratings scan.
    """
    films = filter_required_arrays(filter_required_fields(movies)).select(
        "wikidata_id",
        "imdb_id",
        "label",
        "enwiki_title",
        "publication_date",
        "director",
        "cast_member",
        "genre",
        "country_of_origin",
        "based_on",
    )
    scores = filter_rating_ranges(rescale_ratings(raw_range_prefilter(project_columns(ratings))))
    text = award_text_counts(awards)
    joined = films.join(scores, "imdb_id", "inner").join(text, "imdb_id", "inner")
    return joined.withColumn("release_year", release_year("publication_date")).select(*MOVIE_FACT_COLUMNS)


def filter_rejections(movies: DataFrame, ratings: DataFrame, awards: DataFrame) -> DataFrame:
    """How many joined rows each cleaning rule rejects, and how many fail any rule.

    Every rule is tested on its own input, so only its outcome goes through
    the joins, never a title or a list of people.  All counts come from one
    aggregation pass; a row can fail several rules, and a film without
    ratings fails all rating rules.
    """
    film_rules: list[tuple[str, Column]] = [(c, present(c)) for c in REQUIRED_TEXT]
    film_rules += [(c, first_element_present(c)) for c in REQUIRED_ARRAYS]
    score_rules: list[tuple[str, Column]] = [(c, in_range(c, 0.0, 10.0)) for c in AVERAGE_COLUMNS]
    score_rules += [(c, in_range(c, 0.0, 100.0)) for c in PERCENT_COLUMNS]

    def passed(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
        return df.filter(F.col("imdb_id").isNotNull()).select("imdb_id", *[p.alias(f"ok_{name}") for name, p in rules])

    films = passed(movies, film_rules)
    scores = passed(rescale_ratings(project_columns(ratings)), score_rules)
    text = awards.select("imdb_id").filter(F.col("imdb_id").isNotNull())
    joined = films.join(scores, "imdb_id", "left").join(text, "imdb_id", "inner")
    fails = [(name, ~F.coalesce(F.col(f"ok_{name}"), F.lit(False))) for name, _ in film_rules + score_rules]
    any_fail = fails[0][1]
    for _, fail in fails[1:]:
        any_fail = any_fail | fail
    named = [*fails, ("any", any_fail)]
    counts = joined.agg(
        *[F.count_if(f).alias(f"n_{i}") for i, (_, f) in enumerate(named)]
    )
    stack = F.stack(
        F.lit(len(named)),
        *[x for i, (n, _) in enumerate(named) for x in (F.lit(n), F.col(f"n_{i}"))],
    ).alias("rule", "n_failing")
    return counts.select(stack).select("rule", F.col("n_failing").cast("bigint"))
