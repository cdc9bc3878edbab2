"""Crawl hygiene: latest fetch per key, page histories, current film records and input profiling.

The aggregator and award crawls re-deliver rows and re-fetch pages.  The
latest fetch of a key is its row with the greatest ``fetched_at``; rows
that share key and fetch time are identical, so any of them will do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import awards as award_fn

# What a fetch of an aggregator page says, besides its page and time.
RATING_VALUES = (
    "imdb_id",
    "audience_average",
    "audience_percent",
    "audience_ratings",
    "critic_average",
    "critic_percent",
)


def latest_per_key(df: DataFrame, key: str, order: str = "fetched_at", one_by_one: bool = False) -> DataFrame:
    """The row with the greatest ``order`` value for each key, all columns as stored.

    ``max_by`` over a struct of the row is an ordinary aggregate with a
    map-side partial step: a key with many fetches is reduced in each task
    before the shuffle, unlike a window, which would sort all of a key's
    rows in one task.

    With ``one_by_one``, each column has an aggregate of its own, so Spark
    neither reads nor shuffles those that the caller leaves out.  All of
    them see the rows in the same order and so pick the same one.  Each
    carries the ``order`` value along, which pays for wide columns.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    if one_by_one:
        return df.groupBy(key).agg(*[(F.max(c) if c == order else F.max_by(c, order)).alias(c) for c in others]).select(*cols)
    best = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("row"))
    return best.select(key, *[F.col(f"row.{c}").alias(c) for c in others]).select(*cols)


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """The latest fetch of each aggregator page."""
    return latest_per_key(ratings.filter(F.col("rotten_tomatoes_id").isNotNull()), "rotten_tomatoes_id").select(
        "rotten_tomatoes_id",
        "imdb_id",
        "audience_average",
        "audience_percent",
        "audience_ratings",
        "critic_average",
        "critic_percent",
        "fetched_at",
    )


def dedupe_awards(awards: DataFrame) -> DataFrame:
    """The latest fetch of each film's award summary."""
    return latest_per_key(awards.filter(F.col("imdb_id").isNotNull()), "imdb_id", one_by_one=True).select(
        "imdb_id", "omdb_awards", "omdb_genres", "omdb_plot", "fetched_at"
    )


def ratings_history(ratings: DataFrame) -> DataFrame:
    """The periods during which each page's scores stayed the same.

    Repeated rows collapse per (page, fetch time) before the page's fetches
    are put in order, so what one task sorts for a page is its distinct
    fetch times, however often rows were delivered.  A period starts where
    any value differs from the fetch before (null equals null and NaN
    equals NaN), and ends where the page's next one starts.
    """
    page, values = "rotten_tomatoes_id", RATING_VALUES
    fetches = (
        ratings.filter(F.col(page).isNotNull())
        .groupBy(page, "fetched_at")
        .agg(F.first(F.struct(*values)).alias("row"))
    )
    in_time = Window.partitionBy(page).orderBy("fetched_at")
    same = F.lag("row").over(in_time).eqNullSafe(F.col("row"))
    periods = (
        fetches.withColumn("starts", F.when(same, 0).otherwise(1))
        .withColumn("period", F.sum("starts").over(in_time))
        .groupBy(page, "period")
        .agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("n_fetches"), F.first("row").alias("row"))
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(page).orderBy("valid_from"))
    return periods.select(page, "valid_from", valid_to.alias("valid_to"), *[f"row.{c}" for c in values], "n_fetches")


def film_master(movies: DataFrame, ratings: DataFrame, awards: DataFrame) -> DataFrame:
    """One current record per film item, from its latest ratings and award text; no film is dropped.

    A film's ratings come from its own page, else from the latest fetched
    page that names the film's imdb id (the smallest page id on a tie).
    Both lookup tables hold one row per key, so joins never multiply films.
    """
    pages = dedupe_ratings(ratings)
    values = [c for c in RATING_VALUES if c != "imdb_id"]
    record = [F.col("rotten_tomatoes_id").alias("page"), *values]
    own = pages.select(F.col("rotten_tomatoes_id").alias("page_key"), F.struct(*record).alias("own"))
    # Page ids are unique here, so the least of these is the newest page, and on a tie the one with the smallest id.
    newest_first = F.struct((-F.unix_micros("fetched_at")).alias("age"), *record)
    linked = (
        pages.filter(F.col("imdb_id").isNotNull())
        .groupBy(F.col("imdb_id").alias("film_key"))
        .agg(F.min(newest_first).alias("linked"))
        .withColumn("linked", F.col("linked").dropFields("age"))
    )
    texts = dedupe_awards(awards).select(F.col("imdb_id").alias("text_key"), F.col("omdb_awards").alias("awards"))

    films = movies.select("wikidata_id", "label", "imdb_id", "rotten_tomatoes_id")
    films = _lookup(films, "rotten_tomatoes_id", own, "page_key")
    films = _lookup(_lookup(films, "imdb_id", linked, "film_key"), "imdb_id", texts, "text_key")
    used = F.coalesce("own", "linked")
    return films.select(
        "wikidata_id",
        "label",
        "imdb_id",
        F.when(F.col("own").isNotNull(), "page").when(F.col("linked").isNotNull(), "film").otherwise("none").alias("linked_by"),
        used["page"].alias("rating_page_id"),
        *[used[c].alias(c) for c in values],
        "awards",
        *[c.alias(n) for n, c in award_fn.award_count_columns("awards").items()],
    )


def ratings_at_award_fetch(ratings: DataFrame, awards: DataFrame) -> DataFrame:
    """Each fetch of a film's award text with the scores known at that moment.

    The scores are those of the film's latest ratings fetch that isn't later, the smallest page id on a tie.  Both
    crawls shrink to one row per film and time, and then share one pass in order of time instead of a join
    of all earlier fetches.
    """
    scores = ["audience_average", "audience_percent", "critic_average", "critic_percent"]
    page = F.struct(F.col("rotten_tomatoes_id").alias("rating_page_id"), F.col("fetched_at").alias("rating_fetched_at"), *scores)
    known = ratings.filter(F.col("imdb_id").isNotNull()).groupBy("imdb_id", "fetched_at").agg(F.min_by(page, "rotten_tomatoes_id").alias("page"))
    texts = awards.groupBy("imdb_id", "fetched_at").agg(F.first(F.struct("omdb_awards")).alias("text"))
    both = known.withColumn("text", F.lit(None).cast(texts.schema["text"].dataType)).unionByName(
        texts.withColumn("page", F.lit(None).cast(known.schema["page"].dataType))
    )
    until = Window.partitionBy("imdb_id").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    paired = both.withColumn("page", F.last("page", ignorenulls=True).over(until)).filter(F.col("text").isNotNull())
    counts = [c.alias(n) for n, c in award_fn.award_count_columns("text.omdb_awards").items()]
    return paired.select("imdb_id", "fetched_at", *counts, "page.*")


def _lookup(films: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """Left join on ``key``; films without one match nothing and are spread by their own id."""
    spread = F.coalesce(F.col(key), F.col("wikidata_id"))
    return films.join(table, (spread == F.col(table_key)) & F.col(key).isNotNull(), "left").drop(table_key)


def profile_source(df: DataFrame, source: str, key: str) -> DataFrame:
    """Row, null-key, distinct-key, repeated-row and repeated-key counts of one input.

    Whole rows are grouped first (grouping treats null as equal to null and
    NaN as equal to NaN), with a map-side partial step, so a group of many
    copies is collapsed in each task before the shuffle.  Keys are then
    counted from the per-row groups, and one global aggregate gives all
    five figures; no join is needed.
    """
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("k"))
    by_key = by_row.groupBy(key).agg(F.sum("k").alias("k"), F.sum(F.col("k") - 1).alias("rep"))
    stats = by_key.agg(
        F.sum("k").alias("n_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("k"))).alias("n_null_key"),
        F.count_if(F.col(key).isNotNull()).alias("n_distinct_keys"),
        F.sum("rep").alias("n_repeated_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("k") > 1)).alias("n_repeated_keys"),
    )
    return stats.select(
        F.lit(source).alias("source"),
        F.lit(key).alias("key_column"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("n_rows", "n_null_key", "n_distinct_keys", "n_repeated_rows", "n_repeated_keys")
        ],
    )


def source_validation(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Key and duplicate profile of each (name, table, key column) input."""
    parts = [profile_source(df, name, key) for name, df, key in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
