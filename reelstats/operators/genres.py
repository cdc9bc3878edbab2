"""Genre labels of films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.prepare import PLACEHOLDER


def join_genre_labels(movies: DataFrame, genres: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """One row per labelled genre element of each film, with its 0-based position.

    Null elements, ids without a genres row and labels that are null or the
    placeholder text drop out; labels are returned as stored.  The genre
    table is a small dimension: the planner broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    elements = movies.select("wikidata_id", F.posexplode("genre").alias("pos", "genre_id")).filter(
        F.col("genre_id").isNotNull()
    )
    labels = genres.select(F.col("wikidata_id").alias("genre_id"), "genre_label").filter(
        F.col("genre_label").isNotNull() & (F.col("genre_label") != placeholder)
    )
    return elements.join(labels, "genre_id", "inner").select(
        "wikidata_id", F.col("pos").cast("int"), "genre_id", "genre_label"
    )


def normalized_label() -> Column:
    """Genre label trimmed and lower-cased, so variants of one label group together."""
    return F.lower(F.regexp_replace(F.col("genre_label"), r"^\s+|\s+$", ""))


def with_genre_label(films: DataFrame, genres: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Every film row once per distinct normalized label of its genres, as ``genre_label``.

    ``films`` needs the ``genre`` array; rows without a usable label drop out.  Several genre ids may have one label.
    Each id therefore brings along all ids of its label, and of those that a film lists only the smallest
    counts.  So no row has to be compared with another, and the films are read and joined once.
    """
    usable = genres.filter(F.col("wikidata_id").isNotNull() & F.col("genre_label").isNotNull() & (F.col("genre_label") != placeholder))
    named = usable.groupBy(normalized_label().alias("genre_label")).agg(F.collect_set("wikidata_id").alias("same_label"))
    labels = named.select("genre_label", "same_label", F.explode("same_label").alias("genre_id"))
    elements = films.select("*", F.explode(F.array_distinct("genre")).alias("genre_id"))
    counted = F.col("genre_id") == F.array_min(F.array_intersect("genre", "same_label"))
    return elements.join(labels, "genre_id").filter(counted).select(*films.columns, "genre_label")
