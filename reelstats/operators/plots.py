"""Name a film's genre from its plot summary, by multinomial naive Bayes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.session import materialize

NOT_AVAILABLE = "N/A"


def trimmed(text) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def genre_names(text: str) -> Column:
    """The distinct names in a comma-separated list, without empty ones and the placeholder."""
    names = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), ","), trimmed)
    return F.array_distinct(F.filter(names, lambda n: ~n.isin("", NOT_AVAILABLE)))


def plot_words(text: str) -> Column:
    """Runs of letters of the lower-cased plot; none if it is null or the placeholder."""
    known = F.when(trimmed(F.col(text)) != NOT_AVAILABLE, F.lower(text))
    return F.regexp_extract_all(F.coalesce(known, F.lit("")), F.lit(r"(\p{L}+)"), F.lit(1))


def fill_missing_genres(latest_awards: DataFrame) -> DataFrame:
    """The likeliest genre of each film that has plot words but no genre; ties go to the smallest name.

    ``latest_awards`` holds one row per film.  Every (film, genre) pair with
    plot words is a training example; word counts are smoothed by one and
    words never seen in training are ignored.  Word counts stay in a table
    keyed by word, which grows with the vocabulary and is joined, not
    collected; only the list of genre names with their totals, a fixed
    catalogue of the award service, goes to every task.  A film's
    words are added up in one fixed order, so genres with equal counts tie exactly.
    """
    films = materialize(
        latest_awards.select("imdb_id", genre_names("omdb_genres").alias("genres"), plot_words("omdb_plot").alias("words"))
        .filter(F.size("words") > 0)
    )
    examples = films.filter(F.size("genres") > 0)
    counts = materialize(
        examples.select(F.explode("genres").alias("genre"), "words")
        .select("genre", F.explode("words").alias("word"))
        .groupBy("word", "genre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_word = counts.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("genre", "n"))).alias("seen"))

    wanted = films.filter(F.size("genres") == 0)
    words = wanted.select("imdb_id", F.explode("words").alias("word")).groupBy("imdb_id", "word").agg(F.count(F.lit(1)).alias("times"))
    known = (
        words.join(by_word, "word")
        .groupBy("imdb_id")
        .agg(F.array_sort(F.collect_list(F.struct("word", "times", F.map_entries("seen").alias("seen")))).alias("known"))
    )
    scored = wanted.select("imdb_id").join(known, "imdb_id", "left").withColumn("model", genre_totals(examples, counts).scalar())

    def score(genre: Column) -> Column:
        def add(total: Column, word: Column) -> Column:
            seen = F.coalesce(F.try_element_at(F.map_from_entries(word["seen"]), genre["genre"]), F.lit(0))
            return total + word["times"] * (F.log(seen + F.lit(1.0)) - genre["log_size"])

        return F.aggregate(F.coalesce("known", F.array().cast(known.schema["known"].dataType)), genre["log_prior"], add)

    best = F.array_min(F.transform("model", lambda g: F.struct((-score(g)).alias("cost"), g["genre"].alias("genre"))))
    return scored.select("imdb_id", best["genre"].alias("predicted_genre"))


def genre_totals(examples: DataFrame, counts: DataFrame) -> DataFrame:
    """One row with an array of (genre, log_prior, log_size), one entry per genre name."""
    films = examples.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("films"))
    sizes = counts.groupBy("genre").agg(F.sum("n").alias("size"))
    total = films.agg(F.sum("films")).scalar()
    vocabulary = counts.agg(F.countDistinct("word")).scalar()
    return films.join(sizes, "genre").agg(
        F.collect_list(
            F.struct(
                "genre",
                F.log(F.col("films") / total).alias("log_prior"),
                F.log((F.col("size") + vocabulary).cast("double")).alias("log_size"),
            )
        )
    )
