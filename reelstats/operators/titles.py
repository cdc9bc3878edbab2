"""Links from ratings pages that name no film to films, by the words of page names and titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import materialize

#: Words up to which a name is looked up by its parts; their number doubles with every word.
FEW_WORDS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def name_words(name: Column) -> Column:
    """The distinct runs of ASCII letters and digits in a name, in lower case, sorted."""
    parts = F.split(F.translate(name, UPPER, LOWER), "[^a-z0-9]+")
    return F.sort_array(F.array_distinct(F.filter(parts, lambda w: w != "")))


def page_name(page_id: Column) -> Column:
    """A page id without its first folder."""
    return page_id.substr(F.instr(page_id, "/") + 1, F.length(page_id))


def probes(sets: DataFrame, name: str, frequencies: DataFrame) -> DataFrame:
    """(name, word, size, other_size): what two word sets must share to be half alike.

    Sets of s and o words that have half of their words in common share (s + o) / 3 at least.  So, with all words
    in one order, the first words of both, up to that number from the end, must meet.  The rarest words come
    first, and a common word is only looked up for partners so small that it could decide.
    """
    words = sets.select(F.col("words").alias(name), F.explode("words").alias("word"))
    ranked = words.join(frequencies, "word", "left").groupBy(name).agg(F.sort_array(F.collect_list(F.struct(F.coalesce("films", F.lit(0)).alias("films"), "word")))["word"].alias("by_rarity"))
    size = F.size("by_rarity")
    partners = ranked.select(name, "by_rarity", size.alias("size"), F.explode(F.sequence(F.ceil(size / 2).cast("int"), 2 * size)).alias("other_size"))
    needed = F.ceil((F.col("size") + F.col("other_size")) / 3).cast("int")
    return partners.select(name, "size", "other_size", F.explode(F.slice("by_rarity", 1, F.col("size") - needed + 1)).alias("word"))


def parts(words: Column) -> Column:
    """(shared, part) for every choice of at least half of a name's words: their number and the words as text."""
    choices = F.filter(F.sequence(F.lit(1), F.pow(F.lit(2), F.size(words)).cast("int") - 1), lambda c: 2 * F.bit_count(c) >= F.size(words))
    chosen = lambda c: F.array_join(F.filter(words, lambda w, i: F.getbit(c, i) == 1), " ")
    return F.transform(choices, lambda c: F.struct(F.bit_count(c).alias("shared"), chosen(c).alias("part")))


def alike_by_parts(names: DataFrame, films: DataFrame) -> DataFrame:
    """(page_words, similarity, films, wikidata_id): films that have a part of a page's name, by what the part makes alike.

    Word sets that are half alike share half of the words of each at least.  Films are counted once per part and
    size, so a page reads a few counts however many films share its words.  A film that shares more than a part
    is also counted by a larger one: only the counts of a page's greatest similarity are exact.
    """
    few = lambda df: df.where(F.size("words").between(1, FEW_WORDS)).withColumn("size", F.size("words"))
    offered = few(films).select("films", "wikidata_id", F.col("size").alias("other_size"), F.explode(parts(F.col("words"))).alias("own"))
    counts = offered.groupBy("own.part", "other_size").agg(F.sum("films").alias("films"), F.min("wikidata_id").alias("wikidata_id"))
    asked = few(names).select(F.col("words").alias("page_words"), "size", F.inline(parts(F.col("words"))))
    similarity = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    return asked.join(counts, "part").select("page_words", similarity.alias("similarity"), "films", "wikidata_id").where("similarity >= 0.5")


def alike_by_rare_words(names: DataFrame, films: DataFrame) -> DataFrame:
    """(page_words, similarity, films, wikidata_id) of half alike word sets of which one has more than ``FEW_WORDS`` words.

    Only sets that must share a word by which they can be half alike are compared.
    """
    long = lambda df: df.where(2 * F.size("words") > FEW_WORDS)
    either = F.greatest("size", "other_size") > FEW_WORDS
    films = long(films)
    frequencies = materialize(films.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("films")))
    asked = probes(long(names), "page_words", frequencies).where(either)
    offered = probes(films.select("words"), "film_words", frequencies).where(either).select("film_words", "word", F.col("other_size").alias("size"), F.col("size").alias("other_size"))
    met = asked.join(offered, ["word", "size", "other_size"]).select("page_words", "film_words").distinct()
    shared = F.size(F.array_intersect("page_words", "film_words"))
    alike = met.withColumn("similarity", shared / (F.size("page_words") + F.size("film_words") - shared)).where("similarity >= 0.5")
    return alike.join(films, F.col("film_words") == F.col("words")).select("page_words", "similarity", "films", "wikidata_id")


def link_pages_by_title(pages: DataFrame, movies: DataFrame) -> DataFrame:
    """For each page without a film id, the film whose title shares most words with the page's name.

    ``pages`` has one row per rotten_tomatoes_id.  Similarity is shared words by words in either, 0.5 at least.
    n_films counts the films that reach the greatest one; wikidata_id names it if it is the only one.  Names of few
    words meet by their parts, the rest by their rarest words.
    """
    named = pages.where(F.col("imdb_id").isNull()).select("rotten_tomatoes_id", name_words(page_name(F.col("rotten_tomatoes_id"))).alias("words"))
    named = materialize(named)
    titles = movies.where(F.col("label").isNotNull() & (F.col("label") != "null")).select("wikidata_id", name_words(F.col("label")).alias("words"))
    films = materialize(titles.where(F.size("words") > 0).groupBy("words").agg(F.count(F.lit(1)).alias("films"), F.min("wikidata_id").alias("wikidata_id")))
    names = named.select("words").distinct()
    alike = alike_by_parts(names, films).unionByName(alike_by_rare_words(names, films))
    counted = alike.groupBy("page_words", "similarity").agg(F.sum("films").alias("n_films"), F.min("wikidata_id").alias("wikidata_id"))
    found = counted.groupBy("page_words").agg(F.max(F.struct("similarity", "n_films", "wikidata_id")).alias("best")).select("page_words", "best.*")
    return named.join(found, F.col("words") == F.col("page_words"), "left").select(
        "rotten_tomatoes_id", F.when(F.col("n_films") == 1, F.col("wikidata_id")).alias("wikidata_id"), "similarity", F.coalesce("n_films", F.lit(0)).cast("bigint").alias("n_films")
    )
