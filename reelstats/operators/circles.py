"""How closely directors and cast members are tied to Oscar-winning films, by a random walk over collaborations."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.prepare import PLACEHOLDER
from reelstats.session import materialize

#: Chance that the walk goes on from a person instead of starting anew.
STAY = 0.85


def film_people(facts: DataFrame) -> DataFrame:
    """(wikidata_id, won, person_id, is_director): each film's distinct people."""
    known = lambda people, director: F.transform(
        F.filter(F.coalesce(people, F.array().cast("array<string>")), lambda p: p.isNotNull() & (p != PLACEHOLDER)),
        lambda p: F.struct(p.alias("person_id"), F.lit(director).alias("is_director")),
    )
    films = facts.groupBy("wikidata_id").agg((F.max("oscar_wins") > 0).alias("won"), F.first(F.struct("director", "cast_member")).alias("people"))
    each = films.select("wikidata_id", "won", F.explode(F.concat(known(F.col("people.director"), True), known(F.col("people.cast_member"), False))).alias("person"))
    return each.groupBy("wikidata_id", "person.person_id").agg(F.max("won").alias("won"), F.max("person.is_director").alias("is_director"))


def oscar_circle_ranking(facts: DataFrame, tolerance: float = 1e-5, most_turns: int = 100) -> DataFrame:
    """person_id, is_director, n_films and closeness: the person's share of a long walk's visits to people.

    The walk starts at an Oscar-winning film, goes from a film to any of its people and from a person, with
    probability 0.85, to any of their films; else it starts anew.  All chances are equal.  The shares solve a linear
    system.  A turn brings each film's people and each person's films together once, and Chebyshev's iteration
    weighs the last two turns so that far fewer are needed than steps of the walk.  Turns end when no person's share
    changes by more than ``tolerance`` of itself.  If no film won, closeness is null.
    """
    links = materialize(film_people(facts))
    people = materialize(
        links.groupBy("person_id").agg(F.max("is_director").alias("is_director"), F.count(F.lit(1)).alias("n_films")).withColumn("person", F.monotonically_increasing_id())
    )
    films = materialize(links.groupBy("wikidata_id").agg(F.count(F.lit(1)).alias("n_people"), F.max("won").alias("won")).withColumn("film", F.monotonically_increasing_id()))
    winners = films.where("won").count()
    if not winners:
        return people.select("person_id", "is_director", "n_films", F.lit(None).cast("double").alias("closeness"))

    # Turns move numbers instead of ids, and each side keeps its links as a list.
    edges = materialize(links.select("wikidata_id", "person_id").join(people.select("person_id", "person"), "person_id").join(films, "wikidata_id").select("film", "person", "n_people", "won"))
    casts = materialize(edges.groupBy("film").agg(F.collect_list("person").alias("people")))
    first = F.sum(F.when(F.col("won"), (1 - STAY) / winners / F.col("n_people")).otherwise(0.0))
    start = edges.groupBy("person").agg(F.collect_list("film").alias("films"), first.alias("start"))
    state = materialize(start.select("person", "films", "start", F.col("start").alias("now"), F.lit(0.0).alias("before")))
    # The system's eigenvalues lie between 1 - STAY and 1.
    middle, reach = 1 - STAY / 2, STAY / 2
    weight = 1.0
    for turn in range(most_turns):
        leaving = state.where("now != 0").select((F.col("now") * STAY / F.size("films")).alias("leaves"), F.explode("films").alias("film"))
        at_films = leaving.groupBy("film").agg(F.sum("leaves").alias("arrives"))
        arrived = casts.join(at_films, "film").select((F.col("arrives") / F.size("people")).alias("arrives"), F.explode("people").alias("person")).groupBy("person").agg(F.sum("arrives").alias("arrives"))
        weight = 1.0 if turn == 0 else 1 / (1 - (reach / middle) ** 2 / (2 if turn == 1 else 4) * weight)
        missing = F.col("start") + F.coalesce("arrives", F.lit(0.0)) - F.col("now")
        following = weight * (missing / middle + F.col("now") - F.col("before")) + F.col("before")
        state = materialize(state.join(arrived, "person", "left").select("person", "films", "start", following.alias("now"), F.col("now").alias("before"), missing.alias("missing")))
        wrong = state.agg(F.max(F.when(F.col("missing") != 0, F.coalesce(F.try_divide(F.abs("missing"), F.abs("before")), F.lit(1.0))))).first()[0]
        if (wrong or 0) <= tolerance:
            break
    else:
        warnings.warn(f"shares still change by {wrong:.1e} of themselves after {most_turns} turns", RuntimeWarning, stacklevel=2)
    return people.join(state.select("person", F.greatest("now", F.lit(0.0)).alias("closeness")), "person").select("person_id", "is_director", "n_films", "closeness")
