"""Declared schemas of the four raw inputs.

Inputs are read with these schemas instead of inference: inference scans
every file once more and can guess different types on different slices of
the data.
"""

from pyspark.sql import types as T

_S = T.StringType()
_ARR = T.ArrayType(T.StringType())

MOVIES = T.StructType(
    [
        T.StructField("wikidata_id", _S),
        T.StructField("label", _S),
        T.StructField("imdb_id", _S),
        T.StructField("rotten_tomatoes_id", _S),
        T.StructField("enwiki_title", _S),
        T.StructField("publication_date", _S),
        T.StructField("director", _ARR),
        T.StructField("cast_member", _ARR),
        T.StructField("genre", _ARR),
        T.StructField("country_of_origin", _S),
        T.StructField("based_on", _ARR),
        T.StructField("main_subject", _ARR),
        T.StructField("filming_location", _ARR),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("rotten_tomatoes_id", _S),
        T.StructField("imdb_id", _S),
        T.StructField("audience_average", T.DoubleType()),
        T.StructField("audience_percent", T.LongType()),
        T.StructField("audience_ratings", T.LongType()),
        T.StructField("critic_average", T.DoubleType()),
        T.StructField("critic_percent", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

AWARDS = T.StructType(
    [
        T.StructField("imdb_id", _S),
        T.StructField("omdb_awards", _S),
        T.StructField("omdb_genres", _S),
        T.StructField("omdb_plot", _S),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

GENRES = T.StructType(
    [
        T.StructField("wikidata_id", _S),
        T.StructField("genre_label", _S),
    ]
)

BY_NAME = {"movies": MOVIES, "ratings": RATINGS, "awards": AWARDS, "genres": GENRES}
