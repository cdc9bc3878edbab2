"""The whole analysis as one job: raw inputs in, written outputs out.

The clean film table is written first and every later output reads the
written table, so the joins and parsing run once however many outputs
depend on them, and a lost executor re-reads files instead of re-running
the pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import directors, evaluate, features, prepare
from reelstats.sources.files import read_json_inputs
from reelstats.sources.tables import FilmInputs

OUTPUTS = ("movie_facts", "director_credits", "director_profile", "train", "test", "prediction_table")


def read_parquet_inputs(spark: SparkSession, movies: str, awards: str, ratings: str, genres: str) -> FilmInputs:
    """The four inputs from Parquet locations, read with the declared schemas."""
    return FilmInputs(
        movies=spark.read.schema(schemas.MOVIES).parquet(movies),
        awards=spark.read.schema(schemas.AWARDS).parquet(awards),
        ratings=spark.read.schema(schemas.RATINGS).parquet(ratings),
        genres=spark.read.schema(schemas.GENRES).parquet(genres),
    )


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def run_full_analysis(
    spark: SparkSession,
    movies: str,
    awards: str,
    ratings: str,
    genres: str,
    output: str,
    input_format: str = "parquet",
    cutoff: int = 2016,
) -> DataFrame:
    """Run the analysis and write each output under ``output``; returns (output, n_rows).

    Outputs are written in overwrite mode, so a rerun over the same inputs
    replaces them.  Row counts are read back from the written tables.
    """
    reader = read_parquet_inputs if input_format == "parquet" else read_json_inputs
    t = reader(spark, movies, awards, ratings, genres)
    path = {name: os.path.join(output, name) for name in OUTPUTS}

    _write(prepare.movie_facts(t.movies, t.ratings, t.awards), path["movie_facts"])
    facts = spark.read.parquet(path["movie_facts"])

    _write(directors.director_credits(facts), path["director_credits"])
    credits = spark.read.parquet(path["director_credits"])
    _write(directors.director_profile(credits), path["director_profile"])

    _write(facts.filter(F.col("release_year") < cutoff), path["train"])
    _write(facts.filter(F.col("release_year") >= cutoff), path["test"])
    train = features.feature_table(spark.read.parquet(path["train"]))
    test = features.feature_table(spark.read.parquet(path["test"]))
    _write(evaluate.prediction_table(train, test), path["prediction_table"])

    counts = [(name, spark.read.parquet(path[name]).count()) for name in OUTPUTS]
    return spark.createDataFrame(counts, "output string, n_rows bigint")
