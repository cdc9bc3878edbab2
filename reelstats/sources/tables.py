"""Load the four raw inputs from a folder of Parquet tables.

Each table lives at ``<folder>/<name>.parquet``.  Reads always go through
the declared schema, so a column that is missing from a file reads as null
instead of changing the type of the whole table.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelstats import schemas


class FilmInputs(NamedTuple):
    """The raw inputs of the analysis, in the order the analysis takes them."""

    movies: DataFrame
    awards: DataFrame
    ratings: DataFrame
    genres: DataFrame


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def table_stream_path(folder: str, name: str) -> str:
    """A glob naming the table's file or folder, for file-stream sources.

    Stream sources take a folder or a glob; a glob also works when the
    table is a single file rather than a folder of files.  The last letter
    stands in a set of one, so only the table's own path matches.
    """
    return table_path(folder, name)[:-1] + "[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(folder, name))


def read_inputs(spark: SparkSession, folder: str) -> FilmInputs:
    """Read all four inputs lazily; nothing is scanned until an action runs."""
    return FilmInputs(
        movies=read_table(spark, folder, "movies"),
        awards=read_table(spark, folder, "awards"),
        ratings=read_table(spark, folder, "ratings"),
        genres=read_table(spark, folder, "genres"),
    )
