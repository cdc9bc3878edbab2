"""Text-file readers and writers: gzip JSON lines and CSV.

JSON inputs are read with the declared schemas, never inferred.  CSV
award listings arrive without a header or schema, so every column reads
as text named ``_c0``, ``_c1``, ...
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats import schemas
from reelstats.sources.tables import FilmInputs

# ISO-8601 with fractional seconds and zone offset, e.g. 2017-01-31T02:36:22.134663Z.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one JSON object per line; nulls are left out, timestamps carry their zone."""
    df.write.mode("overwrite").option("compression", compression).option("timestampFormat", ISO_TIMESTAMP).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines (plain or compressed) with a declared schema.

    An absent key and an explicit null both read as null.  Parsing is
    strict: a malformed line fails the read instead of silently becoming
    a row of nulls.  A gzip file cannot be split, so each file is read by
    one task: deliver inputs as many files; the first shuffle after the
    scan (every join and aggregate here has one) spreads the rows again.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampFormat", ISO_TIMESTAMP)
        .json(path)
    )


def read_json_inputs(spark: SparkSession, movies: str, awards: str, ratings: str, genres: str) -> FilmInputs:
    """The four inputs from JSON-lines locations, in the analysis's argument order."""
    return FilmInputs(
        movies=read_json_lines(spark, movies, schemas.MOVIES),
        awards=read_json_lines(spark, awards, schemas.AWARDS),
        ratings=read_json_lines(spark, ratings, schemas.RATINGS),
        genres=read_json_lines(spark, genres, schemas.GENRES),
    )


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated lines without a header.

    Text is double-quoted when needed, with inner quotes doubled; null and
    empty text are both written as an empty field.  Timestamps are written
    as ISO-8601 text.
    """
    (
        df.write.mode("overwrite")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", ISO_TIMESTAMP)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = False,
    schema: T.StructType | None = None,
    multi_line: bool = False,
    quoted_empty: bool = False,
) -> DataFrame:
    """Read CSV text: with or without a header line, with declared types or as all-text columns.

    Without a schema and header, columns are ``_c0``, ``_c1``, ... in file
    order; empty fields read as null and surrounding spaces inside a field
    are kept.  Large files are split across tasks; set ``multi_line`` when
    quoted fields may hold line breaks, which makes each file a single task.
    With ``quoted_empty`` a field written as "" reads as empty text, not null.
    """
    reader = (
        spark.read.option("header", "true" if header else "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multi_line else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    if quoted_empty:
        # Any text equal to nullValue reads as null, so it must be one that no file holds.
        reader = reader.option("nullValue", uuid.uuid4().hex).option("emptyValue", "")
    return reader.csv(path)


def read_headerless_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Header-less CSV as all-text columns ``_c0``.. in file order."""
    return read_csv(spark, path, header=False, schema=None, multi_line=multi_line)


def write_csv_with_header(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a folder of CSV files, each starting with a header line; replaces the folder.

    Lists are written as JSON text.  Null is an empty field and empty text a
    quoted one, so they stay apart.  A file whose texts hold line breaks is
    read by one task, so files are cut at ``rows_per_file`` rows.
    """
    out = df.select(*[F.to_json(f.name).alias(f.name) if _nested(f) else F.col(f.name) for f in df.schema.fields])
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", str(rows_per_file))
        .csv(path)
    )


def read_csv_with_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV folder that was written with a header line, as the table of ``schema``."""
    as_text = T.StructType([T.StructField(f.name, T.StringType() if _nested(f) else f.dataType) for f in schema.fields])
    rows = read_csv(spark, path, header=True, schema=as_text, multi_line=True, quoted_empty=True)
    return rows.select(*[F.from_json(f.name, f.dataType).alias(f.name) if _nested(f) else F.col(f.name) for f in schema.fields])


def _nested(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
