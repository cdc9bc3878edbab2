"""Streaming jobs: latest-row upserts, parsed award counts, incremental clean films,
a live director profile and late-tolerant daily fetch counts."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelstats import schemas
from reelstats.functions import awards as award_fn
from reelstats.functions.dates import release_year
from reelstats.operators import prepare
from reelstats.operators.crawl import latest_per_key
from reelstats.operators.directors import PROFILE_MEASURES

BATCH_COLUMN = "batch_id"


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream; files are taken in arrival (modification) order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(writer, available_now: bool = True) -> StreamingQuery:
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """The committed output at ``path``, or an empty table when no batch has written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- merged tables

# Each hash bucket of a merged table keeps its last two versions, so one is whole while the other is being replaced.
VERSIONS = ("a", "b")
#: Buckets of a merged table.  A table keeps the number it began with.
BUCKETS = 32


def bucket_of(key: str) -> Column:
    """The bucket of a row by its key."""
    return F.pmod(F.hash(key), F.lit(BUCKETS)).cast("int")


def read_version(
    spark: SparkSession, table: str, schema, before: int | None = None, buckets: list[int] | None = None
) -> tuple[DataFrame, dict[int, str]]:
    """Rows of a merged table from the newest version of each bucket (older than batch ``before``), and these versions.

    With ``buckets``, only these are read.  A table that no batch has written yet is empty.
    """
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, table):
        return empty, {}
    stored = StructType([*empty.schema.fields, *StructType.fromDDL(f"{BATCH_COLUMN} long, is_row boolean, bucket int, version string")])
    rows = spark.read.schema(stored).parquet(table)
    if buckets is not None:
        rows = rows.filter(F.col("bucket").isin(buckets))
    older = rows if before is None else rows.filter(F.col(BATCH_COLUMN) < before)
    newest = older.groupBy("bucket").agg(F.max_by("version", BATCH_COLUMN).alias("version")).collect()
    versions = {row.bucket: row.version for row in newest}
    chosen = [(F.col("version") == v) & F.col("bucket").isin([k for k in versions if versions[k] == v]) for v in VERSIONS]
    return rows.filter((chosen[0] | chosen[1]) & F.col("is_row")).select(*empty.columns), versions


def merge_batch(
    table: str,
    schema,
    batch: DataFrame,
    batch_id: int,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    key: str | None = None,
    buckets: list[int] | None = None,
) -> list[int]:
    """Merge a batch into the buckets of ``table`` that its keys fall into, and return their numbers.

    These buckets become ``merge(their current rows, batch)``; all others keep their files.  ``buckets`` names them
    where the batch itself doesn't tell, for instance when rows may disappear.  Without a ``key`` the table is one
    bucket.  A batch that is repeated after a stop starts from the versions before it again, so nothing is lost or
    applied twice.
    """
    spark = batch.sparkSession
    own = bucket_of(key) if key else F.lit(0)
    if buckets is None:
        buckets = sorted(row[0] for row in batch.select(own).distinct().collect()) if key else [0]
    if not buckets:
        return []
    current, versions = read_version(spark, table, schema, before=batch_id, buckets=buckets)
    target = {k: next(v for v in VERSIONS if v != versions.get(k)) for k in buckets}
    merged = merge(current, batch).select("*", F.lit(True).alias("is_row"), own.alias("bucket"))
    # One row without content for each bucket keeps its version known when no others are left.
    marks = spark.createDataFrame([(False, k) for k in buckets], "is_row boolean, bucket int")
    version = F.when(F.col("bucket").isin([k for k in buckets if target[k] == "a"]), "a").otherwise("b")
    both = merged.filter(F.col("bucket").isin(buckets)).unionByName(marks, allowMissingColumns=True)
    both = both.withColumns({BATCH_COLUMN: F.lit(batch_id).cast("bigint"), "version": version})
    writer = both.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket", "version").parquet(table)
    return buckets


def start_latest_upsert(
    spark: SparkSession,
    source: str,
    schema,
    key: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each micro-batch into a table that holds the latest row per key.

    Only a greater fetch time replaces a stored row, so late older fetches
    and repeats change nothing.  The table itself is all that is kept.
    """

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        return latest_per_key(current.unionByName(batch), key)

    writer = (
        file_stream(spark, source, schema, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: merge_batch(target, schema, batch.filter(F.col(key).isNotNull()), batch_id, merge, key))
    )
    return _run(writer, available_now)


RATINGS_COLUMNS = (
    "rotten_tomatoes_id",
    "imdb_id",
    "audience_average",
    "audience_percent",
    "audience_ratings",
    "critic_average",
    "critic_percent",
    "fetched_at",
)
AWARDS_COLUMNS = ("imdb_id", "omdb_awards", "omdb_genres", "omdb_plot", "fetched_at")


def ratings_latest_upsert(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest ratings per aggregator page, maintained from a stream of crawl files."""
    start_latest_upsert(
        spark, source, schemas.RATINGS, "rotten_tomatoes_id",
        os.path.join(work, "table"), os.path.join(work, "checkpoint"), max_files_per_trigger,
    )
    return read_version(spark, os.path.join(work, "table"), schemas.RATINGS)[0].select(*RATINGS_COLUMNS)


def awards_latest_upsert(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest award text per film, maintained from a stream of crawl files."""
    start_latest_upsert(
        spark, source, schemas.AWARDS, "imdb_id",
        os.path.join(work, "table"), os.path.join(work, "checkpoint"), max_files_per_trigger,
    )
    return read_version(spark, os.path.join(work, "table"), schemas.AWARDS)[0].select(*AWARDS_COLUMNS)


# ---------------------------------------------------------------- appends


def award_counts_stream(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse the four award counts of each arriving award row and append them.

    The Parquet file sink records committed batches in its own log, so
    every input row lands exactly once; readers of the folder see only
    committed files.
    """
    target = os.path.join(work, "table")
    stream = file_stream(spark, source, schemas.AWARDS, max_files_per_trigger)
    parsed = stream.select("imdb_id", "fetched_at", "omdb_awards", *[c.alias(n) for n, c in award_fn.award_count_columns().items()])
    writer = (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .option("path", target)
    )
    _run(writer)
    return read_output(spark, target, parsed.schema)


INCREMENTAL_COLUMNS = (
    "wikidata_id",
    "imdb_id",
    "label",
    "release_year",
    "director",
    "awards",
    "audience_average",
    "audience_percent",
    "critic_average",
    "critic_percent",
    "nominations",
    "wins",
    "oscar_nominations",
    "oscar_wins",
)


def clean_film_stream(
    spark: SparkSession,
    movies: DataFrame,
    ratings_source: str,
    awards_source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean film rows, each as soon as its rating and award text have both arrived.

    Ratings stream through the range rules and meet the static, cleaned
    film table; award rows stream through the parser; the two streams
    then meet in an inner stream-stream join on imdb id, which emits each
    (rating, award) pair once, when its second half arrives.  The join
    keeps both sides in its state store with no expiry, because a film's
    rating and its award text may arrive any time apart.  A film that never
    receives a rating would only produce null-score rows, which the range
    rules reject, so no row ever waits for the end of input.
    """
    films = prepare.filter_required_arrays(prepare.filter_required_fields(movies)).select(
        "wikidata_id", "imdb_id", "label", "director", release_year("publication_date").alias("release_year")
    ).filter(F.col("imdb_id").isNotNull())
    scores = prepare.filter_rating_ranges(
        prepare.rescale_ratings(file_stream(spark, ratings_source, schemas.RATINGS, max_files_per_trigger))
    ).filter(F.col("imdb_id").isNotNull())
    rated = scores.join(films, "imdb_id", "inner").select(
        F.col("imdb_id").alias("r_imdb_id"),
        "wikidata_id", "label", "release_year", "director",
        "audience_average", "audience_percent", "critic_average", "critic_percent",
    )
    texts = prepare.award_text_counts(file_stream(spark, awards_source, schemas.AWARDS, max_files_per_trigger))
    return rated.join(texts, F.col("r_imdb_id") == F.col("imdb_id"), "inner").select(*INCREMENTAL_COLUMNS)


def _incremental_schema(spark: SparkSession, movies: DataFrame):
    """Schema of the incremental clean-film table, from the same expressions on no rows."""
    empty_ratings = spark.createDataFrame([], schemas.RATINGS)
    empty_awards = spark.createDataFrame([], schemas.AWARDS)
    empty_movies = spark.createDataFrame([], movies.schema)
    return prepare.movie_facts(empty_movies, empty_ratings, empty_awards).select(*INCREMENTAL_COLUMNS).schema


def movie_facts_incremental(
    spark: SparkSession, movies: DataFrame, ratings_source: str, awards_source: str, work: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The clean film table maintained incrementally; returns the target table."""
    target = os.path.join(work, "table")
    writer = (
        clean_film_stream(spark, movies, ratings_source, awards_source, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .option("path", target)
    )
    _run(writer)
    return read_output(spark, target, _incremental_schema(spark, movies))


def director_profile_stream(
    spark: SparkSession, movies: DataFrame, ratings_source: str, awards_source: str, work: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The per-director profile, brought up to date by every micro-batch of clean films.

    The table holds each director's credits and totals beside the means,
    so a batch only adds its own credits, summed per director.  Columns are
    chosen before the batches are cut, since Spark can't tell from the
    batch function which ones it reads, and the join would keep them all in
    its state.
    """
    totals = {f"total_{source}": source for _, source in PROFILE_MEASURES}
    means = [(F.col(f"total_{source}") / F.col("n_credits")).alias(name) for name, source in PROFILE_MEASURES]
    schema = ", ".join(["director_id string", "n_credits bigint", *[f"{c} double" for c in (*totals, *dict(PROFILE_MEASURES))]])

    def merge(current: DataFrame, credits: DataFrame) -> DataFrame:
        summed = current.select(*credits.columns).unionByName(credits).groupBy("director_id").agg(
            *[F.sum(c).alias(c) for c in ("n_credits", *totals)]
        )
        return summed.select("*", *means)

    def write(batch: DataFrame, batch_id: int) -> None:
        credits = batch.select(
            F.explode("director").alias("director_id"),
            F.lit(1).cast("bigint").alias("n_credits"),
            *[F.col(source).cast("double").alias(total) for total, source in totals.items()],
        ).filter(F.col("director_id").isNotNull())
        credits.persist()  # read twice: for the buckets it touches and for the merge
        merge_batch(target, schema, credits, batch_id, merge, "director_id")
        credits.unpersist()

    target = os.path.join(work, "table")
    writer = (
        clean_film_stream(spark, movies, ratings_source, awards_source, max_files_per_trigger)
        .select("director", *totals.values())
        .writeStream.option("checkpointLocation", os.path.join(work, "checkpoint"))
        .foreachBatch(write)
    )
    _run(writer)
    return read_version(spark, target, schema)[0].select("director_id", *dict(PROFILE_MEASURES))


# ---------------------------------------------------------------- late-tolerant counts


PAGE_COUNTS = "fetch_day date, rotten_tomatoes_id string, n_rows bigint, n_pages bigint"
DAY_COUNTS = "fetch_day date, n_rows bigint, n_pages bigint"


def daily_fetch_counts(
    spark: SparkSession,
    source: str,
    work: str,
    lateness_days: int = 32,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows and distinct pages per UTC day of fetch time, brought up to date by every micro-batch.

    Distinct pages need a count per day and page.  Once a day lies more than
    ``lateness_days`` before the newest one it is closed: its pages shrink to
    one row, and rows that arrive for it even later are left out.  The day is
    computed from epoch seconds, so it is the UTC day in any session time zone.
    """
    pages, days = os.path.join(work, "pages"), os.path.join(work, "table")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    page = F.col("rotten_tomatoes_id")

    keys = ["fetch_day", "rotten_tomatoes_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current, _ = read_version(spark, pages, PAGE_COUNTS, before=batch_id)
        newest = current.agg(F.max("fetch_day")).first()[0]
        is_open = F.col("fetch_day") >= F.date_sub(F.lit(newest), lateness_days) if newest else F.lit(True)
        arrived = batch.select(
            day.alias("fetch_day"), page, F.lit(1).cast("bigint").alias("n_rows"), page.isNotNull().cast("bigint").alias("n_pages")
        ).filter(is_open)

        def merge(current: DataFrame, arrived: DataFrame) -> DataFrame:
            counted = current.unionByName(arrived).groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), F.max("n_pages").alias("n_pages"))
            closed = counted.withColumn("rotten_tomatoes_id", F.when(is_open, page))
            return closed.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_pages").alias("n_pages"))

        to_close = current.filter(~is_open & page.isNotNull()).select("fetch_day")
        touched = arrived.select("fetch_day").union(to_close).select(bucket_of("fetch_day")).distinct().collect()
        merge_batch(pages, PAGE_COUNTS, arrived, batch_id, merge, "fetch_day", sorted(row[0] for row in touched))
        counts, _ = read_version(spark, pages, PAGE_COUNTS)
        per_day = counts.groupBy("fetch_day").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_pages").alias("n_pages"))
        merge_batch(days, DAY_COUNTS, per_day, batch_id, lambda _, counted: counted)

    writer = (
        file_stream(spark, source, schemas.RATINGS, max_files_per_trigger)
        .writeStream.option("checkpointLocation", os.path.join(work, "checkpoint"))
        .foreachBatch(write)
    )
    _run(writer)
    return read_version(spark, days, DAY_COUNTS)[0]


# ---------------------------------------------------------------- alerts


READINGS = "rotten_tomatoes_id string, metric string, fetched_at timestamp, value bigint"
ALERTS = f"{READINGS}, previous_fetched_at timestamp, previous_value bigint"
ALERT_METRICS = ("audience_percent", "critic_percent")


def score_jumps(readings: DataFrame, points: int = 10) -> DataFrame:
    """Readings that differ from the page's reading before them by at least ``points``."""
    in_time = Window.partitionBy("rotten_tomatoes_id", "metric").orderBy("fetched_at")
    before = {f"previous_{c}": F.lag(c).over(in_time) for c in ("fetched_at", "value")}
    return readings.withColumns(before).filter(F.abs(F.col("value") - F.col("previous_value")) >= points)


def score_change_alerts(
    spark: SparkSession, source: str, work: str, points: int = 10, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Jumps of a page's percentages between two fetches, brought up to date by every micro-batch.

    A table of distinct readings takes in each batch, and the alerts follow from it.  So a row that arrives late
    takes its place by fetch time, and may add, change or withdraw alerts, however late it is.
    """
    table, alerts, key = os.path.join(work, "readings"), os.path.join(work, "table"), "rotten_tomatoes_id"

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        values = [v for m in ALERT_METRICS for v in (F.lit(m), F.col(m))]
        arrived = batch.select(key, "fetched_at", F.stack(F.lit(len(ALERT_METRICS)), *values).alias("metric", "value"))
        valid = arrived.filter((F.col("value") >= 0) & (F.col("value") < 10_000)).select(*current.columns)
        return current.unionByName(valid).groupBy(key, "metric", "fetched_at").agg(F.max("value").alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = merge_batch(table, READINGS, batch, batch_id, merge, key)
        readings, _ = read_version(batch.sparkSession, table, READINGS, buckets=touched)
        merge_batch(alerts, ALERTS, score_jumps(readings, points), batch_id, lambda _, found: found, key, touched)

    writer = (
        file_stream(spark, source, schemas.RATINGS, max_files_per_trigger)
        .writeStream.option("checkpointLocation", os.path.join(work, "checkpoint"))
        .foreachBatch(write)
    )
    _run(writer)
    return read_version(spark, alerts, ALERTS)[0]
