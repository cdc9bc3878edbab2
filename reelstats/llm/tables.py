"""Helpers that the corpus jobs share: input tables, intermediate tables and whole groups in Arrow streams."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelstats.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of inputs."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then start from files that every executor reaches, so a lost executor costs only
    the tasks it ran.  The folder is new for each call and stays until the shared folder is cleared.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Regroup a stream sorted by ``keys`` so that no group is cut between two tables."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        change = changes(table, *keys)
        last = int(change[-1]) if len(change) else 0
        if held and not all(held[-1][k][-1].equals(table[k][0]) for k in keys):
            yield pa.concat_tables(held)
            held = []
        if last:
            yield pa.concat_tables([*held, table.slice(0, last)])
            held = []
        held.append(table.slice(last))
    if held:
        yield pa.concat_tables(held)


def changes(table: pa.Table, *keys: str) -> np.ndarray:
    """Rows whose keys differ from those of the row before."""
    differs = np.zeros(max(0, table.num_rows - 1), dtype=bool)
    for k in keys:
        values = table[k].to_numpy()
        differs |= values[1:] != values[:-1]
    return np.flatnonzero(differs) + 1


def running_total(df: DataFrame, value: str, *order: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that come earlier in the order of the given columns.

    Rows are dealt out by range, each task adds up its own rows, and only one total per task goes to
    the driver.  ``order`` should tell rows apart; rows that it does not may come in any order.
    """
    spark = df.sparkSession
    names = df.columns

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = batch[value].to_numpy()
            sums = total + np.cumsum(values)
            own = dict(zip(names, batch.columns, strict=True))
            yield pa.record_batch(own | {"task": np.full(len(values), task, dtype=np.int64), "within": sums - values})
            total = int(sums[-1]) if len(sums) else total

    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType([*df.schema.fields, StructField("task", LongType()), StructField("within", LongType())])
    placed = stored(dealt.mapInArrow(within_task, schema), "ordered")
    totals = sorted((row.task, row.total) for row in placed.groupBy("task").agg(F.sum(value).alias("total")).collect())
    earlier, rows = 0, []
    for task, total in totals:
        rows.append((task, earlier))
        earlier += total
    starts = spark.createDataFrame(rows, "task long, earlier long")
    return placed.join(F.broadcast(starts), "task").select(*names, (F.col("earlier") + F.col("within")).alias("before"))
