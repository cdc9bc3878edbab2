"""Schemas inferred from JSON inputs, and where these depart from the declared ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines with types inferred from every value; text stays text, also where it looks like a time."""
    return spark.read.option("mode", "FAILFAST").option("inferTimestamp", "false").json(path)


def schema_departures(tables: Mapping[str, tuple[DataFrame, T.StructType]]) -> DataFrame:
    """One row per source and field: declared and inferred type, and whether both are equal.

    ``tables`` maps a source name to its inferred table and declared schema.  A field without any value has no
    inferred type, a field that isn't declared no declared one; matches is null for both.  Each table is read
    once more, to find the fields that only ever hold null.
    """
    rows, spark = [], None
    for source, (table, declared) in tables.items():
        spark = table.sparkSession
        names = table.columns
        quoted = [F.col("`" + n.replace("`", "``") + "`") for n in names]
        filled = table.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(quoted)]).first() if names else ()
        inferred = {n: table.schema[n].dataType.simpleString() for n, count in zip(names, filled, strict=True) if count}
        known = {f.name: f.dataType.simpleString() for f in declared.fields}
        for field in [*known, *[n for n in names if n not in known]]:
            both = known.get(field), inferred.get(field)
            rows.append((source, field, *both, both[0] == both[1] if None not in both else None))
    return spark.createDataFrame(rows, "source string, field string, declared_type string, inferred_type string, matches boolean")
