"""Schema inference over JSON lines made up for this test."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from reelstats.sources.inference import read_json_inferred, schema_departures


def test_departures_from_the_declared_schema(spark, scratch):
    path = os.path.join(scratch, "rows.json")
    with open(path, "w") as f:
        f.write('{"id": 1, "score": 2, "when": "2018-01-01T00:00:00Z", "tags": [], "gone": null, "a.b": 1.0}\n')
        f.write('{"id": 2, "score": 2.5, "when": null, "tags": [null], "extra": ["x"]}\n')
    declared = T.StructType.fromDDL("id bigint, score bigint, when timestamp, tags array<string>, gone string, never double")
    got = schema_departures({"rows": (read_json_inferred(spark, path), declared)}).collect()
    assert {r.field: tuple(r)[2:] for r in got} == {
        "id": ("bigint", "bigint", True),
        "score": ("bigint", "double", False),
        "when": ("timestamp", "string", False),
        "tags": ("array<string>", "array<string>", True),
        "gone": ("string", None, None),
        "never": ("double", None, None),
        "a.b": (None, "double", None),
        "extra": (None, "array<string>", None),
    }
