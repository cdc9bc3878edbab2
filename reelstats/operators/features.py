"""Classifier inputs: award-count features, Oscar-count labels, splits and scaling.

Features (general nominations and wins) and the label (Oscar wins) are
parsed from the same award text, so a model of them describes an
association within the text, not a forecast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("nominations", "wins")
LABEL = "label"


def feature_table(facts: DataFrame) -> DataFrame:
    """One row per clean film row: id, year for splitting, the two features and the label."""
    return facts.select(
        "wikidata_id",
        "release_year",
        F.col("nominations").cast("bigint"),
        F.col("wins").cast("bigint"),
        F.col("oscar_wins").cast("bigint").alias(LABEL),
    )


def split_by_year(rows: DataFrame, cutoff: int = 2016) -> tuple[DataFrame, DataFrame]:
    """Rows released before ``cutoff`` and from ``cutoff`` on; null years are in neither."""
    return rows.filter(F.col("release_year") < cutoff), rows.filter(F.col("release_year") >= cutoff)


def uniform_from_content(seed: int, cols: Sequence[str]):
    """A number in [0, 1) derived from the seed and the row's values only.

    The top 53 bits of a 64-bit xxHash of (seed, values) become a double,
    so the draw does not depend on partitioning or row order, and a rerun
    with the same seed repeats it exactly.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / float(2**53)


def random_split(rows: DataFrame, seed: int = 42, test_share: float = 0.25) -> DataFrame:
    """Label each row ``train`` or ``test`` independently, with probability 1 - share and share."""
    u = uniform_from_content(seed, rows.columns)
    return rows.withColumn("split", F.when(u < test_share, F.lit("test")).otherwise(F.lit("train")))


def standardization(train: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Training mean and population standard deviation per feature; a zero spread becomes 1.

    This is the fitted scaler: a handful of numbers, computed by one
    distributed aggregate and returned to the driver as model parameters.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    out = {}
    for f in features:
        mean = row[f"m_{f}"] if row[f"m_{f}"] is not None else 0.0
        sd = row[f"s_{f}"]
        out[f] = (float(mean), float(sd) if sd else 1.0)
    return out


def standardize(rows: DataFrame, scale: dict[str, tuple[float, float]], suffix: str = "_std") -> DataFrame:
    """Add ``(value - mean) / deviation`` columns for each fitted feature."""
    return rows.withColumns(
        {f"{f}{suffix}": (F.col(f).cast("double") - mean) / sd for f, (mean, sd) in scale.items()}
    )


def standardize_features(train: DataFrame, test: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Train and test rows with their split name and standardized features, scaled by training rows."""
    scale = standardization(train, features)
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return standardize(both, scale).select("wikidata_id", "split", *[f"{f}_std" for f in features])
