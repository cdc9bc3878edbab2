"""Rank correlations of score columns, from counts of distinct value pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.stats import AUDIENCE_PAIR, CRITIC_PAIR, grid, unpivot_pairs
from reelstats.session import materialize


def ranked_pairs(rows: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """(pair, n, total, and for x and y: place, mean rank, rows with an equal value) per distinct value pair."""
    counts = materialize(unpivot_pairs(rows, pairs, "pair").groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("n")))
    for value in ("x", "y"):
        earlier = Window.partitionBy("pair").orderBy(value)
        own = counts.groupBy("pair", value).agg(F.sum("n").alias(f"equal_{value}"))
        own = own.select(
            F.col("pair").alias("own_pair"),
            F.col(value).alias("own_value"),
            f"equal_{value}",
            (F.row_number().over(earlier) - 1).alias(f"place_{value}"),
            (F.sum(f"equal_{value}").over(earlier) - (F.col(f"equal_{value}") - 1) / 2).alias(f"rank_{value}"),
        )
        counts = counts.join(own, (F.col("pair") == F.col("own_pair")) & (F.col(value) == F.col("own_value"))).drop("own_pair", "own_value")
    whole = Window.partitionBy("pair")
    return materialize(counts.withColumns({"total": F.sum("n").over(whole), "last_x": F.max("place_x").over(whole), "last_y": F.max("place_y").over(whole)}))


def ordered_alike(ranked: DataFrame) -> DataFrame:
    """(pair, difference): row pairs that x and y order alike, less those that they order oppositely.

    Two different places differ first at one binary digit, where the smaller has a 0.  Rows that agree on all
    digits before one of x and before one of y thus form a group in which four counts tell how many pairs
    differ first at just these two digits, and in which direction.  So every pair is counted once, by sums
    that start in each task, without comparing or sorting rows.
    """
    digits = lambda last: F.explode(F.sequence(F.lit(0), F.length(F.bin(last)) - 1))
    levels = ranked.select("*", digits("last_x").alias("i")).select("*", digits("last_y").alias("j"))
    at = lambda place, level: F.expr(f"shiftright({place}, {level})")
    groups = levels.select("pair", "i", "j", at("place_x", "i").alias("x"), at("place_y", "j").alias("y"), "n")
    rows = lambda x, y: F.sum(F.when((F.col("x") % 2 == x) & (F.col("y") % 2 == y), F.col("n")).otherwise(0)).cast("decimal(19,0)")
    counted = groups.groupBy("pair", "i", "j", F.expr("shiftright(x, 1)"), F.expr("shiftright(y, 1)")).agg(
        (rows(0, 0) * rows(1, 1) - rows(0, 1) * rows(1, 0)).alias("difference")
    )
    return counted.groupBy("pair").agg(F.sum("difference").alias("difference"))


def rank_correlation(facts: DataFrame, pairs: Sequence[tuple[str, str, str]] = (AUDIENCE_PAIR, CRITIC_PAIR)) -> DataFrame:
    """Spearman's and Kendall's (tau-b) correlation of each pair of columns.

    All rows count, equal values share their mean rank, and work after the first count grows with distinct
    values instead of films.  Both are null with fewer than two rows or where a column is constant.
    """
    ranked = ranked_pairs(facts, pairs)
    middle = (F.col("total") + 1) / 2
    apart = {v: F.col(f"rank_{v}") - middle for v in ("x", "y")}
    row_pairs = lambda n: n.cast("double") * (n.cast("double") - 1) / 2
    untied = lambda v: row_pairs(F.max("total")) - F.sum(F.col("n") * (F.col(f"equal_{v}") - 1) / 2.0)
    sums = ranked.groupBy("pair").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * apart["x"] * apart["y"]).alias("sxy"),
        *[F.sum(F.col("n") * apart[v] * apart[v]).alias(f"s{v}{v}") for v in ("x", "y")],
        *[untied(v).alias(f"untied_{v}") for v in ("x", "y")],
    )
    full = grid(facts, [("pair", [p for p, _, _ in pairs])]).join(sums, "pair", "left").join(ordered_alike(ranked), "pair", "left")
    varied = (F.col("sxx") > 0) & (F.col("syy") > 0)
    clamped = lambda c: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c))
    return full.select(
        "pair",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(varied, clamped(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))).alias("spearman"),
        F.when(varied, clamped(F.col("difference").cast("double") / F.sqrt(F.col("untied_x") * F.col("untied_y")))).alias("kendall"),
    )
