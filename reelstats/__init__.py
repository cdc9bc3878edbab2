"""reelstats: film ratings and awards analytics on Spark.

The library cleans and joins film items, review-aggregator ratings and
award-summary text, builds director, cast, genre and cohort profiles,
computes regressions, significance tests and distribution summaries, and
trains and compares classifiers of Oscar outcomes.  Every operator takes
and returns DataFrames, so row-level work stays distributed.
"""

__version__ = "0.1.0"
