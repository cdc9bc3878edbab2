"""DuckDB statements of the box, histogram and scatter tables."""

from reelstats.operators.directors_sql import DIRECTOR_COHORTS_SQL, DIRECTOR_PROFILE_SQL
from reelstats.operators.prepare_sql import CLEAN_FILMS_SQL

_WINNER_NOMINEE_LONG = f"""
SELECT 'winner' AS cohort, 'audience_average' AS metric, audience_average AS v FROM ({CLEAN_FILMS_SQL}) f WHERE oscar_wins > 0
UNION ALL SELECT 'winner', 'critic_average', critic_average FROM ({CLEAN_FILMS_SQL}) f WHERE oscar_wins > 0
UNION ALL SELECT 'nominee', 'audience_average', audience_average FROM ({CLEAN_FILMS_SQL}) f WHERE oscar_nominations > 0
UNION ALL SELECT 'nominee', 'critic_average', critic_average FROM ({CLEAN_FILMS_SQL}) f WHERE oscar_nominations > 0
"""

BOX_SUMMARY_SQL = f"""
WITH long AS ({_WINNER_NOMINEE_LONG}),
q AS (
  SELECT cohort, metric, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY cohort, metric
),
fences AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (
  SELECT l.cohort, l.metric, min(v) FILTER (WHERE v >= lo AND v <= hi) AS whisker_low,
         max(v) FILTER (WHERE v >= lo AND v <= hi) AS whisker_high
  FROM long l JOIN fences f ON l.cohort = f.cohort AND l.metric = f.metric GROUP BY l.cohort, l.metric
),
o AS (
  SELECT l.cohort, l.metric, count(*) FILTER (WHERE v < whisker_low OR v > whisker_high) AS n_outliers
  FROM long l JOIN w ON l.cohort = w.cohort AND l.metric = w.metric GROUP BY l.cohort, l.metric
),
grid AS (SELECT * FROM (VALUES ('winner', 'audience_average'), ('winner', 'critic_average'),
                              ('nominee', 'audience_average'), ('nominee', 'critic_average')) g(cohort, metric))
SELECT g.cohort, g.metric, CAST(coalesce(f.n, 0) AS BIGINT) AS n, f.q1, f.median, f.q3, w.whisker_low, w.whisker_high,
       f.median - 1.57 * f.iqr / sqrt(f.n) AS notch_low, f.median + 1.57 * f.iqr / sqrt(f.n) AS notch_high,
       CAST(o.n_outliers AS BIGINT) AS n_outliers
FROM grid g LEFT JOIN fences f ON g.cohort = f.cohort AND g.metric = f.metric
LEFT JOIN w ON g.cohort = w.cohort AND g.metric = w.metric
LEFT JOIN o ON g.cohort = o.cohort AND g.metric = o.metric
"""

COHORT_HISTOGRAM_SQL = f"""
WITH f AS ({CLEAN_FILMS_SQL}),
long AS (
  SELECT c.comparison, c.cohort, m.metric, CASE m.metric WHEN 'audience_average' THEN f.audience_average ELSE f.critic_average END AS v
  FROM f,
       (VALUES ('winner_vs_all', 'winner'), ('winner_vs_all', 'all'), ('all_vs_non_winner', 'all'),
               ('all_vs_non_winner', 'non_winner')) c(comparison, cohort),
       (VALUES ('audience_average'), ('critic_average')) m(metric)
  WHERE c.cohort = 'all' OR (c.cohort = 'winner' AND f.oscar_wins > 0) OR (c.cohort = 'non_winner' AND f.oscar_wins = 0)
),
raw AS (SELECT comparison, metric, min(v) AS lo0, max(v) AS hi0 FROM long GROUP BY comparison, metric),
bounds AS (
  SELECT comparison, metric, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM raw
),
binned AS (
  SELECT l.comparison, l.metric, l.cohort,
         list_sum(list_transform(range(1, 10), lambda i: CASE WHEN b.lo + i * (b.hi - b.lo) / 10 <= l.v THEN 1 ELSE 0 END)) AS bin
  FROM long l JOIN bounds b ON l.comparison = b.comparison AND l.metric = b.metric
),
counts AS (SELECT comparison, metric, cohort, bin, count(*) AS n FROM binned GROUP BY ALL),
cells AS (
  SELECT c.comparison, c.cohort, m.metric, bins.bin
  FROM (VALUES ('winner_vs_all', 'winner'), ('winner_vs_all', 'all'), ('all_vs_non_winner', 'all'),
               ('all_vs_non_winner', 'non_winner')) c(comparison, cohort),
       (VALUES ('audience_average'), ('critic_average')) m(metric),
       (SELECT unnest(range(0, 10)) AS bin) bins
)
SELECT cl.comparison, cl.metric, cl.cohort, CAST(cl.bin AS INTEGER) AS bin,
       b.lo + cl.bin * (b.hi - b.lo) / 10 AS bin_low, b.lo + (cl.bin + 1) * (b.hi - b.lo) / 10 AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM cells cl LEFT JOIN bounds b ON cl.comparison = b.comparison AND cl.metric = b.metric
LEFT JOIN counts c ON cl.comparison = c.comparison AND cl.metric = c.metric AND cl.cohort = c.cohort AND cl.bin = c.bin
"""

_PLOTS = [
    ("audience_avg_vs_pct", "audience_average", "audience_percent",
     [("no_wins", "wins = 0"), ("some_wins", "wins > 0"), ("oscar_winners", "wins > 0 AND oscar_wins > 0")]),
    ("critic_avg_vs_pct", "critic_average", "critic_percent",
     [("no_wins", "wins = 0"), ("some_wins", "wins > 0"), ("oscar_winners", "wins > 0 AND oscar_wins > 0")]),
    ("audience_vs_critic_avg", "audience_average", "critic_average",
     [("neither", "oscar_nominations = 0 AND oscar_wins = 0"), ("nominee", "oscar_nominations > 0"),
      ("winner", "oscar_wins > 0")]),
    ("audience_vs_critic_pct", "audience_percent", "critic_percent",
     [("neither", "oscar_nominations = 0 AND oscar_wins = 0"), ("nominee", "oscar_nominations > 0"),
      ("winner", "oscar_wins > 0")]),
]

COHORT_SCATTER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{plot}' AS plot, '{name}' AS cohort, CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y, "
    f"CAST(count(*) AS BIGINT) AS n FROM ({CLEAN_FILMS_SQL}) f WHERE {pred} GROUP BY {x}, {y}"
    for plot, x, y, cohorts in _PLOTS
    for name, pred in cohorts
)


def _film_points(plot: str, cohort: str, test: str) -> str:
    return f"""
SELECT '{plot}' AS plot, '{cohort}' AS cohort, CAST(NULL AS VARCHAR) AS director_id, audience_average AS x, critic_average AS y,
       count(*) AS n
FROM ({CLEAN_FILMS_SQL}) f WHERE {test} GROUP BY audience_average, critic_average"""


AWARD_COHORT_SCATTER_SQL = "\nUNION ALL\n".join(
    [
        _film_points("general_awards", "no_award", "wins = 0 AND nominations = 0"),
        _film_points("general_awards", "some_nomination", "nominations > 0"),
        _film_points("general_awards", "some_win", "wins > 0"),
        _film_points("oscars", "neither", "oscar_nominations = 0 AND oscar_wins = 0"),
        _film_points("oscars", "nominee", "oscar_nominations > 0"),
        _film_points("oscars", "nominee_winner", "oscar_nominations > 0 AND oscar_wins > 0"),
        f"""
SELECT 'directors', cohort, director_id, avg_audience_average, avg_critic_average, 1
FROM ({DIRECTOR_COHORTS_SQL}) c JOIN ({DIRECTOR_PROFILE_SQL}) p USING (director_id)""",
    ]
)
