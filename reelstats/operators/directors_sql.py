"""DuckDB statements of the director credit and profile rules."""

from reelstats.operators.prepare_sql import CLEAN_FILMS_SQL, JOIN_GENRE_LABELS_SQL

DIRECTOR_CREDITS_SQL = f"""
SELECT director_id, wikidata_id, imdb_id, label, audience_average, critic_average, audience_percent,
       critic_percent, awards, release_year, nominations, wins, oscar_nominations, oscar_wins
FROM (SELECT unnest(director) AS director_id, * FROM ({CLEAN_FILMS_SQL}) f) c
WHERE director_id IS NOT NULL
"""

DIRECTOR_PROFILE_SQL = f"""
SELECT director_id, avg(CAST(audience_average AS DECIMAL(38,12))) AS avg_audience_average, avg(CAST(critic_average AS DECIMAL(38,12))) AS avg_critic_average,
       avg(nominations) AS avg_nominations, avg(wins) AS avg_wins, avg(oscar_wins) AS avg_oscar_wins,
       avg(oscar_nominations) AS avg_oscar_nominations
FROM ({DIRECTOR_CREDITS_SQL}) c GROUP BY director_id
"""

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM ({DIRECTOR_CREDITS_SQL}) c
WHERE director_id IS NOT NULL AND label IS NOT NULL AND audience_average IS NOT NULL
  AND critic_average IS NOT NULL AND audience_percent IS NOT NULL AND critic_percent IS NOT NULL
  AND release_year IS NOT NULL
"""

DIRECTOR_COHORTS_SQL = f"""
SELECT 'nominated' AS cohort, director_id FROM ({DIRECTOR_PROFILE_SQL}) p WHERE avg_oscar_nominations > 0
UNION ALL SELECT 'winner', director_id FROM ({DIRECTOR_PROFILE_SQL}) p WHERE avg_oscar_wins > 0
UNION ALL SELECT 'neither', director_id FROM ({DIRECTOR_PROFILE_SQL}) p
  WHERE avg_oscar_nominations = 0 AND avg_oscar_wins = 0
"""

DIRECTOR_CRITIC_MEANS_SQL = f"""
SELECT director_id, avg(CAST(critic_average AS DECIMAL(38,12))) AS mean_critic_average, avg(CAST(critic_percent AS DECIMAL(38,12))) AS mean_critic_percent
FROM ({DIRECTOR_CREDITS_SQL}) c GROUP BY director_id
"""

DIRECTOR_AWARD_RECORD_SQL = f"""
SELECT director_id, CAST(count(*) AS BIGINT) AS n_credits, CAST(count(DISTINCT wikidata_id) AS BIGINT) AS n_films,
       CAST(sum(oscar_wins) AS BIGINT) AS sum_oscar_wins, CAST(sum(oscar_nominations) AS BIGINT) AS sum_oscar_nominations,
       CAST(sum(wins) AS BIGINT) AS sum_wins, CAST(sum(nominations) AS BIGINT) AS sum_nominations,
       min(release_year) AS first_year, max(release_year) AS last_year
FROM ({DIRECTOR_CREDITS_SQL}) c GROUP BY director_id
"""

DIRECTOR_FILMOGRAPHY_SQL = f"""
SELECT director_id, CAST(count(*) AS BIGINT) AS n_credits,
       list(label ORDER BY label, audience_average, critic_average) AS titles,
       list(audience_average ORDER BY label, audience_average, critic_average) AS audience_averages,
       list(critic_average ORDER BY label, audience_average, critic_average) AS critic_averages,
       avg(CAST(audience_average AS DECIMAL(38,12))) AS mean_audience_average, avg(CAST(critic_average AS DECIMAL(38,12))) AS mean_critic_average
FROM ({DIRECTOR_CREDITS_SQL}) c GROUP BY director_id
"""

DIRECTOR_TOP_GENRE_SQL = f"""
WITH labels AS (
  SELECT DISTINCT wikidata_id, lower(regexp_replace(genre_label, '^\\s+|\\s+$', '', 'g')) AS genre_label
  FROM ({JOIN_GENRE_LABELS_SQL}) g
), counted AS (
  SELECT c.director_id, l.genre_label, count(*) AS n
  FROM ({DIRECTOR_CREDITS_SQL}) c JOIN labels l ON c.wikidata_id = l.wikidata_id
  GROUP BY c.director_id, l.genre_label
)
SELECT director_id, arg_min(genre_label, (-n, genre_label)) AS top_genre, CAST(max(n) AS BIGINT) AS n_credits
FROM counted GROUP BY director_id
"""


def _director_oscar_t_test() -> str:
    from reelstats.operators.stats_sql import pooled_t_sql

    samples = "\nUNION ALL\n".join(
        f"SELECT '{m}' AS metric, CASE WHEN avg_oscar_wins > 0 THEN 1 ELSE 2 END AS g, avg_{m} AS v "
        f"FROM ({DIRECTOR_PROFILE_SQL}) p WHERE avg_oscar_wins >= 0"
        for m in ("audience_average", "critic_average")
    )
    return f"""
SELECT metric, CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, mean1, mean2, t, df, p_value
FROM ({pooled_t_sql(samples, "metric", ("n", "mean1", "mean2", ""))}) x
"""


DIRECTOR_OSCAR_T_TEST_SQL = _director_oscar_t_test()

DIRECTOR_GENRE_PROFILE_SQL = f"""
WITH labels AS (
  SELECT DISTINCT wikidata_id, lower(regexp_replace(genre_label, '^\\s+|\\s+$', '', 'g')) AS genre_label
  FROM ({JOIN_GENRE_LABELS_SQL}) g
)
SELECT c.director_id, l.genre_label, CAST(count(*) AS BIGINT) AS n_credits,
       CAST(count(DISTINCT c.wikidata_id) AS BIGINT) AS n_films,
       avg(CAST(c.audience_average AS DECIMAL(38,12))) AS mean_audience_average,
       avg(CAST(c.critic_average AS DECIMAL(38,12))) AS mean_critic_average
FROM ({DIRECTOR_CREDITS_SQL}) c JOIN labels l ON c.wikidata_id = l.wikidata_id
GROUP BY c.director_id, l.genre_label
"""

DIRECTOR_AFTER_FIRST_OSCAR_SQL = f"""
WITH credits AS (SELECT * FROM ({DIRECTOR_CREDITS_SQL}) c WHERE release_year IS NOT NULL),
first AS (SELECT director_id, min(release_year) AS y FROM credits WHERE oscar_wins > 0 GROUP BY director_id)
SELECT director_id, y AS first_oscar_year,
       count(DISTINCT wikidata_id) FILTER (WHERE release_year < y) AS n_films_before,
       count(DISTINCT wikidata_id) FILTER (WHERE release_year > y) AS n_films_after,
       avg(audience_average) FILTER (WHERE release_year < y) AS avg_audience_before,
       avg(audience_average) FILTER (WHERE release_year > y) AS avg_audience_after,
       avg(critic_average) FILTER (WHERE release_year < y) AS avg_critic_before,
       avg(critic_average) FILTER (WHERE release_year > y) AS avg_critic_after
FROM credits JOIN first USING (director_id) GROUP BY director_id, y
"""
