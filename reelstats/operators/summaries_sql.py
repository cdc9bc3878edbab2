"""DuckDB statements of the group summaries."""

from reelstats.operators.prepare_sql import CLEAN_FILMS_SQL, JOIN_GENRE_LABELS_SQL

_AGGS = """CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT wikidata_id) AS BIGINT) AS n_films,
       avg(CAST(audience_average AS DECIMAL(38,12))) AS mean_audience_average, avg(CAST(critic_average AS DECIMAL(38,12))) AS mean_critic_average,
       CAST(count(*) FILTER (WHERE oscar_wins > 0) AS BIGINT) AS n_oscar_winner_rows"""

COUNTRY_RATING_SUMMARY_SQL = f"SELECT country_of_origin, {_AGGS} FROM ({CLEAN_FILMS_SQL}) f GROUP BY country_of_origin"

RELEASE_YEAR_SUMMARY_SQL = f"""SELECT release_year, {_AGGS},
       CAST(count(*) FILTER (WHERE oscar_nominations > 0) AS BIGINT) AS n_oscar_nominee_rows
FROM ({CLEAN_FILMS_SQL}) f GROUP BY release_year"""

GENRE_RATING_SUMMARY_SQL = f"""
WITH labels AS (
  SELECT DISTINCT wikidata_id, lower(regexp_replace(genre_label, '^\\s+|\\s+$', '', 'g')) AS genre_label
  FROM ({JOIN_GENRE_LABELS_SQL}) g
)
SELECT l.genre_label, {_AGGS.replace('wikidata_id', 'f.wikidata_id')}
FROM ({CLEAN_FILMS_SQL}) f JOIN labels l ON f.wikidata_id = l.wikidata_id
GROUP BY l.genre_label
"""

CAST_PROFILE_SQL = f"""
SELECT cast_id, CAST(count(*) AS BIGINT) AS n_credits, CAST(count(DISTINCT wikidata_id) AS BIGINT) AS n_films,
       avg(CAST(audience_average AS DECIMAL(38,12))) AS avg_audience_average, avg(CAST(critic_average AS DECIMAL(38,12))) AS avg_critic_average,
       avg(oscar_wins) AS avg_oscar_wins
FROM (SELECT unnest(cast_member) AS cast_id, wikidata_id, audience_average, critic_average, oscar_wins
      FROM ({CLEAN_FILMS_SQL}) f) c
WHERE cast_id IS NOT NULL AND cast_id <> 'null'
GROUP BY cast_id
"""


def _genre_regression() -> str:
    from reelstats.operators.stats_sql import regression_sql

    rows = f"""
SELECT l.genre_label, f.audience_average, f.audience_percent, f.critic_average, f.critic_percent
FROM ({CLEAN_FILMS_SQL}) f
JOIN (SELECT DISTINCT wikidata_id, lower(regexp_replace(genre_label, '^\\s+|\\s+$', '', 'g')) AS genre_label
      FROM ({JOIN_GENRE_LABELS_SQL}) g) l ON f.wikidata_id = l.wikidata_id"""
    return regression_sql(rows, ["genre_label"])


GENRE_REGRESSION_SQL = _genre_regression()
