"""DuckDB statement of the row counts the full analysis writes."""

from reelstats.operators.directors_sql import DIRECTOR_CREDITS_SQL, DIRECTOR_PROFILE_SQL
from reelstats.operators.prepare_sql import CLEAN_FILMS_SQL

FULL_ANALYSIS_RUN_SQL = f"""
SELECT 'movie_facts' AS output, CAST(count(*) AS BIGINT) AS n_rows FROM ({CLEAN_FILMS_SQL}) a
UNION ALL SELECT 'director_credits', CAST(count(*) AS BIGINT) FROM ({DIRECTOR_CREDITS_SQL}) b
UNION ALL SELECT 'director_profile', CAST(count(*) AS BIGINT) FROM ({DIRECTOR_PROFILE_SQL}) c
UNION ALL SELECT 'train', CAST(count(*) AS BIGINT) FROM ({CLEAN_FILMS_SQL}) d WHERE release_year < 2016
UNION ALL SELECT 'test', CAST(count(*) AS BIGINT) FROM ({CLEAN_FILMS_SQL}) e WHERE release_year >= 2016
UNION ALL SELECT 'prediction_table', CAST(count(*) AS BIGINT) FROM ({CLEAN_FILMS_SQL}) f WHERE release_year >= 2016
"""

_SHARED = """wikidata_id, imdb_id, label, awards, audience_average, audience_percent, critic_average, critic_percent,
       release_year, nominations, wins, oscar_nominations, oscar_wins"""

EXPORTED_TABLES_SQL = f"""
WITH facts AS ({CLEAN_FILMS_SQL})
SELECT 'movie_facts' AS output, CAST(NULL AS VARCHAR) AS director_id, {_SHARED} FROM facts
UNION ALL SELECT 'director_credits', director_id, {_SHARED} FROM ({DIRECTOR_CREDITS_SQL}) c
UNION ALL SELECT 'train', NULL, {_SHARED} FROM facts WHERE release_year < 2016
UNION ALL SELECT 'test', NULL, {_SHARED} FROM facts WHERE release_year >= 2016
"""
