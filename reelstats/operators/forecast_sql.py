"""DuckDB statement of the earlier records behind the critic score forecast."""

from reelstats.operators.directors_sql import DIRECTOR_CREDITS_SQL
from reelstats.operators.prepare_sql import CLEAN_FILMS_SQL

EARLIER_RECORDS_SQL = f"""
WITH films AS (SELECT * FROM ({CLEAN_FILMS_SQL}) f WHERE release_year IS NOT NULL),
cast_credits AS (SELECT * FROM (SELECT unnest(cast_member) AS person, release_year, critic_average FROM films) c
                 WHERE person IS NOT NULL AND person <> 'null')
SELECT wikidata_id, release_year,
       (SELECT avg(c.critic_average) FROM ({DIRECTOR_CREDITS_SQL}) c
        WHERE list_contains(f.director, c.director_id) AND c.release_year < f.release_year) AS director_record,
       (SELECT avg(c.critic_average) FROM cast_credits c
        WHERE list_contains(f.cast_member, c.person) AND c.release_year < f.release_year) AS cast_record,
       critic_average AS truth
FROM films f
"""
