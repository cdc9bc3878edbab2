"""DuckDB statements of the cleaning and join rules, over views movies, ratings, awards and genres."""

from reelstats.functions.awards_sql import RELEASE_YEAR, counts

# Films left-joined to ratings and inner-joined to award text, ratings rescaled.
JOINED_SQL = """
SELECT m.*, a.omdb_awards,
       r.audience_average / 10 AS r_audience_average, r.audience_percent / 100 AS r_audience_percent,
       r.audience_ratings AS r_audience_ratings,
       r.critic_average / 10 AS r_critic_average, r.critic_percent / 100 AS r_critic_percent
FROM movies m
LEFT JOIN ratings r ON m.imdb_id = r.imdb_id
JOIN awards a ON m.imdb_id = a.imdb_id
"""

CLEAN_FILMS_SQL = f"""
SELECT wikidata_id, imdb_id, label, enwiki_title, publication_date, director, cast_member, genre,
       country_of_origin, based_on, omdb_awards AS awards,
       r_audience_average AS audience_average, r_audience_percent AS audience_percent,
       r_audience_ratings AS audience_ratings, r_critic_average AS critic_average,
       r_critic_percent AS critic_percent,
       {RELEASE_YEAR.format(d='publication_date')} AS release_year,
       {counts('omdb_awards')}
FROM ({JOINED_SQL}) j
WHERE label IS NOT NULL AND label <> 'null'
  AND enwiki_title IS NOT NULL AND enwiki_title <> 'null'
  AND publication_date IS NOT NULL AND publication_date <> 'null'
  AND director[1] IS NOT NULL AND director[1] <> 'null'
  AND cast_member[1] IS NOT NULL AND cast_member[1] <> 'null'
  AND r_audience_average >= 0 AND r_audience_average < 10
  AND r_critic_average >= 0 AND r_critic_average < 10
  AND r_audience_percent >= 0 AND r_audience_percent < 100
  AND r_critic_percent >= 0 AND r_critic_percent < 100
"""

MOVIE_FACTS_SQL = CLEAN_FILMS_SQL

JOIN_RATINGS_SQL = """
SELECT m.wikidata_id, m.imdb_id, r.audience_average, r.audience_percent, r.audience_ratings,
       r.critic_average, r.critic_percent
FROM movies m LEFT JOIN ratings r ON m.imdb_id = r.imdb_id
"""

JOIN_AWARDS_SQL = """
SELECT m.wikidata_id, m.imdb_id, r.audience_average, r.critic_average, a.omdb_awards AS awards
FROM movies m LEFT JOIN ratings r ON m.imdb_id = r.imdb_id
JOIN awards a ON m.imdb_id = a.imdb_id
"""

PROJECT_COLUMNS_SQL = """
SELECT imdb_id, audience_average, audience_percent, audience_ratings, critic_average, critic_percent FROM ratings
"""

RESCALE_RATINGS_SQL = """
SELECT rotten_tomatoes_id, imdb_id, fetched_at, audience_average / 10 AS audience_average,
       audience_percent / 100 AS audience_percent, audience_ratings,
       critic_average / 10 AS critic_average, critic_percent / 100 AS critic_percent
FROM ratings
"""

FILTER_RATING_RANGES_SQL = f"""
SELECT * FROM ({RESCALE_RATINGS_SQL}) r
WHERE audience_average >= 0 AND audience_average < 10 AND critic_average >= 0 AND critic_average < 10
  AND audience_percent >= 0 AND audience_percent < 100 AND critic_percent >= 0 AND critic_percent < 100
"""

FILTER_REQUIRED_FIELDS_SQL = """
SELECT wikidata_id, label, enwiki_title, publication_date FROM movies
WHERE label IS NOT NULL AND label <> 'null' AND enwiki_title IS NOT NULL AND enwiki_title <> 'null'
  AND publication_date IS NOT NULL AND publication_date <> 'null'
"""

FILTER_REQUIRED_ARRAYS_SQL = """
SELECT wikidata_id, director, cast_member FROM movies
WHERE director[1] IS NOT NULL AND director[1] <> 'null' AND cast_member[1] IS NOT NULL AND cast_member[1] <> 'null'
"""

_RULES = [
    ("label", "label IS NULL OR label = 'null'"),
    ("enwiki_title", "enwiki_title IS NULL OR enwiki_title = 'null'"),
    ("publication_date", "publication_date IS NULL OR publication_date = 'null'"),
    ("director", "director[1] IS NULL OR director[1] = 'null'"),
    ("cast_member", "cast_member[1] IS NULL OR cast_member[1] = 'null'"),
    ("audience_average", "NOT coalesce(r_audience_average >= 0 AND r_audience_average < 10, false)"),
    ("critic_average", "NOT coalesce(r_critic_average >= 0 AND r_critic_average < 10, false)"),
    ("audience_percent", "NOT coalesce(r_audience_percent >= 0 AND r_audience_percent < 100, false)"),
    ("critic_percent", "NOT coalesce(r_critic_percent >= 0 AND r_critic_percent < 100, false)"),
]
_ANY = " OR ".join(f"({p})" for _, p in _RULES)

FILTER_REJECTIONS_SQL = (
    "SELECT rule, CAST(n AS BIGINT) AS n_failing FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {pred}) AS n FROM ({JOINED_SQL}) j" for name, pred in _RULES
    )
    + f"\nUNION ALL\nSELECT 'any' AS rule, count(*) FILTER (WHERE {_ANY}) AS n FROM ({JOINED_SQL}) j\n) t"
)

JOIN_GENRE_LABELS_SQL = """
SELECT e.wikidata_id, CAST(e.pos AS INTEGER) AS pos, e.genre_id, g.genre_label
FROM (SELECT wikidata_id, unnest(genre) AS genre_id, generate_subscripts(genre, 1) - 1 AS pos FROM movies) e
JOIN genres g ON g.wikidata_id = e.genre_id
WHERE e.genre_id IS NOT NULL AND g.genre_label IS NOT NULL AND g.genre_label <> 'null'
"""

MOVIE_FACTS_INCREMENTAL_SQL = f"""
SELECT wikidata_id, imdb_id, label, release_year, director, awards, audience_average, audience_percent,
       critic_average, critic_percent, nominations, wins, oscar_nominations, oscar_wins
FROM ({CLEAN_FILMS_SQL}) f
"""
