"""DuckDB statements of the latest-fetch tables and the input profile."""

from reelstats.functions.awards_sql import counts

DEDUPE_RATINGS_SQL = """
SELECT rotten_tomatoes_id, r.imdb_id, r.audience_average, r.audience_percent, r.audience_ratings,
       r.critic_average, r.critic_percent, r.fetched_at
FROM (SELECT rotten_tomatoes_id, arg_max(ratings, fetched_at) AS r FROM ratings
      WHERE rotten_tomatoes_id IS NOT NULL GROUP BY rotten_tomatoes_id) t
"""

DEDUPE_AWARDS_SQL = """
SELECT imdb_id, a.omdb_awards, a.omdb_genres, a.omdb_plot, a.fetched_at
FROM (SELECT imdb_id, arg_max(awards, fetched_at) AS a FROM awards WHERE imdb_id IS NOT NULL GROUP BY imdb_id) t
"""


def _profile(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS source, '{key}' AS key_column,
       CAST(sum(k) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(k) FILTER (WHERE {key} IS NULL), 0) AS BIGINT) AS n_null_key,
       CAST(count(*) FILTER (WHERE {key} IS NOT NULL) AS BIGINT) AS n_distinct_keys,
       CAST(sum(rep) AS BIGINT) AS n_repeated_rows,
       CAST(count(*) FILTER (WHERE {key} IS NOT NULL AND k > 1) AS BIGINT) AS n_repeated_keys
FROM (SELECT {key}, sum(k) AS k, sum(k - 1) AS rep
      FROM (SELECT *, count(*) AS k FROM {table} GROUP BY ALL) r GROUP BY {key}) t"""


SOURCE_VALIDATION_SQL = "\nUNION ALL\n".join(
    _profile(t, k)
    for t, k in [("movies", "wikidata_id"), ("ratings", "rotten_tomatoes_id"), ("awards", "imdb_id"), ("genres", "wikidata_id")]
)

DAILY_FETCH_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER) AS fetch_day,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT rotten_tomatoes_id) AS BIGINT) AS n_pages
FROM ratings GROUP BY 1
"""

RATINGS_HISTORY_SQL = """
WITH fetches AS (SELECT DISTINCT rotten_tomatoes_id AS page, fetched_at AS seen, imdb_id, audience_average, audience_percent,
                        audience_ratings, critic_average, critic_percent FROM ratings WHERE rotten_tomatoes_id IS NOT NULL),
text AS (SELECT *, concat_ws('|', coalesce(imdb_id, '-'), coalesce(audience_average::VARCHAR, '-'),
                coalesce(audience_percent::VARCHAR, '-'), coalesce(audience_ratings::VARCHAR, '-'),
                coalesce(critic_average::VARCHAR, '-'), coalesce(critic_percent::VARCHAR, '-')) AS said FROM fetches),
starts AS (SELECT *, said IS DISTINCT FROM lag(said) OVER (PARTITION BY page ORDER BY seen) AS opens FROM text)
SELECT s.page AS rotten_tomatoes_id, s.seen AS valid_from,
       (SELECT min(n.seen) FROM starts n WHERE n.page = s.page AND n.opens AND n.seen > s.seen) AS valid_to,
       s.imdb_id, s.audience_average, s.audience_percent, s.audience_ratings, s.critic_average, s.critic_percent,
       (SELECT count(*) FROM starts f WHERE f.page = s.page AND f.seen >= s.seen AND NOT EXISTS
          (SELECT 1 FROM starts n WHERE n.page = s.page AND n.opens AND n.seen > s.seen AND n.seen <= f.seen)) AS n_fetches
FROM starts s WHERE s.opens
"""

FILM_MASTER_SQL = f"""
WITH pages AS ({DEDUPE_RATINGS_SQL}),
linked AS (SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY fetched_at DESC, rotten_tomatoes_id) AS place
           FROM pages WHERE imdb_id IS NOT NULL),
films AS (SELECT m.wikidata_id, m.label, m.imdb_id,
                 CASE WHEN o.rotten_tomatoes_id IS NOT NULL THEN 'page' WHEN l.rotten_tomatoes_id IS NOT NULL THEN 'film'
                      ELSE 'none' END AS linked_by,
                 coalesce(o.rotten_tomatoes_id, l.rotten_tomatoes_id) AS rating_page_id
          FROM movies m LEFT JOIN pages o ON o.rotten_tomatoes_id = m.rotten_tomatoes_id
          LEFT JOIN linked l ON l.imdb_id = m.imdb_id AND l.place = 1)
SELECT f.*, p.audience_average, p.audience_percent, p.audience_ratings, p.critic_average, p.critic_percent,
       a.omdb_awards AS awards, {counts('a.omdb_awards')}
FROM films f LEFT JOIN pages p ON p.rotten_tomatoes_id = f.rating_page_id
LEFT JOIN ({DEDUPE_AWARDS_SQL}) a ON a.imdb_id = f.imdb_id
"""
