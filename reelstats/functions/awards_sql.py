"""DuckDB statements of the award-count and date rules, used to check the Spark columns."""

# Award counts: first match of each case-sensitive pattern, 0 when none.
NOMINATIONS = r"coalesce(TRY_CAST(nullif(regexp_extract({t}, '([0-9]+) nomination', 1), '') AS BIGINT), 0)"
WINS = r"coalesce(TRY_CAST(nullif(regexp_extract({t}, '([0-9]+) win', 1), '') AS BIGINT), 0)"
OSCAR_NOMINATIONS = r"coalesce(TRY_CAST(nullif(regexp_extract({t}, 'Nominated for ([0-9]+) Oscars', 1), '') AS BIGINT), 0)"
OSCAR_WINS = r"coalesce(TRY_CAST(nullif(regexp_extract({t}, 'Won ([0-9]+) Oscars', 1), '') AS BIGINT), 0)"
WINS_FALLBACK = (
    r"coalesce(TRY_CAST(nullif(regexp_extract({t}, '([0-9]+) win', 1), '') AS BIGINT), "
    r"TRY_CAST(nullif(regexp_extract({t}, '(?i:won) ([0-9]+)', 1), '') AS BIGINT), 0)"
)
RELEASE_YEAR = r"TRY_CAST(nullif(regexp_extract(substring({d}, 1, 4), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)"


def counts(t: str) -> str:
    """The four count expressions over text expression ``t``, aliased."""
    return ", ".join(
        [
            NOMINATIONS.format(t=t) + " AS nominations",
            WINS.format(t=t) + " AS wins",
            OSCAR_NOMINATIONS.format(t=t) + " AS oscar_nominations",
            OSCAR_WINS.format(t=t) + " AS oscar_wins",
        ]
    )


AWARD_FEATURES_SQL = f"SELECT imdb_id, fetched_at, omdb_awards, {counts('omdb_awards')} FROM awards"
OSCAR_WINS_SQL = f"SELECT imdb_id, fetched_at, omdb_awards, {OSCAR_WINS.format(t='omdb_awards')} AS oscar_wins FROM awards"
AWARD_WINS_SQL = f"SELECT imdb_id, fetched_at, omdb_awards, {WINS.format(t='omdb_awards')} AS wins FROM awards"
AWARD_NOMINATIONS_SQL = (
    f"SELECT imdb_id, fetched_at, omdb_awards, {NOMINATIONS.format(t='omdb_awards')} AS nominations FROM awards"
)
OSCAR_NOMINATIONS_SQL = (
    f"SELECT imdb_id, fetched_at, omdb_awards, {OSCAR_NOMINATIONS.format(t='omdb_awards')} AS oscar_nominations FROM awards"
)
AWARD_WINS_FALLBACK_SQL = (
    f"SELECT imdb_id, fetched_at, omdb_awards, {WINS_FALLBACK.format(t='omdb_awards')} AS wins FROM awards"
)
RELEASE_YEAR_SQL = (
    f"SELECT wikidata_id, publication_date, {RELEASE_YEAR.format(d='publication_date')} AS release_year FROM movies"
)

# Release timestamps: YYYY, YYYY-MM, YYYY-MM-DD in groups 1-3, +YYYY-MM-DDT00:00:00Z in groups 4-6.
_DATE_SHAPE = r"^(?:([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?|\+([0-9]{4})-([0-9]{2})-([0-9]{2})T00:00:00Z)$"


def _part(plain: int, signed: int) -> str:
    return (
        f"CAST(coalesce(nullif(regexp_extract(publication_date, '{_DATE_SHAPE}', {plain}), ''), "
        f"nullif(regexp_extract(publication_date, '{_DATE_SHAPE}', {signed}), '')) AS INTEGER)"
    )


RELEASE_TIMESTAMP_SQL = f"""
SELECT wikidata_id, publication_date,
       CASE WHEN regexp_matches(publication_date, '{_DATE_SHAPE}')
            THEN try(make_timestamp({_part(1, 4)}, coalesce({_part(2, 5)}, 1), coalesce({_part(3, 6)}, 1), 0, 0, 0)) END
       AS release_ts
FROM movies
"""
