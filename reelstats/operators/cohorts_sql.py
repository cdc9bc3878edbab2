"""DuckDB statements of the cohort sizes and the year split."""

from reelstats.operators.prepare_sql import CLEAN_FILMS_SQL


def cohort_sizes_sql(cohorts: list[tuple[str, str]]) -> str:
    """Sizes of (name, predicate) cohorts over the clean films; every cohort appears."""
    parts = [
        f"SELECT '{name}' AS cohort, CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS n_rows, "
        f"CAST(count(DISTINCT wikidata_id) FILTER (WHERE {pred}) AS BIGINT) AS n_films FROM ({CLEAN_FILMS_SQL}) f"
        for name, pred in cohorts
    ]
    return "\nUNION ALL\n".join(parts)


WIN_COHORTS_SQL = cohort_sizes_sql(
    [("no_wins", "wins = 0"), ("some_wins", "wins > 0"), ("oscar_winners", "wins > 0 AND oscar_wins > 0")]
)
OSCAR_COHORTS_SQL = cohort_sizes_sql(
    [
        ("nominee", "oscar_nominations > 0"),
        ("winner", "oscar_wins > 0"),
        ("neither", "oscar_nominations = 0 AND oscar_wins = 0"),
        ("non_winner", "oscar_wins = 0"),
    ]
)
NOMINEE_WINNER_COHORTS_SQL = cohort_sizes_sql(
    [
        ("neither", "oscar_nominations = 0 AND oscar_wins = 0"),
        ("nominee", "oscar_nominations > 0"),
        ("nominee_winner", "oscar_nominations > 0 AND oscar_wins > 0"),
    ]
)
GENERAL_AWARD_COHORTS_SQL = cohort_sizes_sql(
    [("no_award", "wins = 0 AND nominations = 0"), ("some_nomination", "nominations > 0"), ("some_win", "wins > 0")]
)

SPLIT_BY_YEAR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS split, CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS n_rows, "
    f"CAST(count(DISTINCT wikidata_id) FILTER (WHERE {pred}) AS BIGINT) AS n_films, "
    f"min(release_year) FILTER (WHERE {pred}) AS min_year, max(release_year) FILTER (WHERE {pred}) AS max_year "
    f"FROM ({CLEAN_FILMS_SQL}) f"
    for name, pred in [("train", "release_year < 2016"), ("test", "release_year >= 2016")]
)
