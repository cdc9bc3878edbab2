"""Award counts parsed from award-summary text.

The summary text reads like ``Won 4 Oscars. Another 30 wins & 52
nominations.``.  Each count is the first match of a case-sensitive pattern;
a digit run is a maximal run of ASCII digits, so ``1,204 wins`` gives 204
and full-width digits never match.  No match, or null text, gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The phrases that carry each count.  The Oscar phrases need the plural,
# so "Won 1 Oscar." and "Nominated for 1 Oscar." count as 0.
NOMINATIONS_PATTERN = r"([0-9]+) nomination"
WINS_PATTERN = r"([0-9]+) win"
OSCAR_NOMINATIONS_PATTERN = r"Nominated for ([0-9]+) Oscars"
OSCAR_WINS_PATTERN = r"Won ([0-9]+) Oscars"
# The same phrases with the plural "s" left open, so a single Oscar counts too.
ANY_OSCAR_NOMINATIONS_PATTERN = r"Nominated for ([0-9]+) Oscar"
ANY_OSCAR_WINS_PATTERN = r"Won ([0-9]+) Oscar"
# Fallback for wins: "won N" in any letter case.
WON_PATTERN = r"(?i:won) ([0-9]+)"

COUNT_COLUMNS = ("nominations", "wins", "oscar_nominations", "oscar_wins")


def _to_col(text) -> Column:
    return F.col(text) if isinstance(text, str) else text


def first_count(text, pattern: str) -> Column:
    """The digits of group 1 of the first match of ``pattern`` as a bigint, or null.

    ``regexp_extract`` gives the empty string when nothing matches; group 1
    is never empty on a match, so empty means no match.  ``try_cast`` keeps
    an over-long digit run from failing the query under ANSI mode.
    """
    matched = F.regexp_extract(_to_col(text), pattern, 1)
    return F.nullif(matched, F.lit("")).try_cast("bigint")


def count_or_zero(text, pattern: str) -> Column:
    return F.coalesce(first_count(text, pattern), F.lit(0).cast("bigint"))


def nominations(text="omdb_awards") -> Column:
    return count_or_zero(text, NOMINATIONS_PATTERN)


def wins(text="omdb_awards") -> Column:
    return count_or_zero(text, WINS_PATTERN)


def oscar_nominations(text="omdb_awards", singular: bool = False) -> Column:
    """Oscar nominations; with ``singular``, "Nominated for 1 Oscar." counts as well."""
    return count_or_zero(text, ANY_OSCAR_NOMINATIONS_PATTERN if singular else OSCAR_NOMINATIONS_PATTERN)


def oscar_wins(text="omdb_awards", singular: bool = False) -> Column:
    """Oscars won; with ``singular``, "Won 1 Oscar." counts as well."""
    return count_or_zero(text, ANY_OSCAR_WINS_PATTERN if singular else OSCAR_WINS_PATTERN)


def wins_with_fallback(text="omdb_awards") -> Column:
    """Wins from an 'N win' phrase, else from a 'won N' phrase in any case, else 0."""
    return F.coalesce(
        first_count(text, WINS_PATTERN),
        first_count(text, WON_PATTERN),
        F.lit(0).cast("bigint"),
    )


def award_count_columns(text="omdb_awards") -> dict[str, Column]:
    """All four counts, keyed by output column name."""
    return {
        "nominations": nominations(text),
        "wins": wins(text),
        "oscar_nominations": oscar_nominations(text),
        "oscar_wins": oscar_wins(text),
    }
