"""Award-text counts and date parsing on hand-written values, including odd ones."""

from __future__ import annotations

import datetime

import pytest

from reelstats.functions import awards, dates

AWARD_CASES = [
    # text, nominations, wins, oscar_nominations, oscar_wins
    ("Won 4 Oscars. Another 30 wins & 52 nominations.", 52, 30, 0, 4),
    ("Won 1 Oscar. Another 5 wins & 9 nominations.", 9, 5, 0, 0),
    ("Nominated for 3 Oscars. Another 1 win & 1 nomination.", 1, 1, 3, 0),
    ("Nominated for 1 Oscar. Another 2 nominations.", 2, 0, 0, 0),
    ("Nominated for 5 Oscars. Won 2 Oscars.", 0, 0, 5, 2),
    ("Won 2 Golden Globes. Another 7 wins.", 0, 7, 0, 0),
    ("3 wins & 2 wins", 0, 3, 0, 0),
    ("1,204 wins", 0, 204, 0, 0),
    ("won 2 oscars", 0, 0, 0, 0),
    ("N/A", 0, 0, 0, 0),
    ("", 0, 0, 0, 0),
    (None, 0, 0, 0, 0),
    ("Won  2 Oscars.  Another 3  wins", 0, 0, 0, 0),
    ("３ wins & ４ nominations.", 0, 0, 0, 0),
    ("99999999999999999999999 wins", 0, 0, 0, 0),
]


def test_award_counts(spark):
    df = spark.createDataFrame([(t,) for t, *_ in AWARD_CASES], "omdb_awards string")
    got = df.select("omdb_awards", *[c.alias(n) for n, c in awards.award_count_columns().items()]).collect()
    expected = {t: tuple(v) for t, *v in AWARD_CASES}
    for r in got:
        assert (r.nominations, r.wins, r.oscar_nominations, r.oscar_wins) == expected[r.omdb_awards]


def test_wins_fallback(spark):
    rows = [("Won 2 Oscars.", 2), ("WON 3 Golden Globes", 3), ("4 wins & won 9", 4), ("nothing", 0), (None, 0)]
    df = spark.createDataFrame([(t,) for t, _ in rows], "omdb_awards string")
    got = {r.omdb_awards: r.w for r in df.select("omdb_awards", awards.wins_with_fallback().alias("w")).collect()}
    assert got == dict(rows)


@pytest.mark.parametrize(
    "text,year",
    [
        ("2014-05-03", 2014),
        ("2014", 2014),
        ("+2007-04-18T00:00:00Z", 200),
        ("unknown", None),
        ("null", None),
        (None, None),
        ("199", 199),
        (" 201", 201),
        ("-12-", None),
        ("-120-01", -120),
        ("12.5", None),
    ],
)
def test_release_year(spark, text, year):
    df = spark.createDataFrame([(text,)], "publication_date string")
    assert df.select(dates.release_year().alias("y")).first().y == year


@pytest.mark.parametrize(
    "text,day",
    [
        ("2014-05-03", datetime.datetime(2014, 5, 3)),
        ("+2007-04-18T00:00:00Z", datetime.datetime(2007, 4, 18)),
        ("2005-02", datetime.datetime(2005, 2, 1)),
        ("1999", datetime.datetime(1999, 1, 1)),
        ("2015-02-30", None),
        ("2015-13", None),
        ("unknown", None),
        ("+2014", None),
        (None, None),
    ],
)
def test_release_timestamp(spark, text, day):
    df = spark.createDataFrame([(text,)], "publication_date string")
    got = df.select(dates.release_timestamp().alias("ts")).first().ts
    assert got == day


def test_nested_casts(spark):
    from reelstats.functions import nested

    df = spark.createDataFrame(
        [(["L1", None, "L2"], ["D1", None]), (None, None), ([], ["D2"])],
        "filming_location array<string>, director array<string>",
    )
    rows = df.select(nested.array_as_text().alias("t"), nested.as_text_array().alias("d")).collect()
    assert rows[0].t is not None and rows[0].t.index("L1") < rows[0].t.index("L2")
    assert rows[0].d == ["D1", None]
    assert rows[1].t is None and rows[1].d is None
    assert rows[2].t is not None and rows[2].d == ["D2"]


def _python_count(text, pattern):
    import re

    if text is None:
        return 0
    m = re.search(pattern, text)
    return int(m.group(1)) if m else 0


def test_award_counts_match_python_on_generated_text(spark):
    # Made-up summaries assembled from award phrases, digits in several forms and noise.
    rng = __import__("numpy").random.default_rng(21)
    pieces = ["Won ", "won ", "Nominated for ", "Oscars", "Oscar", " wins", " win", " nominations", " nomination",
              ". ", " & ", "Another ", "1", "12", "3,4", "５", "0", "99", "  ", "N/A", "Golden Globes"]
    texts = ["".join(rng.choice(pieces, size=int(rng.integers(1, 9)))) for _ in range(400)] + [None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "omdb_awards string")
    got = df.select("omdb_awards", *[c.alias(n) for n, c in awards.award_count_columns().items()]).collect()
    patterns = {
        "nominations": r"([0-9]+) nomination",
        "wins": r"([0-9]+) win",
        "oscar_nominations": r"Nominated for ([0-9]+) Oscars",
        "oscar_wins": r"Won ([0-9]+) Oscars",
    }
    for r in got:
        for name, pat in patterns.items():
            assert r[name] == _python_count(r.omdb_awards, pat), (r.omdb_awards, name)


def test_release_year_matches_python_on_generated_text(spark):
    import re

    # Made-up date texts: real shapes, signs, spaces and junk.
    rng = __import__("numpy").random.default_rng(5)
    alphabet = list("0123456789+- Tx:.")
    texts = ["".join(rng.choice(alphabet, size=int(rng.integers(0, 12)))) for _ in range(400)] + ["2014-05-03", None]
    df = spark.createDataFrame([(t,) for t in texts], "publication_date string")
    got = df.select("publication_date", dates.release_year().alias("y")).collect()
    for r in got:
        t = r.publication_date
        m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", t[:4]) if t is not None else None
        assert r.y == (int(m.group(1)) if m else None), t
