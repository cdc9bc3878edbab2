"""Rank correlation, matched winners, intervals, title links, circles, as-of scores and alerts against brute force."""

from __future__ import annotations

import datetime
import itertools
import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from reelstats import schemas
from reelstats.operators import circles, crawl, matching, ranks, titles
from reelstats.plans import jobs
from reelstats.sources.tables import read_table
from reelstats.streaming.jobs import score_change_alerts

GENRE_SETS = "release_year int, genres array<string>, winner boolean"
FILM = "wikidata_id string, release_year int, genre array<string>, director array<string>, cast_member array<string>, audience_average double, critic_average double, oscar_wins bigint"


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return jobs.movie_facts(spark, os.path.join(data_root, "odd"))


def brute_correlations(x, y):
    mean_rank = lambda v: np.array([(v < a).sum() + ((v == a).sum() + 1) / 2 for a in v])
    a, b = np.sign(x[:, None] - x), np.sign(y[:, None] - y)
    return np.corrcoef(mean_rank(x), mean_rank(y))[0, 1], (a * b).sum() / math.sqrt((a**2).sum() * (b**2).sum())


def test_rank_correlation_equals_comparison_of_all_pairs(spark, facts):
    rows = facts.toPandas()
    got = {r.pair: r for r in ranks.rank_correlation(facts).collect()}
    for name in ("audience", "critic"):
        want = brute_correlations(rows[f"{name}_average"].to_numpy(), rows[f"{name}_percent"].to_numpy())
        assert got[name].n == len(rows) and np.allclose((got[name].spearman, got[name].kendall), want, rtol=1e-9)


def test_rank_correlation_without_order(spark):
    schema = "audience_average double, audience_percent double, critic_average double, critic_percent double"
    rows = [(1.0, 2.0, 5.0, 1.0), (2.0, 1.0, 5.0, 2.0)]
    got = {r.pair: tuple(r)[1:] for r in ranks.rank_correlation(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"audience": (2, -1.0, -1.0), "critic": (2, None, None)}
    assert {tuple(r)[1:] for r in ranks.rank_correlation(spark.createDataFrame([], schema)).collect()} == {(0, None, None)}


def by_film(rows, value):
    films = defaultdict(list)
    for r in rows:
        films[r.wikidata_id].append(r)
    return {k: (v[0], any(r.oscar_wins > 0 for r in v), np.mean([r[value] for r in v])) for k, v in films.items()}


def test_matched_winners_equal_comparison_of_all_films(spark, facts):
    dated = [r for r in facts.collect() if r.release_year is not None]
    films = matching.scored_films(facts)
    got = {r.metric: r for r in matching.paired_test(matching.winner_matches(films, matching.similar_genre_sets(films))).collect()}
    for metric in ("audience_average", "critic_average"):
        own, similar, winners = [], [], 0
        table = by_film(dated, metric)
        for film, won, score in table.values():
            if not won:
                continue
            winners += 1
            genres, overlaps = set(film.genre or []) - {None}, defaultdict(list)
            for other, other_won, other_score in table.values():
                if not other_won and other.release_year == film.release_year:
                    theirs = set(other.genre or []) - {None}
                    if genres & theirs:
                        overlaps[len(genres & theirs) / len(genres | theirs)].append(other_score)
            if overlaps:
                own.append(score)
                similar.append(np.mean(overlaps[max(overlaps)]))
        apart = np.array(own) - similar
        r = got[metric]
        assert (r.n_winners, r.n_matched) == (winners, len(own)) and len(own) > 5
        assert np.allclose((r.mean_winners, r.mean_similar, r.t), (np.mean(own), np.mean(similar), apart.mean() / (apart.std(ddof=1) / math.sqrt(len(own)))))
        assert 0 < r.p_value < 1


def test_matching_without_winners_or_variation(spark):
    film = lambda i, year, genres, score, won: (i, year, genres, ["d"], ["c"], score, score, won)
    rows = [film("w1", 2000, ["a"], 5.0, 1), film("w2", 2000, ["a", None], 5.0, 1), film("o", 2000, ["a", "b"], 4.0, 0), film("p", 2001, ["a"], 1.0, 0), film("n", 2000, None, 9.0, 0)]
    for kept, want in ((rows, (2, 2, 5.0, 4.0)), (rows[2:], (0, 0, None, None)), (rows[:2], (2, 0, None, None))):
        films = matching.scored_films(spark.createDataFrame(kept, FILM))
        got = matching.paired_test(matching.winner_matches(films, matching.similar_genre_sets(films))).first()
        assert tuple(got)[1:] == (*want, None, None)


def test_similar_genre_sets_equal_comparison_of_all_sets(spark):
    rng = np.random.default_rng(3)
    films = [(int(rng.integers(2)), sorted(rng.choice(list("abcdefghijklmn"), rng.integers(13), replace=False).tolist()), bool(rng.random() < 0.3)) for _ in range(300)]
    want = set()
    for year, genres in {(y, tuple(g)) for y, g, won in films if won}:
        others = {tuple(g) for y, g, won in films if y == year and not won and set(g) & set(genres)}
        overlaps = {g: len(set(g) & set(genres)) / len(set(g) | set(genres)) for g in others}
        want |= {(year, genres, g, v) for g, v in overlaps.items() if v == max(overlaps.values())}
    got = matching.similar_genre_sets(spark.createDataFrame(films, GENRE_SETS)).collect()
    assert len(got) == len(want) and {(r.release_year, tuple(r.genres), tuple(r.similar_genres), r.overlap) for r in got} == want


def most_rows(plan):
    """The most rows that any step of an executed plan put out."""
    kind, children = plan.getClass().getSimpleName(), plan.children()
    inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else [children.apply(i) for i in range(children.size())]
    rows = plan.metrics().get("numOutputRows")
    return max([rows.get().value() if rows.isDefined() else 0, *map(most_rows, inner)])


def test_a_common_genre_does_not_pair_all_sets(spark):
    films = [(2000, ["a", f"b{i}", f"c{i % 7}{won}"], won) for i in range(400) for won in (True, False)]
    found = matching.similar_genre_sets(spark.createDataFrame(films, GENRE_SETS))
    assert {(r.genres[1], r.similar_genres[1], r.overlap) for r in found.collect()} == {(f"b{i}", f"b{i}", 0.5) for i in range(400)}
    assert most_rows(found._jdf.queryExecution().executedPlan()) < 20 * len(films)


def test_intervals_equal_resampling_film_by_film(spark, facts):
    got = {r.metric: r for r in matching.winner_difference_intervals(facts).collect()}
    assert got == {r.metric: r for r in matching.winner_difference_intervals(facts.repartition(5)).collect()}
    rows = facts.select("wikidata_id", "oscar_wins", "audience_average").toPandas()
    won = rows.oscar_wins > 0
    sums = np.column_stack([won, ~won, won * rows.audience_average, ~won * rows.audience_average]).astype(float)
    films = rows.wikidata_id.astype("category").cat.codes.to_numpy()
    each = np.zeros((films.max() + 1, 4))
    np.add.at(each, films, sums)
    rng = np.random.default_rng(1)
    totals = np.array([each[rng.integers(0, len(each), len(each))].sum(axis=0) for _ in range(6000)])
    apart = totals[:, 2] / totals[:, 0] - totals[:, 3] / totals[:, 1]
    r = got["audience_average"]
    assert r.n_films == len(each) and math.isclose(r.difference, sums[:, 2].sum() / sums[:, 0].sum() - sums[:, 3].sum() / sums[:, 1].sum())
    assert np.quantile(apart, 0.01) < r.low < np.quantile(apart, 0.04) and np.quantile(apart, 0.96) < r.high < np.quantile(apart, 0.99)
    alone = matching.winner_difference_intervals(facts.filter("oscar_wins = 0")).first()
    assert alone.n_films > 0 and (alone.difference, alone.low, alone.high) == (None, None, None)


def plain_links(pages, films):
    words = lambda text: frozenset(re.findall("[a-z0-9]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
    named = [(i, words(label)) for i, label in films if label is not None and label != "null"]
    out = {}
    for page in pages:
        own = words(page.split("/", 1)[-1])
        alike = [(len(own & w) / len(own | w), i) for i, w in named if own & w]
        top = max((s for s, _ in alike if s >= 0.5), default=None)
        reached = [i for s, i in alike if s == top]
        out[page] = (reached[0] if len(reached) == 1 else None, top, len(reached) if top else 0)
    return out


def test_title_links_equal_comparison_with_every_film(spark, data_root):
    made_up = [("a", "The Noir"), ("b", "the noir!"), ("c", "Café Noir 3X"), ("d", "King"), ("e", None), ("f", "null"), ("g", "..."), ("h", "the"), ("i", "a b c d e f g h")]
    ids = ["m/the_noir", "Caf__Noir_3x", "m/ing", "m/", "the", "x/the/noir", "m/a_b_c_d", "m/a_b_c", "m/null"]
    pages = spark.createDataFrame([(i, None) for i in ids] + [("m/linked", "tt1")], "rotten_tomatoes_id string, imdb_id string")
    got = titles.link_pages_by_title(pages, spark.createDataFrame(made_up, "wikidata_id string, label string")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == plain_links(ids, made_up)
    folder = os.path.join(data_root, "odd")
    pages = crawl.dedupe_ratings(read_table(spark, folder, "ratings")).filter("imdb_id is null")
    films = [tuple(r) for r in read_table(spark, folder, "movies").select("wikidata_id", "label").collect()]
    got = {r[0]: tuple(r)[1:] for r in jobs.link_pages_by_title(spark, folder).collect()}
    assert got == plain_links([r.rotten_tomatoes_id for r in pages.collect()], films)


def test_long_names_link_to_short_and_long_titles(spark):
    # Names made up for this test, on both sides of the length from which names meet by rare words.
    letters = "a b c d e f g h i j k l m n".split()
    films = [(f"{first}-{last}", " ".join(letters[first:last])) for first in (0, 2, 5) for last in range(7, 15)]
    ids = ["m/" + "_".join(letters[:n]) for n in range(1, 15)] + ["m/" + "_".join(letters[n:]) for n in range(1, 8)]
    pages = spark.createDataFrame([(i, None) for i in ids], "rotten_tomatoes_id string, imdb_id string")
    got = titles.link_pages_by_title(pages, spark.createDataFrame(films, "wikidata_id string, label string")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == plain_links(ids, films)


def test_links_read_as_many_counts_however_many_titles_share_words(spark):
    def counts_read(vocabulary):
        films = [(list(words), 1, "-".join(words)) for words in itertools.combinations(sorted(vocabulary), 4)]
        titled = spark.createDataFrame(films, "words array<string>, films long, wikidata_id string")
        return titles.alike_by_parts(spark.createDataFrame([(["a", "b", "c", "d"],)], "words array<string>"), titled).count()

    # Of 4 words, 5 parts have 3 or 4, which makes sets of 4 half alike.
    assert counts_read("abcdefgh") == counts_read("abcdefghijkl") == 5

def walked(rows, steps=3000):
    """Closeness by following the walk's chances step by step."""
    people, won = {}, set()
    for r in rows:
        people[r.wikidata_id] = {p for p in [*(r.director or []), *(r.cast_member or [])] if p is not None and p != "null"}
        won |= {r.wikidata_id} if r.oscar_wins > 0 else set()
    films, names = sorted(people), sorted(set().union(*people.values()))
    at = {p: i for i, p in enumerate(names)}
    links = np.zeros((len(films), len(names)))
    for i, f in enumerate(films):
        links[i, [at[p] for p in people[f]]] = 1
    start = np.array([f in won for f in films]) / len(won)
    to_people, to_films = links / links.sum(axis=1, keepdims=True), (links / links.sum(axis=0)).T
    now = start @ to_people
    for _ in range(steps if len(names) < 100 else 200):
        now = (0.15 * start + 0.85 * now @ to_films) @ to_people
    return dict(zip(names, now, strict=True))


def test_circles_equal_the_walk(spark, facts):
    want = walked(facts.collect())
    got = circles.oscar_circle_ranking(facts).collect()
    assert {r.person_id for r in got} == set(want)
    assert all(math.isclose(r.closeness, want[r.person_id], rel_tol=1e-3, abs_tol=1e-15) for r in got)
    assert math.isclose(sum(r.closeness for r in got), 1, rel_tol=1e-4)
    assert {r.closeness for r in circles.oscar_circle_ranking(facts.filter("oscar_wins = 0")).collect()} == {None}


def test_circles_far_from_any_oscar(spark):
    # A chain of films that share one person each, and a pair of people whom no winner leads to.
    chain = [(f"f{i:02}", 2000, None, [f"p{i:02}"], [f"p{i + 1:02}", "null", None], 1.0, 1.0, int(i == 0)) for i in range(12)]
    rows = spark.createDataFrame([*chain, chain[3], ("x", 2000, None, ["q"], ["r", "q"], 1.0, 1.0, 0)], FILM)
    want = walked(rows.collect())
    got = {r.person_id: r for r in circles.oscar_circle_ranking(rows).collect()}
    assert all(math.isclose(got[p].closeness, c, rel_tol=1e-3, abs_tol=1e-15) for p, c in want.items())
    assert got["q"].closeness == 0 and (got["q"].is_director, got["r"].is_director, got["p03"].n_films) == (True, False, 2)


def test_scores_known_at_each_award_fetch(spark, data_root):
    folder = os.path.join(data_root, "odd")
    pages = [r for r in read_table(spark, folder, "ratings").collect() if r.imdb_id is not None]
    linked = defaultdict(list)
    for r in pages:
        linked[r.imdb_id].append(r)
    want = {}
    for a in read_table(spark, folder, "awards").collect():
        earlier = [r for r in linked[a.imdb_id] if r.fetched_at <= a.fetched_at]
        best = min(earlier, key=lambda r: (-r.fetched_at.timestamp(), r.rotten_tomatoes_id), default=None)
        want[a.imdb_id, a.fetched_at] = (best.rotten_tomatoes_id, best.fetched_at, str(best.critic_average), best.audience_percent) if best else (None, None, "None", None)
    got = jobs.ratings_at_award_fetch(spark, folder).collect()
    assert len(got) == len(want) and sum(v[0] is not None for v in want.values()) > 100
    assert {(r.imdb_id, r.fetched_at): (r.rating_page_id, r.rating_fetched_at, str(r.critic_average), r.audience_percent) for r in got} == want


def test_alerts_do_not_depend_on_arrival(spark, scratch):
    day = [datetime.datetime(2018, 1, d) for d in range(1, 8)]
    fetch = lambda d, audience, critic=None: ("m/a", None, None, audience, None, None, critic, day[d])
    first = [fetch(0, 50, 70), fetch(3, 75, 70), fetch(4, -1, 81), fetch(5, 10_000, 90)]
    late = [fetch(1, 70), fetch(3, 75, 70), fetch(6, 75, None), fetch(2, 66)]
    folder, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")
    spark.createDataFrame(first, schemas.RATINGS).coalesce(1).write.parquet(folder)
    alerts = lambda: {(r.metric, r.fetched_at, r.value, r.previous_fetched_at, r.previous_value) for r in score_change_alerts(spark, folder, work, max_files_per_trigger=1).collect()}
    critic = ("critic_percent", day[4], 81, day[3], 70)
    assert alerts() == {("audience_percent", day[3], 75, day[0], 50), critic}
    spark.createDataFrame(late, schemas.RATINGS).repartition(3).write.mode("append").parquet(folder)
    assert alerts() == {("audience_percent", day[1], 70, day[0], 50), critic}
    assert alerts() == {("audience_percent", day[1], 70, day[0], 50), critic}


def test_scores_alone_as_features(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r.model: r for r in jobs.predict_oscars_from_scores(spark, folder).collect()}
    majority = {r.model: r for r in jobs.model_accuracy(spark, folder).collect()}["majority"]
    assert (got["majority"].n_test, got["majority"].n_correct, got["majority"].n_winners_found) == (majority.n_test, majority.n_correct, 0)
    assert got["svm"].n_correct >= majority.n_correct - max(1, 0.01 * majority.n_test)
    rows = [r for r in jobs.movie_facts(spark, folder).collect() if r.release_year is not None]
    x = lambda r: np.array([r.audience_percent, r.critic_average, r.critic_percent])
    train = [r for r in rows if r.release_year < 2016]
    points, labels = np.array([x(r) for r in train]), np.array([r.oscar_wins for r in train])
    right = 0
    for r in rows:
        if r.release_year >= 2016:
            nearest = np.lexsort((labels, np.round(((points - x(r)) ** 2).sum(axis=1), 12)))[:40]
            right += int(np.bincount(labels[nearest]).argmax() == r.oscar_wins)
    assert got["knn"].n_train == len(train) and abs(got["knn"].n_correct - right) <= 1


def test_turns_of_the_walk_move_numbers_only(spark, monkeypatch):
    # Two films made up for this test.
    films = [("f1", 2000, [], ["a"], ["b", "c"], 5.0, 5.0, 2), ("f2", 2001, [], ["c"], ["d"], 5.0, 5.0, 0)]
    tables, keep = [], circles.materialize
    monkeypatch.setattr(circles, "materialize", lambda df: tables.append(df.schema) or keep(df))
    shares = {r.person_id: r.closeness for r in circles.oscar_circle_ranking(spark.createDataFrame(films, FILM)).collect()}
    assert math.isclose(sum(shares.values()), 1, rel_tol=1e-3) and math.isclose(shares["a"], shares["b"], rel_tol=1e-3)
    turns = [t for t in tables if "now" in t.names]
    assert len(turns) > 1 and not any("string" in f.dataType.simpleString() for t in turns for f in t.fields)
