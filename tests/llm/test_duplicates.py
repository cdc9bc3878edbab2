"""Line and near-duplicate removal against brute force over small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from reelstats.llm import line_dedup
from reelstats.llm.components import connected_components
from reelstats.llm.line_dedup import ways_to_match, without_repeated_passages
from reelstats.llm.near_duplicates import near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def near_duplicates_by_hand(rows, size, threshold=80):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        whole = {tuple(words)} if words else set()
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or whole
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= threshold * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def varied_copies(seed, families=6, copies=12):
    """Made-up texts, each with copies in which a few words are changed."""
    rng = random.Random(seed)
    rows = []
    for _ in range(families):
        base = rng.choices(WORDS, k=rng.choice([3, 30, 120, 400]))
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 6])):
                own[rng.randrange(len(own))] = rng.choice(WORDS)
            rows.append((rng.randrange(10**9), " ".join(own)))
    return rows


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_brute_force(spark, size):
    rows = varied_copies(size) + [(1, None), (2, ""), (3, " \n\t"), (4, "ONE"), (5, "one"), (6, "one two"), (7, "zwei é")]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, rows), shingle=size).collect()}
    assert found == near_duplicates_by_hand(rows, size)
    assert found[5][1] == 4 and found[1] == (0, 1)


def test_large_buckets_are_cut_into_blocks_without_losing_links(spark, monkeypatch):
    from reelstats.llm import near_duplicates as module

    monkeypatch.setattr(module, "CELL", 5)
    rows = varied_copies(9, families=2, copies=40)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, rows), shingle=4).collect()}
    assert found == near_duplicates_by_hand(rows, 4)


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    same = near_duplicates(documents(spark, [(7, "a b c d e f"), (7, "a b c d e f"), (9, "a b c d e f")])).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in same) == [(7, 7, True), (7, 7, True), (9, 7, False)]


def test_the_pipeline_keeps_clean_documents_without_an_id_of_their_own(spark):
    texts = [" ".join(f"t{k}n{i}" for i in range(40)) for k in range(6)]
    ids = [None, None, 5, 5, 7, 8, None, 9, 5]
    rows = list(zip(ids, [*texts, texts[4], texts[0], texts[2]], strict=True))
    docs = spark.createDataFrame([(*row, "web") for row in rows], "doc_id long, text string, source string")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    key = lambda row: (row[0] or 0, row[1])
    expected = sorted([(9, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (7, texts[4]), (8, texts[5])], key=key)
    assert sorted(((r.doc_id, r.text) for r in once.collect()), key=key) == expected
    mixed = corpus_pipeline.mix_to_weights(spark, once, "").collect()
    assert sorted({(r.doc_id, r.text.split("\n")[0]) for r in mixed}, key=key) == expected


def test_components_of_chains_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    ring = [(5, 9), (9, 7), (7, 5), (3, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(chain + ring, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {5: 5, 7: 5, 9: 5}


def repeats(rows, least):
    """Documents in which a run of ``least`` words stands that an earlier document, or a part further up, has."""
    seen, out = {}, set()
    for doc_id, text in sorted(rows):
        words = (text or "").split()
        for a in range(len(words) - least + 1):
            first = seen.setdefault(tuple(words[a : a + least]), (doc_id, a))
            if first[0] != doc_id or a - first[1] >= least:
                out.add(doc_id)
    return out


def test_places_are_compared_only_where_their_near_steps_are_shared(spark):
    sides = [(1, 1), (1, 2), (3, 3), (4, 4)]  # the first two share the steps before the line
    rows = [(7, before, i, after, 50 + i) for i, (before, after) in enumerate(sides)]
    places = spark.createDataFrame(rows, "fingerprint long, before long, far_before long, after long, far_after long")
    assert {r.far_before: r["count"] for r in ways_to_match(places, 7).groupBy("far_before").count().collect()} == {0: 4, 1: 4}
    assert ways_to_match(places, 3).count() == 4 * 4


def test_fingerprints_are_dealt_out_and_written_once(spark, monkeypatch, capsys):
    plans, stored = [], line_dedup.stored

    def watched(df, name):
        df.explain()
        plans.append(capsys.readouterr().out)
        return stored(df, name)

    monkeypatch.setattr(line_dedup, "stored", watched)
    passage = " ".join(WORDS[:60])
    found = without_repeated_passages(documents(spark, [(1, passage), (2, passage)])).collect()
    assert sorted((r.doc_id, r.removed_words) for r in found) == [(1, 0), (2, 60)]
    assert [plan.count("Exchange ") for plan in plans] == [1]


@pytest.mark.parametrize("seed", range(3))
def test_repeated_passages_go_wherever_they_begin(spark, seed):
    rng = random.Random(seed)
    fresh = iter(range(10**6))
    own = lambda n: [f"own{next(fresh)}" for _ in range(n)]
    passages = [rng.choices(WORDS, k=rng.choice([50, 51, 64, 90, 300])) for _ in range(6)]
    rows, expected = [], {}
    for i in range(60):
        k = rng.randrange(len(passages))
        before, after = own(rng.randrange(60)), own(rng.randrange(60))
        broken = "".join(word + rng.choice([" ", " ", " ", "\n", "  "]) for word in passages[k])
        rows.append((i, " ".join(before) + " " + broken + " ".join(after)))
        expected[i] = (before, passages[k], after)
    found = {r.doc_id: r.text.split() for r in without_repeated_passages(documents(spark, rows)).collect()}
    assert repeats(rows, 50) and not repeats([(i, " ".join(words)) for i, words in found.items()], 50)
    met = set()
    for i, (before, passage, after) in expected.items():
        if tuple(passage) in met:
            left = found[i]
            assert left[: len(before)] == before and left[len(left) - len(after) :] == after
            assert len(left) - len(before) - len(after) <= 6
        else:
            assert found[i] == before + passage + after
        met.add(tuple(passage))


def test_clean_documents_and_short_repetitions_stay_to_the_byte(spark):
    rng = random.Random(5)
    quote = " ".join(rng.choices(WORDS, k=40))
    rows = [(i, f" {i}a\t" + " ".join(f"{i}x{k}" for k in range(80)) + "\n\n" + quote + f"  {i}z \n") for i in range(20)]
    assert {r.doc_id: r.text for r in without_repeated_passages(documents(spark, rows)).collect()} == dict(rows)


def test_short_shared_beginnings_and_endings_stay(spark):
    rows = []
    for k in range(60):
        own = [[f"d{k}x{side}n{i}" for i in range(80)] for side in range(2)]
        shared = [f"s{k}n{i}" for i in range(20 + k % 21)]
        rows += [(2 * k + side, " ".join(own[side] + shared if k % 3 else shared + own[side])) for side in range(2)]
    assert {r.doc_id: r.text for r in without_repeated_passages(documents(spark, rows)).collect()} == dict(rows)


def test_a_common_line_does_not_hide_a_longer_passage(spark):
    rows, expected = [], {}
    for k in range(40):
        passage = [f"p{k}n{i}" for i in range(60)]
        own = [[f"d{k}x{part}n{i}" for i in range(60)] for part in range(8)]
        # Lines of the passage stand alone in earlier documents, so that every fingerprint has an earlier place.
        lines = [word for part, at in enumerate((0, 11, 22, 33, 44)) for word in own[part] + passage[at : at + 27]]
        texts = [[*lines, *own[5]], own[5][:9] + passage + own[6], own[7] + passage + own[5][9:18]]
        rows += [(3 * k + i, " ".join(text)) for i, text in enumerate(texts)]
        expected |= {3 * k: texts[0], 3 * k + 1: texts[1], 3 * k + 2: own[7] + own[5][9:18]}
    found = {r.doc_id: r.text.split() for r in without_repeated_passages(documents(spark, rows)).collect()}
    for i, words in expected.items():
        left = [word for word in found[i] if word not in set(words)]
        assert [word for word in found[i] if word in set(words)] == words and len(left) <= 6


def test_repetition_inside_a_document_leaves_the_first_occurrence(spark):
    passage = [f"w{i}" for i in range(70)]
    rows = [(1, " ".join([*passage, "between", *passage, "end"])), (2, " ".join(["spam"] * 500))]
    found = {r.doc_id: r.text.split() for r in without_repeated_passages(documents(spark, rows)).collect()}
    assert found[1][:71] == [*passage, "between"] and found[1][-1] == "end" and len(found[1]) <= 78
    assert 16 <= len(found[2]) < 100


def test_repeated_passages_keep_other_columns_and_odd_rows(spark):
    passage = " ".join(WORDS[:60])
    rows = [(1, passage, "a"), (2, "intro\n" + passage, "b"), (2, "intro\n" + passage, "b"), (3, None, "c"), (4, "", None), (5, passage, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((r.doc_id, r.text or "", r.runs, r.removed_words) for r in without_repeated_passages(docs).collect())
    assert [found[i] for i in (0, 3, 4, 5)] == [(1, passage, "a", 0), (3, "", "c", 0), (4, "", None, 0), (5, "", "d", 60)]
    # The passage begins at the second word of document 2, so an edge of up to three words may stay there.
    assert found[1] == found[2] and found[1][1] in {f"intro\n{passage}"[: len("intro\n") + 3 * k] for k in range(4)}
    assert found[1][3] == 61 - len(found[1][1].split())
    assert without_repeated_passages(docs.limit(0)).count() == 0
