"""Tokens, fingerprints, shards, mixing, search, personal data and classifiers over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import jobs
from reelstats.llm.fingerprints import edited_fingerprints
from reelstats.llm.mixing import mixed_documents, permuted, taken_texts, target_sizes
from reelstats.llm.personal_data import passes_luhn, personal_data, personal_data_digests, proposals, strict_spans
from reelstats.llm.pieces import PieceCodec, encode_documents, token_digests
from reelstats.llm.quality import quality_scores
from reelstats.llm.sharding import document_shards, hilbert_index, hilbert_shards
from reelstats.llm.toxicity import best_threshold, toxicity_scores
from reelstats.llm.vector_search import top_inner_products

ODD_TEXTS = [None, "", " ", "\n\n", "a", "▁ mark", "  two  spaces ", "é漢字🙂\x00", "x" * 3000, "the " * 2000, "<s> 0x41 <0x41>"]


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en" if i % 3 else None, sources[i % len(sources)]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="module")
def prose():
    """Made-up texts of very different lengths, some of them repeated."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 9))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300]))).replace(" a", "\n", 3) for _ in range(120)]
    return texts + texts[:20] + ODD_TEXTS


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())


def test_pieces_equal_the_library(library):
    with open(jobs.piece_model(), "rb") as f:
        codec = PieceCodec(f.read())
    rng = random.Random(1)
    parts = ["ing", "the", "er", " ", "  ", "\n", "aa", "a", "12", "▁", "ß", "漢", "🙂", "\x00", "</s>", ".", "́"]
    texts = [t for t in ODD_TEXTS if t] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text)
        assert codec.encode(text) == ids, text
        assert codec.decode(ids) == library.decode(ids), text


def test_token_tables(spark, prose, library):
    docs = documents(spark, prose)
    ids = {i: library.encode(t or "") for i, t in enumerate(prose)}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {i: (len(x), digest(",".join(map(str, x))), digest(library.decode(x) if x else "")) for i, x in ids.items()}
    assert {r.doc_id: tuple(r)[1:] for r in token_digests(docs, jobs.piece_model()).collect()} == expected
    encoded = encode_documents(docs, jobs.piece_model()).collect()
    assert {r.doc_id: r.ids for r in encoded} == ids
    assert [r.doc_id for r in encoded if not r.restored] == [i for i, t in enumerate(prose) if t and "▁" in t]


def test_fingerprints_follow_the_edit(spark, prose):
    found = {r.doc_id: r for r in edited_fingerprints(documents(spark, prose)).collect()}
    texts = [t or "" for t in prose]
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        part, after = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - part] + after[:part]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        stretches = [{tuple(w[k : k + 8]) for line in t.split("\n") for w in [line.encode().split()] for k in range(0, len(w), 8)} for t in (text, edited, after)]
        for other, near in ((1, found[i].near_edited), (2, found[i].near_next)):
            both = stretches[0] | stretches[other]
            assert near == pytest.approx(len(stretches[0] & stretches[other]) / len(both) if both else 1.0)
    assert found[0].fingerprint == found[120].fingerprint != found[1].fingerprint
    assert edited_fingerprints(documents(spark, ["only one text here"])).first().near_next == 1.0
    assert edited_fingerprints(documents(spark, [])).count() == 0


def test_fingerprints_do_not_depend_on_reused_exchanges(spark):
    rows = [(None if i == 7 else i // 2 if i < 60 else i * i, f"text {i} of many") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    whole = sorted(edited_fingerprints(docs).collect(), key=str)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted(edited_fingerprints(docs).collect(), key=str) == whole
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(str(r.doc_id) for r in whole) == sorted(str(i) for i, _ in rows)


def test_looser_forms_of_personal_data_are_learned(spark):
    # All addresses and numbers are made up for this test.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    prefix = lambda: "".join(rng.choices("0123456789", k=15))
    card = lambda: next(d for d in (p + c for p in iter(prefix, None) for c in "0123456789") if passes_luhn(d))
    phone = lambda: f"+49 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    dated = lambda: f"{word()} 2021-0{rng.randrange(1, 9)}-1{rng.randrange(9)} no {rng.randrange(10**8, 10**9)} {word()}"
    rows = [f"{dated()} {word()}@{word()}.org {dated()} {card()} {word()} {phone()} {word()}" for _ in range(400)]
    pairs = [(card(), card()) for _ in range(20)]
    loose = [f"{word()} {word()} (at) {word()}.org {dated()}" for _ in range(20)]
    plain = [dated() for _ in range(50)]
    texts = rows + [f"{word()} {a} {b} {word()}" for a, b in pairs] + loose + plain
    found = {r.doc_id: r for r in personal_data(documents(spark, texts)).collect()}
    cut = lambda i: [texts[i][s.start : s.end] for s in found[i].added]
    assert sum(number in cut(400 + i) for i, pair in enumerate(pairs) for number in pair) >= 28
    assert sum("(at)" in "".join(cut(420 + i)) for i in range(20)) >= 18
    assert sum(bool(cut(440 + i)) for i in range(50)) <= 2


def test_time_for_personal_data_grows_with_the_text():
    started = time.process_time()
    for unit in ("x", "1", "a@", "(at)", "+1-", "1."):
        strict_spans(unit * (1_000_000 // len(unit)))
        proposals(unit * (1_000_000 // len(unit)))
    assert time.process_time() - started < 60


def test_hilbert_steps_go_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_sources_that_differ_late_in_their_names_keep_apart(spark):
    names = [None, "archive", *[f"https://example.org/a/long/common/path/{k}" for k in "abcdef"]]
    rows = spark.createDataFrame([(i, names[i % 8]) for i in range(800)], "doc_id long, source string")
    shards = {}
    for r in hilbert_shards(rows, ["source"], 8, "doc_id").collect():
        shards.setdefault(r.source, set()).add(r.shard)
    assert shards == {name: {i} for i, name in enumerate(names)}


def test_thresholds_count_what_a_sampled_text_stands_for():
    odds, labels = np.array([5.0, 4.0, 3.0, 2.0, 1.0]), np.array([1, 1, 0, 1, 0])
    assert best_threshold(odds, labels, np.ones(5)) == 1.5
    assert best_threshold(odds, labels, np.where(labels == 1, 1.0, 10.0)) == 3.5


@pytest.mark.parametrize("shards", [7, 40, 500])
def test_shards_are_even_and_without_gaps(spark, prose, shards):
    rows = document_shards(documents(spark, prose), shards).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(len(prose)))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    sizes = [len(slots.get(i, [])) for i in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and max(slots) < shards
    assert document_shards(documents(spark, []), shards).count() == 0


def test_targets_and_permutations():
    assert target_sizes([100, 100, 100], [5, 2, 1], 450) == [200.0, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert target_sizes([0, 10], [5, 2], 15) == [0.0, 15.0]
    for size in (1, 2, 5, 1000):
        assert sorted(permuted(np.arange(size), size, 3)) == list(range(size))


def test_mix_meets_its_targets(spark, prose):
    docs = documents(spark, prose)
    rows = mixed_documents(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode().split()) for i, t in enumerate(prose)}
    taken = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        source = r.doc_id % 3
        taken[source] = taken.get(source, 0) + r.taken
        assert r.source_size == sum(x.size for x in rows if x.doc_id % 3 == source)
    for r in rows:
        assert abs(taken[r.doc_id % 3] - r.target) <= 1
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed_documents(docs.repartition(5)).collect()))
    texts = {r.doc_id: r.text for r in taken_texts(docs).collect()}
    assert {i: len(t.encode().split()) for i, t in texts.items()} == {r.doc_id: r.taken for r in rows if r.taken}
    assert mixed_documents(documents(spark, [])).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    from reelstats.llm import vector_search

    monkeypatch.setattr(vector_search, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 5)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(300)]
    odd = [(1000, None), (1020, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1040, [float("nan")] * 6), (1001, [float("inf")] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products(table, F.col("vec_id") % 20 == 0).collect()}
    whole = np.floor(64 * np.array([v for _, v in vectors], dtype=np.float32).astype(float)).astype(int)
    expected = {}
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:20]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert found == expected
    few = top_inner_products(table.where("vec_id < 3"), F.col("vec_id") % 20 == 0).collect()
    assert [r["rank"] for r in few] == [1, 2]


def test_strict_patterns_of_personal_data(spark):
    # All of these addresses and numbers are made up for the test.
    text = "é jo.e@mail.example.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111 not 4111 1111 1111 1112; +1 (555) 010-9999 +12"
    named = [(kind, text[a:b]) for kind, a, b in strict_spans(text)]
    assert named == [("email", "jo.e@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    joined = "a@b.c_d@e.f @x.y z@ q@r"
    assert [joined[a:b] for _, a, b in strict_spans(joined)] == ["a@b.c", "_d@e.f"]
    assert strict_spans("a" * 100_000 + "@" + "1" * 100_000) == []
    rows = {r.doc_id: r for r in personal_data_digests(documents(spark, [None, "write to jo@mail.org now"])).collect()}
    assert (rows[0].spans, rows[0].base_sha256) == ("", hashlib.sha256(b"").hexdigest())
    assert (rows[1].n_email, rows[1].spans, rows[1].redacted) == (1, "email:9:20", "write to [email] now")
    assert personal_data(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("scores", "label", "least"), [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.96)])
def test_classifiers_on_held_out_documents(spark, data_root, scores, label, least):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    scored = scores(docs, labels)
    held = scored.where("held_out").join(labels, "doc_id")
    right, total = held.agg(F.sum((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert right / total >= least


@pytest.mark.parametrize(("scores", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_classifiers_on_odd_rows(spark, scores, label):
    labels = spark.createDataFrame([(i, i % 2) for i in range(11)], f"doc_id long, {label} int")
    docs = documents(spark, ODD_TEXTS)
    for known in (labels, labels.where("doc_id < 0"), labels.where(f"{label} = 1")):
        rows = scores(docs, known).collect()
        assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert scores(docs.limit(0), labels).count() == 0
