"""Corpus operators against plain computations on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_copies, drop_near_copies, mix_sources
from surtidor.llm.curriculum import SCHEDULES, in_training_order, schedule_time, schedule_weight, training_positions
from surtidor.llm.exact_dedup import exact_duplicates
from surtidor.llm.language_model import PRIOR_TOKENS, score_texts
from surtidor.llm.near_dedup import near_duplicates
from surtidor.llm.nearest import nearest
from surtidor.llm.personal_data import KINDS, personal_data, sanitised
from surtidor.llm.pieces import PieceCodec, Segmenter
from surtidor.llm.quoted_replies import reply_threads
from surtidor.llm.token_counts import count_tokens
from surtidor.llm.toxicity import fit, mean_of

WORDS = "red green blue stone river cloud paper metal glass wood sand salt".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts, exact and near copies, null, empty, blank and long texts, and an extra column named like a result."""
    r = random.Random(5)
    texts = [" ".join(r.choices(WORDS, k=r.randint(1, 60))) for _ in range(60)]
    texts += texts[:5] + [t + " end" for t in texts[5:20]] + [None, "", "  \n", "Red GREEN", "red green", "x " * 30_000, "é" * 50]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, id bigint").repartition(3).cache()


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(docs, weak):
    """A digest that maps many texts to one value must change nothing."""
    found = exact_duplicates(docs, digest=lambda t: F.length(t) % 3) if weak else exact_duplicates(docs)
    texts = _texts(docs)
    groups = {t: [i for i, other in texts.items() if other == t] for t in texts.values()}
    assert {r.id: (r.keep_id, r.group_size) for r in found.collect()} == {i: (max(groups[t]), len(groups[t])) for i, t in texts.items()}


def test_near_duplicates(docs):
    def shingles(text):
        words = text.encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in _texts(docs).items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(docs).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_training_positions(docs):
    found = training_positions(docs).collect()
    sources = {r.doc_id: r.source for r in docs.collect()}
    assert {r.id: r["size"] for r in found} == {i: len(t.encode().split()) for i, t in _texts(docs).items()}
    assert math.isclose(sum({sources[r.id]: r.target for r in found}.values()), sum(r["size"] for r in found))
    assert all(len(r.positions) <= 3 and r.positions == sorted(r.positions) for r in found)
    for source in set(sources.values()):
        mine = [r for r in found if sources[r.id] == source]
        taken = sum(r["size"] * len(r.positions) for r in mine)
        assert abs(taken - mine[0].target) <= max(r["size"] for r in mine)
    used = in_training_order(docs, training_positions(docs))
    assert used.columns == docs.columns and used.count() == sum(len(r.positions) for r in found)


@pytest.mark.parametrize("corners", [*SCHEDULES, ((0.0, 0.0), (0.5, 4.0), (1.0, 0.0))])
def test_schedule_time_inverts_the_integral(spark, corners):
    shares = [k / 10 for k in range(11)]
    row = spark.range(1).select(*[schedule_time(corners, F.lit(s)) for s in shares]).first()
    for share, time in zip(shares, row, strict=True):
        steps = (np.arange(20_000) + 0.5) * time / 20_000
        integral = np.interp(steps, *zip(*corners, strict=True)).sum() * time / 20_000
        assert math.isclose(integral, share * schedule_weight(corners), abs_tol=1e-3)


def test_token_counts_and_their_cache(spark, docs, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(file), _texts(docs)
    want = {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False))) for i, t in texts.items()}
    for _ in range(2):
        assert {r.id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, file, f"{scratch}/cache").collect()} == want
        assert spark.read.parquet(f"{scratch}/cache").count() == len(set(texts.values()))


def test_pieces_equal_the_library_and_come_back():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = PieceCodec(file.read())
    r = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "é", "日", "\U0001f600", "\x00", "ing", "12", "<0x0A>", "</s>", "."]
    texts = ["", " ", " " * 40 + "b", "a" * 3000, *("".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(500))]
    found = codec.encode(texts)
    assert [ids.tolist() for ids in found] == codec.library.encode(texts)
    assert [codec.decode(ids) for ids in found] == texts


def test_long_runs_take_memory_by_their_length():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = PieceCodec(file.read())
    texts = ["".join(random.Random(3).choices("日本語のな一二三", k=12_000)), "=" * 12_000]
    want = codec.library.encode(texts)
    tracemalloc.start()
    found = codec.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [ids.tolist() for ids in found] == want
    assert peak < 30_000_000


def test_unigram_pieces_have_the_best_score():
    scores = {"a": -1.0, "b": -1.5, "ab": -2.0, "ba": -1.2, "aba": -3.5, "bb": -2.5}
    segmenter = Segmenter(scores, bpe=False, codes=lambda p: f"{p}|".encode())

    def best(word):
        return max((scores[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in scores), default=0.0)

    words = [f"{n:b}".replace("0", "a").replace("1", "b") for n in range(1, 200)]
    for word, packed in segmenter.segment(words).items():
        pieces = packed.decode().split("|")[:-1]
        assert "".join(pieces) == word and math.isclose(sum(scores[p] for p in pieces), best(word))


def test_language_model(docs):
    found = {r.id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0, block_bytes=4_000).collect()}
    texts = {i: [*t.encode().lower().split(), None] for i, t in _texts(docs).items()}
    known = [w for i, w in texts.items() if i % 3]
    grams = Counter(tuple(g) for w in known for k in (1, 2, 3) for g in zip(*[[None, *w][i:] for i in range(k)])) - Counter({(None,): len(known)})
    n, v = sum(c for g, c in grams.items() if len(g) == 1), sum(len(g) == 1 for g in grams)

    def chance(word, before):
        """Probability after up to two words, mixed with that after one word less."""
        if not before:
            return (grams[word,] + 1) / (n + v + 1)
        prior = PRIOR_TOKENS[len(before) - 1]
        return (grams[*before, word] + prior * chance(word, before[1:])) / (grams[before] + prior)

    assert found.keys() == texts.keys()
    for i, w in texts.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(w), sum(grams[x,] > 0 for x in w), n)
        assert math.isclose(found[i].base_score, sum(math.log10(chance(x, ())) for x in w), rel_tol=1e-9)
        smooth = sum(math.log10(chance(x, tuple([None, *w][max(0, k - 1) : k + 1]))) for k, x in enumerate(w))
        assert math.isclose(found[i].score, smooth, rel_tol=1e-9)


def test_personal_data_and_the_words_that_give_it_away(spark):
    ordinary = " ".join(WORDS)
    rows = [(i, f"Write to Zebulon at zeb@mail.example now. {ordinary}") for i in range(5)]
    rows += [(i, f"write to someone at once, now. {ordinary}") for i in range(5, 60)]
    rows += [(60, "ip 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111, call +1 (555) 123-4567"), (61, None), (62, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = personal_data(table)
    spans = {r.id: [(KINDS[s.kind], s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans[0] == [("email", 20, 36), ("removed", 9, 16)]
    assert [s[0] for s in spans[60]] == ["ip", "card", "phone"]
    assert spans[5] == spans[61] == spans[62] == []
    clean = table.join(found, table["doc_id"] == found["id"]).filter("doc_id = 0").select(sanitised(F.col("text"), F.col("spans"))).first()[0]
    assert clean.startswith("Write to  at [email] now.")


def test_words_give_personal_data_away_from_anywhere_in_a_text(spark):
    """Names and addresses are made up."""
    ordinary = " ".join(WORDS * 4)
    rows = [(i % 2, f"Zebulon wrote. {ordinary} zeb@mail.example {ordinary}{' pad' * i} Zebulon") for i in range(5)]
    rows += [(i, f"someone wrote. {ordinary} pad") for i in range(5, 60)]
    found = personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).filter("id < 2").collect()
    hidden = lambda r: [(s.start, s.end) for s in r.spans if KINDS[s.kind] == "removed"]
    assert sorted(map(hidden, found)) == sorted([(0, 7), (len(text) - 7, len(text))] for _, text in rows[:5])


def test_nearest(spark):
    r = np.random.default_rng(4)
    vectors = np.repeat(r.normal(size=(150, 8)).astype(np.float32), 2, axis=0)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, []), (904, [1.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=80).collect()
    hits = 0
    for q in range(0, 300, 20):
        scores = vectors.astype(float) @ vectors[q].astype(float)
        want = [i for i in np.lexsort((np.arange(300), -scores.round(9))) if i != q][:10]
        mine = sorted((row for row in found if row.query_id == q), key=lambda row: row.rank)
        assert [row.rank for row in mine] == list(range(1, 11))
        assert all(math.isclose(row.score, scores[row.id], rel_tol=1e-9) for row in mine)
        hits += len({row.id for row in mine} & set(want))
    assert hits >= 0.9 * 150 and {row.query_id for row in found} == set(range(0, 300, 20))


def test_nearest_beside_a_very_long_vector(spark):
    vectors = np.random.default_rng(8).normal(size=(3000, 16)).astype(np.float32)
    vectors[1] *= 100_000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    found = {(r.query_id, r.id) for r in nearest(table, F.col("vec_id") % 100 == 0, k=10).collect()}
    scores = vectors[::100].astype(float) @ vectors.T.astype(float)
    scores[np.arange(30), np.arange(0, 3000, 100)] = -np.inf
    want = {(100 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert len(found & want) >= 0.95 * len(want)


def test_reply_threads(spark):
    rows = [
        (1, "Shall we meet\non Monday?\n\nBring the maps."),
        (2, "Yes.\n\n> Shall we meet on\n> Monday?"),
        (3, "> Bring the maps.\nI lost them."),
        (4, "Then Tuesday.\n> Yes.\n>> Shall we meet on Monday?"),
        (5, "> never written\nhello"),
        (6, None),
        (7, ""),
    ]
    found = reply_threads(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert [(r.conversation_id, r.depth, r.id, r.parent_id) for r in found] == [(1, 0, 1, None), (1, 1, 2, 1), (1, 1, 3, 1), (1, 2, 4, 2), (5, 0, 5, None), (6, 0, 6, None), (7, 0, 7, None)]
    assert [r.text for r in found][1:5] == ["Yes.", "I lost them.", "Then Tuesday.", "hello"]


def test_equal_answers_stay_in_their_conversations(spark):
    rows = [
        (1, "Shall we go?"),
        (2, "Yes.\n\n> Shall we go?"),
        (3, "Is it raining?"),
        (4, "Yes.\n\n> Is it raining?"),
        (5, "Then wait.\n\n> Yes.\n\n>> Is it raining?"),
        (6, "Until when?\n\n> Then wait.\n\n>> Yes."),
        (7, "Good.\n\n> Yes.\n\n>> never written"),
    ]
    found = reply_threads(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert {r.id: (r.conversation_id, r.depth, r.parent_id) for r in found} == {1: (1, 0, None), 2: (1, 1, 1), 3: (3, 0, None), 4: (3, 1, 3), 5: (3, 2, 4), 6: (3, 3, 5), 7: (1, 2, 2)}


def test_toxic_words_are_learned_without_clean_labels():
    r = np.random.default_rng(6)
    texts = [np.unique(r.integers(1000, 9000, 40, dtype=np.uint64)) for _ in range(800)]
    toxic = r.random(800) < 0.2
    texts = [np.append(np.uint64(r.integers(1, 6)), t) if bad else t for t, bad in zip(texts, toxic, strict=True)]
    confirmed = [t for t, bad in zip(texts[:600], toxic[:600], strict=True) if bad]
    sample = confirmed + texts[:600]
    model = fit(sample, np.arange(len(sample)) < len(confirmed), prior=0.2)
    new = texts[600:]
    scores = model.score(np.concatenate(new), np.cumsum([0, *map(len, new)]))
    assert ((scores >= 0.5) == toxic[600:]).mean() > 0.95
    assert mean_of([]).score(np.zeros(0, np.uint64), np.array([0, 0]))[0] < 0.5


def test_stages_tell_rows_with_one_id_apart(spark):
    text, other = " ".join(WORDS), " ".join(WORDS[::-1])
    rows = [(1, text), (1, other), (2, text), (3, "sand"), (3, "sand"), (None, "salt"), (None, "salt"), (None, "wood"), (None, text)]
    docs = spark.createDataFrame([(*row, "s") for row in rows], "doc_id bigint, text string, source string")
    kept = lambda stage: Counter((r.doc_id, r.text) for r in stage(spark, docs, "").collect())
    assert kept(drop_copies) == Counter([(1, other), (2, text), (3, "sand"), (None, "salt"), (None, "wood")])
    assert kept(drop_near_copies) == Counter([(1, text), (1, other), (3, "sand"), (None, "salt"), (None, "wood")])
    assert kept(mix_sources) == Counter(rows)


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [exact_duplicates(empty), near_duplicates(empty), training_positions(empty), personal_data(empty), score_texts(empty, F.lit(True)), count_tokens(empty, file, f"{scratch}/cache"), reply_threads(empty, "doc_id")]
    results.append(nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)))
    assert [df.count() for df in results] == [0] * len(results)
