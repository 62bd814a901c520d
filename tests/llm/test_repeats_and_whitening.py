"""Repeated words and whitened vectors against plain computations. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from surtidor.llm.repetition import longest_lyndon_words, periodic_runs
from surtidor.llm.shared_spans import without_repeats
from surtidor.llm.whitening import centre, whiten

ODD_TEXTS = [None, "", " \n\t ", "one", "a a a a a a", "b  b\nb b\tb b b", "é " * 9 + "end", "x " * 20_000]


def _runs(words, shortest, periods):
    """Runs by trying every period at every place."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            shorter = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, q))
            if end > start and length >= max(shortest, periods * q) and not shorter:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_longest_lyndon_words():
    r = random.Random(1)
    for _ in range(500):
        word = [r.randrange(r.choice([1, 2, 4])) for _ in range(r.randrange(30))]
        ranks = [sorted(set(word)).index(x) for x in word]
        want = [next((j for j in range(1, len(ranks) - i) if ranks[i + j :] < ranks[i:]), len(ranks) - i) for i in range(len(ranks))]
        assert longest_lyndon_words(ranks) == want


@pytest.mark.parametrize(("shortest", "periods"), [(6, 4), (2, 2), (9, 3)])
def test_periodic_runs(spark, shortest, periods):
    r = random.Random(shortest)
    texts = [" ".join(r.choices("ab", k=r.randrange(25)) + r.choices("cde", k=r.randrange(3)) * r.randrange(9)) for _ in range(300)]
    rows = [(i, t, i) for i, t in enumerate(texts + ODD_TEXTS[:-1])]
    found = {x.id: x for x in periodic_runs(spark.createDataFrame(rows, "doc_id int, text string, runs int"), shortest, periods).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        words = (text or "").encode().split()
        want = _runs(words, shortest, periods)
        gone = {k for start, length, q in want for k in range(start + q, start + length)}
        assert [(x.start, x.length, x.period) for x in found[i].runs] == want
        assert found[i].collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_one_word_repeated_many_times(spark):
    docs = spark.createDataFrame([(1, ODD_TEXTS[-1]), (1, None), (None, "y")], "doc_id int, text string")
    found = sorted((len(x.runs), x.collapsed) for x in periodic_runs(docs).collect())
    assert found == [(0, ""), (0, "y"), (1, "x")]


def _kept(rows, window):
    """Words left of each text; ``rows`` are in the order in which they count as earlier."""
    seen, kept = {}, []
    for i, text in enumerate(rows):
        words, gone = (text or "").encode().split(), set()
        for k in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[k : k + window]), i) != i:
                gone.update(range(k, k + window))
        kept.append((len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return kept


def test_spans_of_earlier_documents_go(spark):
    r = random.Random(3)
    passages = [r.choices("abcdefgh", k=r.randrange(10, 40)) for _ in range(12)]
    texts = [" ".join(w for _ in range(r.randrange(6)) for w in r.choice(passages)[r.randrange(5) :]) for _ in range(200)] + ODD_TEXTS * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, anchor string").repartition(5)
    for window in (13, 6):
        found = {x.id: (x.n_words, x.n_removed, x.kept) for x in without_repeats(docs, window).collect()}
        assert [found[i] for i in range(len(texts))] == _kept(texts, window)


def test_rows_that_share_or_lack_an_id_are_documents_of_their_own(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (2, text), (2, "new " + text), (1, "short"), (None, text)], "doc_id bigint, text string").coalesce(1)
    found = sorted((x.id or 9, x.n_removed) for x in without_repeats(docs).collect())
    assert found == [(1, 0), (2, 0), (2, 20), (9, 20), (9, 20)]
    assert without_repeats(docs.limit(0)).count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [float(x) for x in v]) for i, v in enumerate(rows)], "id bigint, vector array<double>").repartition(3)


def test_whitened_vectors(spark):
    """Nearly dependent dimensions far from zero, whose plain Gram matrix has lost their small directions."""
    r = np.random.default_rng(5)
    spread = np.diag([1e4, 100, 10, 1, 1e-2])
    rows = r.normal(size=(400, 5)) @ spread @ np.linalg.qr(r.normal(size=(5, 5)))[0] + 1e5
    odd = [None, [], [1, 2], [np.nan] * 5, [np.inf] + [0] * 4]
    found = whiten(_vectors(spark, [*rows, *odd]), components=5).collect()
    centred = rows - rows.mean(axis=0)
    left, sizes, _ = np.linalg.svd(centred, full_matrices=False)
    want = left * np.sqrt(len(rows))
    got = np.zeros_like(want)
    for x in found:
        got[x.id, x.component - 1] = x.whitened
        assert np.isclose(x.explained, sizes[x.component - 1] ** 2 / (sizes**2).sum(), rtol=1e-4)
    assert len(found) == want.size and max(x.identity_error for x in found) < 1e-4
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-4


def test_dependent_dimensions_give_no_component(spark):
    r = np.random.default_rng(6).normal(size=(50, 2))
    found = whiten(_vectors(spark, np.column_stack([r, r[:, 0] * 3, np.full(50, 7.0)]))).collect()
    assert {x.component for x in found} == {1, 2} and len(found) == 100
    for rows in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4):
        assert whiten(_vectors(spark, rows)).count() == 0


def test_deviation_is_exact(spark):
    rows = [(0, [10**6, 3]), (1, [10**6 + 1, 5]), (2, [10**6, 3])]
    table = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    found = {x.id: x.d for x in table.select("id", centre(table).deviation("vector").alias("d")).collect()}
    sums = [sum(v[k] for _, v in rows) for k in range(2)]
    assert found == {i: sum((3 * v[k] - sums[k]) ** 2 for k in range(2)) for i, v in rows}
