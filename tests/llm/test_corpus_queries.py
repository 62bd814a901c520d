"""The corpus queries themselves, over a small folder of tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from surtidor.llm.personal_data import passes_luhn, personal_data_in_documents
from surtidor.llm.sentencepiece_codec import encoded_documents
from surtidor.llm.shared_spans import documents_without_repeats
from surtidor.llm.token_counts import token_counter

TEXTS = [
    "mail ana@shop.example or bo.b@a-b.example.org, then call +34 600 123 456",
    "ip 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5; card 4111 1111 1111 1111",
    "no data here",
    None,
    "",
    "x@y z@.com +1 23 4111-1111-1111-1112 +44 (20) 7946 0958 99",
]


@pytest.fixture()
def folder(spark, scratch):
    rows = [(i, t, "es", "web", -1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    return scratch


def _base(text):
    """Spans by the plain patterns: kind, start, end."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_personal_data_query(spark, folder):
    found = {r.doc_id: r for r in personal_data_in_documents(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        want = _base(text or "")
        kinds = [kind for kind, _, _ in want]
        assert [found[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [kinds.count(k) for k in ("email", "ip", "card", "phone")]
        assert found[i].base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
    assert sum(found[0][f"n_{k}"] for k in ("email", "phone")) == 3


def test_encoding_query(spark, folder):
    found = {r.doc_id: r for r in encoded_documents(spark, folder).collect()}
    assert all(r.restored and r.n_pieces == len(r.piece_ids) for r in found.values())
    assert sorted(i for i, r in found.items() if not r.n_pieces) == [3, 4]


def test_shared_spans_query(spark, folder):
    assert {r.doc_id: (r.n_words, r.n_removed) for r in documents_without_repeats(spark, folder).collect()} == {i: (len((t or "").split()), 0) for i, t in enumerate(TEXTS)}


def test_very_long_white_space_is_counted():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        count = token_counter(file.read())
    assert count("a" + " " * 3_000_000 + "b") > 2
