"""Find personal data in texts, and the other words of these texts that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Masking
them alone may not protect them: a rare name or place anywhere in the text can
still tell whose it is. How much a word tells about a value is estimated from
the whole corpus: with N documents, n holding the value, d holding the word and
c holding both, seeing the word reveals
log(N c / (n d)) of the log(N / n) bits that identify the value. Words that
reveal almost all of it are removed, those that reveal most are generalised.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surtidor.llm.tables import stored, table, whole_text
from surtidor.llm.word_hashes import LETTERS_ONLY, hashed_words, mix

KINDS = ("email", "ip", "card", "phone", "general", "removed")
# Shares of a value's identifying bits from which a word is generalised or removed.
GENERALISE_AT = 0.8
REMOVE_AT = 0.95
# Documents that must hold a word and a value before they count as evidence.
LEAST_DOCUMENTS = 3
# Word counts collected in a task before they are merged.
_TOGETHER = 2_000_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from their @ signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (index in :data:`KINDS`), start and end of all personal data, by kind, then start."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if len(m[0]) < 38 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _other_words(text: str) -> list[tuple[str, int, int]]:
    """Word, start and end of all words of two or more characters that touch no personal data."""
    taken = sorted((start, end) for _, start, end in spans(text))
    out, i, done = [], 0, 0
    for m in _WORD.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            done = max(done, taken[i][1])
            i += 1
        if m.start() >= done and m.end() - m.start() > 1:
            out.append((m[0], *m.span()))
    return out


def _hashes(words: list[str]) -> np.ndarray:
    """One hash per word, the same as :func:`hashed_words` gives it inside a text."""
    parts = [w.hashes for w in hashed_words(pa.array(words, pa.string()), LETTERS_ONLY)]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _found(texts: DataFrame) -> DataFrame:
    """Per row: its spans, the distinct values in them, and its text if it has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = [], []
            for text in batch.column("text"):
                text = text.as_py()
                rows.append(spans(text))
                values.append({text[start:end].lower() for _, start, end in rows[-1]})
            ends = np.cumsum([0, *map(len, values)])
            hashes = _whole_hashes([value for own in values for value in own]).view(np.int64)
            found = pa.array([[dict(kind=k, start=a, end=b) for k, a, b in row] for row in rows], span_type)
            held = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes))
            text = pc.if_else(pa.array(np.diff(ends) > 0), batch.column("text"), pa.scalar(None, batch.column("text").type))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), found, held, text], ["row", "id", "spans", "values", "text"])

    span_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    added = "spans array<struct<kind:int,start:int,end:int>>, values array<bigint>, text string"
    return texts.mapInArrow(run, T.StructType([texts.schema["row"], texts.schema["id"], *T._parse_datatype_string(added).fields]))


def _held_together(holding: DataFrame) -> DataFrame:
    """Number of texts that hold a value and a word: value, word, c. Counts are merged within each task first."""

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        values, words, counts = map(np.concatenate, zip(*parts, strict=True))
        order = np.lexsort((words, values))
        values, words = values[order], words[order]
        first = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (words[1:] != words[:-1])))
        return values[first], words[first], np.add.reduceat(counts[order], first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for text, values in zip(batch.column("text"), batch.column("values"), strict=True):
                words = np.unique(_hashes([word for word, _, _ in _other_words(text.as_py())])).view(np.int64)
                for value in values.as_py() if len(words) else []:
                    parts.append((np.full(len(words), value), words, np.ones(len(words), np.int64)))
                    size += len(words)
                    if size > _TOGETHER:
                        parts = [merged(parts)]
                        size = len(parts[0][0])
                        if size > _TOGETHER // 2:
                            yield pa.RecordBatch.from_arrays([pa.array(c) for c in parts[0]], ["value", "word", "c"])
                            parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged(parts)], ["value", "word", "c"])

    return holding.select("text", "values").mapInArrow(run, "value bigint, word bigint, c bigint").groupBy("value", "word").agg(F.sum("c").alias("c"))


def _places(holding: DataFrame) -> DataFrame:
    """Every place of every word that touches no personal data: row, word, start, end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row"), batch.column("text"), strict=True):
                if found := _other_words(text.as_py()):
                    words, starts, ends = zip(*found, strict=True)
                    columns = [pa.array(np.full(len(words), row.as_py())), pa.array(_hashes(list(words)).view(np.int64)), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "word", "start", "end"])

    return holding.select("row", "text").mapInArrow(run, "row bigint, word bigint, start int, end int")


def _whole_hashes(values: list[str]) -> np.ndarray:
    """One hash per value, separators included."""
    nothing = np.zeros(256, bool)
    parts = [w.hashes for w in hashed_words(pa.array(values, pa.string()), nothing)]
    return mix(np.concatenate([np.zeros(0, np.uint64), *parts]))


def document_frequencies(texts: DataFrame) -> DataFrame:
    """Number of texts that hold each word: word (hash), d. Counts are merged within each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> pa.RecordBatch:
            words, at = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([c for _, c in parts]), len(words)).astype(np.int64)
            return words, counts

        parts, size = [], 0
        for batch in batches:
            for chunk in hashed_words(batch.column("text"), LETTERS_ONLY):
                # Distinct words of each document, then their counts over the chunk.
                owner = np.repeat(np.arange(len(chunk.start) - 1), np.diff(chunk.start))
                order = np.lexsort((owner, chunk.hashes))
                words, owner = chunk.hashes[order], owner[order]
                first = np.ones(len(words), bool)
                first[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
                parts.append(np.unique(words[first], return_counts=True))
                size += len(parts[-1][0])
                if size > 2_000_000:
                    parts = [merged()]
                    size = len(parts[0][0])
                    if size > 1_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], ["word", "d"])
                        parts, size = [], 0
        if parts:
            words, counts = merged()
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "d"])

    return texts.select("text").mapInArrow(run, "word bigint, d bigint").groupBy("word").agg(F.sum("d").alias("d"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of every row's text: id, spans (kind, start, end), in code points with the end exclusive.

    Kinds index :data:`KINDS`; the first four are the patterns, the last two the
    words that give them away, wherever they stand in a text that holds the value.
    Null texts are empty and have no spans. Rows that repeat an id each have
    their own spans.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    found = stored(_found(texts), "personal")
    total = F.lit(float(max(found.count(), 1)))
    values = found.select("row", F.explode("values").alias("value"))
    # A value in fewer documents has no word with enough evidence.
    held = stored(values.groupBy("value").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_DOCUMENTS), "values")
    shared = values.join(held, "value").groupBy("row").agg(F.collect_list("value").alias("values"))
    holding = stored(found.select("row", "text").join(shared, "row"), "holding")
    together = _held_together(holding).filter(F.col("c") >= LEAST_DOCUMENTS)
    known = together.join(held, "value").join(document_frequencies(texts), "word")
    told = F.log(total * F.col("c") / (F.col("n") * F.col("d"))) / F.log(F.greatest(total / F.col("n"), F.lit(1.0 + 1e-9)))
    telling = stored(known.withColumn("told", told).filter(F.col("told") >= GENERALISE_AT).select("value", "word", "told"), "telling")

    kind = F.when(F.col("told") >= REMOVE_AT, KINDS.index("removed")).otherwise(KINDS.index("general"))
    places = _places(holding).join(telling.select("word").distinct(), "word", "left_semi")
    beside = places.join(holding.select("row", F.explode("values").alias("value")), "row")
    marked = beside.join(telling, ["value", "word"]).groupBy("row", "start", "end").agg(F.max(kind).alias("kind"))
    added = marked.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    both = found.select("row", "id", "spans").join(added, "row", "left")
    return both.select("id", F.array_sort(F.concat("spans", F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>")))).alias("spans"))


def sanitised(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; removed words leave nothing.

    Of overlapping spans, the one that starts first is replaced together with
    what overlaps it.
    """

    def clean(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, row in zip(texts.to_pylist(), lists.to_pylist(), strict=True):
            parts, done = [], 0
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in row or []):
                if start >= done:
                    parts += [text[done:start], "" if KINDS[kind] == "removed" else f"[{KINDS[kind]}]"]
                done = max(done, end)
            out.append(None if text is None else "".join(parts) + text[done:])
        return pa.array(out, pa.string())

    clean.__annotations__ = {"texts": pa.Array, "lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(clean, "string")(text, found)


def _listed(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one: Callable[[Column], Column] = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(found, one), ",")


def _count(found: Column, kind: int) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, with the words that would reveal it."""
    found = personal_data(table(spark, folder, "documents"))
    patterns = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [_count(F.col("spans"), k).alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(patterns), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
