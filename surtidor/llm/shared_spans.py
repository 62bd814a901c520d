"""Remove spans of words that an earlier document holds too.

Every window of consecutive words is an edge of a De Bruijn graph, from its first
words to its last ones. Listing each edge would move many times the text, so edges
travel as paths: a window belongs to the least hashed short sequence within it (its
anchor), and neighbouring windows mostly share theirs. An anchor that always stands in
the same path does not branch, and one comparison of document ids settles all edges of
the path. Only the paths of branching anchors are taken apart into their edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.llm.tables import keyed_rows, shuffles_dropped, stored, table
from surtidor.llm.word_hashes import AS_WRITTEN, Words, hashed_words, mix

WINDOW = 13
ANCHOR = 5
# Bytes of a window's own hash that tell edges of one anchor apart.
MARK = 6
_PLACE = np.uint64(0xD1342543DE82EF95)


def _sequences(hashes: np.ndarray, size: int, places: np.ndarray) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * places[k]
    return mix(total)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of ``width`` neighbouring values, for each place."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _paths(words: Words, ids: pa.Array, window: int) -> pa.RecordBatch | None:
    """Windows of whole documents as paths: id, first word, anchor, hash of the path and mark of each window."""
    row = np.repeat(np.arange(len(words.start) - 1), np.diff(words.start))
    if len(row) < window:
        return None
    whole = np.flatnonzero(row[: len(row) - window + 1] == row[window - 1 :])
    if not len(whole):
        return None
    own = _sequences(words.hashes, window, AS_WRITTEN[:64] | np.uint64(1))[whole]
    anchor = _least(_sequences(words.hashes, ANCHOR, AS_WRITTEN[64:] | np.uint64(1)), window - ANCHOR + 1)[whole]
    row = row[whole]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    ends = np.append(first[1:], len(whole))
    powers = np.full(int((ends - first).max()), _PLACE)
    powers[0] = 1
    path = mix(np.add.reduceat(own * np.multiply.accumulate(powers)[np.arange(len(whole)) - np.repeat(first, ends - first)], first))
    marks = np.ascontiguousarray(own.view(np.uint8).reshape(-1, 8)[:, :MARK])
    edges = pa.py_buffer((np.append(first, len(whole)) * MARK).astype(np.int32))
    columns = [
        ids.take(pa.array(words.first_row + row[first])),
        pa.array((whole[first] - words.start[row[first]]).astype(np.int32)),
        pa.array(anchor[first].view(np.int64)),
        pa.array(path.view(np.int64)),
        pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, edges, pa.py_buffer(marks)]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["id", "at", "anchor", "path", "marks"])


def _repeats(rows: DataFrame, window: int) -> DataFrame:
    """Parts of documents that a smaller id holds too: id, start, end (word numbers); parts may overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), codes=AS_WRITTEN):
                if (paths := _paths(words, batch.column("id"), window)) is not None:
                    yield paths

    paths = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, at int, anchor bigint, path bigint, marks binary")
    anchors = paths.groupBy("anchor").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), (F.min("path") != F.max("path")).alias("branches"))
    with shuffles_dropped(rows.sparkSession):
        shared = stored(anchors.filter("first_id < last_id").drop("last_id"), "anchors")
        found = stored(paths.drop("path").join(shared, "anchor").filter("branches OR id > first_id"), "paths")
    edges = F.octet_length("marks") / MARK
    straight = found.filter("NOT branches").select("id", F.col("at").alias("start"), (F.col("at") + edges + (window - 1)).cast("int").alias("end"))

    cut = found.filter("branches").select("id", "anchor", "at", "marks", F.explode(F.sequence(F.lit(0), (edges - 1).cast("int"))).alias("k"))
    single = cut.select("id", "anchor", (F.col("at") + F.col("k")).alias("start"), F.substring("marks", F.col("k") * MARK + 1, F.lit(MARK)).alias("mark"))
    # Written apart, so that the join below can split a window that very many documents hold.
    firsts = single.groupBy("anchor", "mark").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).filter("first_id < last_id")
    firsts = stored(firsts.drop("last_id"), "firsts")
    later = single.join(firsts, ["anchor", "mark"]).filter("id > first_id")
    return straight.unionByName(later.select("id", "start", (F.col("start") + window).alias("end")))


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the words that stand in a window shared with a smaller id: id, n_words, n_removed, kept.

    Words are what white space separates; the kept ones are joined by one space. A window repeated
    within one document only stays. Windows are judged on the given texts, not on what is left of
    them. Null counts as the empty text. Rows that repeat or lack an id are documents of their own,
    ordered among themselves as they are read, those without an id last. An empty table gives no rows.
    """
    rows = keyed_rows(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), F.asc_nulls_last("doc_id"))
    parts = _repeats(rows.select(F.col("_row").alias("id"), "text"), window)
    parts = parts.groupBy(F.col("id").alias("_row")).agg(F.collect_list(F.struct("start", "end")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, parts in zip(batch.column("text"), batch.column("parts"), strict=True):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if parts.is_valid:
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, parts.values.field("start").to_numpy(), 1)
                    np.add.at(steps, parts.values.field("end").to_numpy(), -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])

    schema = f"id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept string"
    return rows.join(parts, "_row", "left").select("doc_id", "text", "parts").mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many an earlier document already has, and the digest of the rest."""
    found = without_repeats(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
