"""SentencePiece ids of whole texts and back, as columns of any DataFrame.

Nothing is shuffled: each task encodes its rows in chunks whose distinct new
words share their forward tables (see ``pieces``), and a Python worker keeps
the words it has seen for its next tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.llm.pieces import PieceCodec
from surtidor.llm.tables import table, whole_text
from surtidor.llm.worker import give_back_memory, kept

# Characters encoded together: bounds a chunk's words and forward tables.
CHUNK_CHARACTERS = 2 << 20


def _codec(model: bytes) -> PieceCodec:
    return kept(f"pieces {hashlib.sha256(model).hexdigest()}", lambda: PieceCodec(model))


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, null as empty, in lists of about :data:`CHUNK_CHARACTERS` each."""
    chunk, size = [], 0
    for value in texts:
        chunk.append(value.as_py() or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARACTERS:
            yield chunk
            chunk, size = [], 0
    yield chunk


def piece_ids(text: Column, model: bytes) -> Column:
    """The ids of a text's pieces under a SentencePiece model file's bytes; null for null."""

    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        found = [ids for chunk in _chunks(texts) for ids in codec.encode(chunk)]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        ids = np.concatenate(found) if found else np.zeros(0, np.int32)
        del found
        give_back_memory()
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=texts.is_null())

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Spark would encode again for every expression over the ids, were this deterministic.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def text_of_pieces(ids: Column, model: bytes) -> Column:
    """The text that piece ids stand for; null for null."""

    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([codec.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in lists], pa.string())

    decode.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "string")(ids)


def piece_ids_and_check(text: Column, model: bytes) -> Column:
    """A struct of a text's ``piece_ids`` and whether decoding them has ``restored`` it; for null, the empty text's.

    One function does both, so that a core needs one Python worker with one set of known words.
    """

    def encode(texts: pa.Array) -> pa.Array:
        codec, ends, parts, restored = _codec(model), [0], [], []
        for texts in _chunks(texts):
            for text, ids in zip(texts, codec.encode(texts), strict=True):
                parts.append(ids)
                ends.append(ends[-1] + len(ids))
                restored.append(codec.decode(ids) == text)
        ids = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
        return pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["piece_ids", "restored"])

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(encode, "piece_ids array<int>, restored boolean").asNondeterministic()(text)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The bytes of a model file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text.

    A text does not come back when it holds the word mark U+2581 itself, which
    decodes to a space. Null counts as the empty text, which has no pieces.
    """
    model = read_model()
    docs = table(spark, folder, "documents").select("doc_id", whole_text("text").alias("text"))
    encoded = docs.select("doc_id", piece_ids_and_check(F.col("text"), model).alias("e")).select("doc_id", "e.*")
    return encoded.select("doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"), "restored", "piece_ids")
