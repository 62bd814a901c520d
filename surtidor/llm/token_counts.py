"""Token counts of whole texts, with a cache keyed by content and tokenizer digests.

Only contents the cache has not seen are encoded, each once however many copies
it has, and their counts are appended to the cache. The next run over the same
or grown data moves no text for what is already counted.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.llm.exact_dedup import sha256
from surtidor.llm.tables import stored, table, whole_text
from surtidor.llm.worker import kept
from surtidor.session import shared_dir

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"
TOKEN_LIMIT = 512
# The split of plain byte-level BPE files: contractions, letters, digits, other signs, white space.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest as letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _library_counter(spec: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec.decode())
    library.no_truncation()
    library.no_padding()
    return lambda text: len(library.encode(text, add_special_tokens=False))


def token_counter(spec: bytes) -> Callable[[str], int]:
    """A function counting a text's tokens as the tokenizer file ``spec`` (JSON) defines them.

    Plain byte-level BPE files run through tiktoken, which gives the same tokens
    several times faster; all others through the tokenizers library.
    """
    told = json.loads(spec)
    model, split = told["model"], told.get("pre_tokenizer") or {}
    plain = model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
    byte_level = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    exact_specials = all(not t[k] for t in told.get("added_tokens", []) for k in ("lstrip", "rstrip", "single_word"))
    if plain and byte_level and exact_specials and not told.get("normalizer"):
        import tiktoken

        letters, special = _byte_of_letter(), {t["content"]: t["id"] for t in told.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in special}
        fast = tiktoken.Encoding("from file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        library = None

        def count(text: str) -> int:
            nonlocal library
            try:
                return len(fast.encode(text, allowed_special="all"))
            except ValueError:  # its splitter gives up on white space of about a million characters
                library = library or _library_counter(spec)
                return library(text)

        return count
    return _library_counter(spec)


def _encoded(texts: DataFrame, spec: bytes, version: str) -> DataFrame:
    """Count the tokens of every text: rows for the cache."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = kept(f"tokenizer {version}", lambda: token_counter(spec))
        for batch in batches:
            counts = [count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())], ["digest", "tokenizer", "n_tokens"])

    return texts.mapInArrow(run, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every row's text: id, n_bytes, n_tokens.

    ``cache`` is a Parquet folder in shared storage, created when absent. The
    content is the text itself, null read as empty; begin and end tokens are not
    added. Copies of a text and rows that repeat an id are counted alike.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        spec = file.read()
    version = hashlib.sha256(spec).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)
    counted = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)

    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).withColumn("digest", sha256(F.col("text")))
    rows = stored(texts.select("id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")), "digests")
    misses = stored(rows.groupBy("digest").agg(F.min("id").alias("first_id")).join(counted(), "digest", "left_anti"), "misses")
    missed = misses.select(F.col("digest").alias("miss"), "first_id").hint("shuffle_hash")
    new = texts.join(missed, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("miss")))
    _encoded(new.select("digest", "text"), spec, version).write.mode("append").parquet(cache)

    counts = stored(counted().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "counts")
    return rows.join(counts, "digest").select("id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE, and whether they exceed a context of 512.

    All runs share one cache in the cluster's shared folder, so a text is encoded once however often it is counted.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = count_tokens(table(spark, folder, "documents"), tokenizer, f"{shared_dir(spark)}/surtidor/token-cache")
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
