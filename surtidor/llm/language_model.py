"""Score texts under a word trigram model learned from a training part of the same corpus.

The model is a weighted automaton whose states are the last one or two words read.
A state has an arc for every word seen after it in training. For other words it has a
failure arc to the state of one word less, and at last to the root, which reads any word:

    arc      log10((c(h w) + K p(w | shorter h)) / (c(h) + K))
    failure  log10(K / (c(h) + K)), then on from the shorter h
    root     log10((c(w) + 1) / (N + V + 1))

c counts training tokens, N is their number, V the number of distinct ones; a
word never seen counts as one unknown word. The probabilities of a state add up to 1.

The model grows with the corpus, so no task holds it whole. Texts are read in
blocks. Each block sends the hashes of its distinct words, pairs and triples with
its own counts to hash buckets; each bucket adds up the counts over all blocks
and answers every block with what the others hold. The block then builds exactly
the part of the automaton that its texts can reach, and walks through it once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surtidor.llm.tables import shuffles_dropped, stored, table, whole_text
from surtidor.llm.word_hashes import Words, hashed_words, mix
from surtidor.llm.worker import give_back_memory, lean

# K above, for states of one and of two words: how many tokens must have followed a state to outweigh the shorter one.
PRIOR_TOKENS = (2000.0, 500.0)
BLOCK_BYTES = 3 << 20
BUCKET_BYTES = 4 << 20
# Most ranges of ids that blocks follow; larger corpora deal each range to several blocks.
RANGES = 4096
# Tokens of a text that one lane of the walk reads.
LANE = 256
_END = np.uint64(0x5BF0_3635_DEAD_1A5D)
# The last two bits of a hash tell how many words it stands for.
_KIND = np.uint64(3)
_KEY_BYTES = 6


def _of_kind(hashes: np.ndarray, words: int) -> np.ndarray:
    return hashes & ~_KIND | np.uint64(words)


@dataclass
class Tokens:
    """Tokens of consecutive texts, each text followed by one end token.

    ``grams`` holds for every token the hashes of itself and of the two and three words ending
    there. A text's first word comes after an end; it ends no three words, so its pair stands in.
    """

    grams: np.ndarray
    starts: np.ndarray


def tokens(chunk: Words) -> Tokens:
    """Add the end tokens and hash every token together with the ones before it."""
    ends = chunk.start[1:]
    words = _of_kind(np.insert(chunk.hashes, ends, _END), 1)
    starts = chunk.start[:-1] + np.arange(len(ends))
    before = np.roll(words, 1)
    before[starts] = _of_kind(_END, 1)
    pairs = _of_kind(mix(before * _KIND + words), 2)
    triples = _of_kind(mix(np.roll(pairs, 1) * _KIND + words), 3)
    triples[starts] = pairs[starts]
    return Tokens(np.stack([words, pairs, triples]), starts)


def _new(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal hashes; hashes come out sorted."""
    hashes = np.concatenate([h for h, _ in parts])
    order = np.argsort(hashes)
    hashes = hashes[order]
    at = np.flatnonzero(_new(hashes))
    return hashes[at], np.add.reduceat(np.concatenate([c for _, c in parts])[order], at, dtype=np.int64)


def _weights(found: Tokens, trains: np.ndarray) -> np.ndarray:
    """How often each of ``found.grams`` counts: not at all in held-out texts, nor where a pair stands in."""
    weights = np.tile(np.repeat(trains, np.diff(np.append(found.starts, found.grams.shape[1]))).astype(np.int32), (3, 1))
    weights[2, found.starts] = 0
    return weights


def _dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and key of every hash, and the order by both. Inside a bucket, 48 bits of the rest tell hashes apart."""
    rest, bucket = np.divmod(hashes >> np.uint64(2), np.uint64(buckets))
    key = (rest << np.uint64(2) | hashes & _KIND) & np.uint64((1 << 8 * _KEY_BYTES) - 1)
    return bucket.astype(np.int64), key, np.lexsort((key, bucket))


def _packed(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    keys = np.zeros((data.size // _KEY_BYTES, 8), np.uint8)
    keys[:, :_KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _KEY_BYTES)
    return keys.view("<u8").ravel()


def _sent_to_buckets(texts: DataFrame, block_of: Callable[[np.ndarray, np.ndarray], np.ndarray], buckets: int) -> DataFrame:
    """Keys and counts of every block of texts, dealt to buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def packets(block: int) -> pa.RecordBatch:
            hashes, counts = _counted(held.pop(block))
            bucket, key, order = _dealt(hashes, buckets)
            bucket, key, counts = bucket[order], key[order], counts[order]
            cuts = np.flatnonzero(_new(bucket))
            spans = list(zip(cuts, [*cuts[1:], len(key)], strict=True))
            columns = [pa.array(bucket[cuts]), pa.array(np.full(len(cuts), block)), pa.array([_packed(key[i:j]) for i, j in spans], pa.binary()), pa.array([zlib.compress(counts[i:j].astype(np.int32).tobytes(), 1) for i, j in spans], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["bucket", "block", "keys", "counts"])

        for batch in batches:
            blocks = block_of(batch.column("place").to_numpy(), batch.column("spread").to_numpy())
            trains = batch.column("trains").to_numpy(zero_copy_only=False)
            for block in np.unique(blocks):
                mine = blocks == block
                for chunk in hashed_words(batch.column("text").filter(pa.array(mine))):
                    rows = slice(chunk.first_row, chunk.first_row + len(chunk.start) - 1)
                    parts = held.setdefault(int(block), [])
                    found = tokens(chunk)
                    parts.append(_counted([(found.grams.ravel(), _weights(found, trains[mine][rows]).ravel())]))
                    if len(parts) > 4:
                        held[int(block)] = [_counted(parts)]
                # Texts usually lie in the order of their ids, so few blocks are open at a time.
                while sum(len(h) for parts in held.values() for h, _ in parts) > 1_500_000:
                    yield packets(next(iter(held)))
                    give_back_memory()
        while held:
            yield packets(next(iter(held)))

    return texts.mapInArrow(lean(run), "bucket bigint, block bigint, keys binary, counts binary")


def _answered(group: pa.Table) -> pa.Table:
    """What other blocks add to each block's counts in one bucket, in the order of the block's keys."""
    group = group.sort_by("block")
    blocks = group.column("block").to_numpy()
    parts = [(_unpacked(k.as_buffer()), np.frombuffer(zlib.decompress(c.as_buffer()), np.int32)) for k, c in zip(group.column("keys"), group.column("counts"), strict=True)]
    every, totals = _counted(parts)
    words = every & _KIND == 1
    rows = [(None, b"", int(totals[words].sum()), int((totals[words] > 0).sum()))]
    cuts = np.flatnonzero(_new(blocks))
    for i, j in zip(cuts, [*cuts[1:], len(parts)], strict=True):
        own, count = _counted(parts[i:j])
        rows.append((int(blocks[i]), zlib.compress((totals[np.searchsorted(every, own)] - count).tobytes(), 1), 0, 0))
    block, added, n, v = zip(*rows, strict=True)
    give_back_memory()
    return pa.table({"block": pa.array(block, pa.int64()), "bucket": pa.array([group.column("bucket")[0].as_py()] * len(rows), pa.int64()), "added": pa.array(added, pa.binary()), "n": pa.array(n, pa.int64()), "v": pa.array(v, pa.int64())})


def _all_counts(hashes: np.ndarray, own: np.ndarray, added: pa.Table, buckets: int) -> np.ndarray:
    """Counts of a block's hashes over all blocks: its own and what the buckets answered."""
    bucket, key, order = _dealt(hashes, buckets)
    told = {b.as_py(): np.frombuffer(zlib.decompress(a.as_buffer()), np.int64) for b, a in zip(added.column("bucket"), added.column("added"), strict=True)}
    at = np.cumsum(_new(bucket[order]) | _new(key[order])) - 1
    counts = own.copy()
    counts[order] += np.concatenate([told[b] for b in sorted(told)])[at]
    return counts


class Automaton:
    """The states and arcs that some texts can reach. Arcs and states are numbered by the words they stand for.

    ``weight`` and ``target`` belong to arcs, ``failure`` (a weight) and ``shorter`` (where it leads) to states.
    An arc exists if its words were seen in training, or if it starts at the root. ``arcs`` are those by
    which the root and states of one and two words would read each token of the texts.
    """

    def __init__(self, kind: np.ndarray, counts: np.ndarray, arcs: np.ndarray, starts: np.ndarray, start: int, n: int, v: int):
        self.memory, self.counts, self.arcs, self.starts, self.start = kind, counts, arcs, starts, start
        # For two and three words: the same without the last word, and without the first.
        # Pairs come last, which also puts right the pairs that stand in for a text's first triple.
        context, self.shorter = np.zeros(len(kind), np.int64), np.full(len(kind), -1)
        word, pair, triple = arcs
        context[triple], self.shorter[triple] = np.roll(pair, 1), pair
        before = np.roll(word, 1)
        before[starts] = start
        context[pair], self.shorter[pair] = before, word
        chance = (counts + 1) / (n + v + 1)
        self.failure = np.zeros(len(kind))
        for words, prior in enumerate(PRIOR_TOKENS, 1):
            longer, state = np.flatnonzero(kind == words + 1), np.flatnonzero(kind == words)
            chance[longer] = (counts[longer] + prior * chance[self.shorter[longer]]) / (counts[context[longer]] + prior)
            self.failure[state] = np.log10(prior / (counts[state] + prior))
        self.weight = np.log10(chance)
        # A state remembers two words at most.
        self.target = np.where(kind > len(PRIOR_TOKENS), self.shorter, np.arange(len(kind)))

    def walk(self) -> np.ndarray:
        """Log10 probability of every token, read from left to right along arcs and failure arcs.

        No state looks back further than two words, so long texts are cut into
        lanes that are walked side by side, each from the state in which the lane before it ends.
        """
        arcs, total = self.arcs, self.arcs.shape[1]
        lengths = np.diff(np.append(self.starts, total))
        lanes = -(-lengths // LANE)
        nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(self.starts, lanes) + nth * LANE
        left = np.minimum(np.repeat(lengths, lanes) - nth * LANE, LANE)
        word, pair = arcs[0][at - 1], arcs[1][at - 1]
        state = np.where(nth == 0, self.start, np.where(self.counts[pair] > 0, pair, word))
        order = np.argsort(-left, kind="stable")
        at, left, state = at[order], left[order], state[order]
        gained = np.zeros(total)
        for step in range(int(left.max(initial=0))):
            live = int(np.searchsorted(-left, -step, "left"))
            here, state = at[:live] + step, state[:live]
            arc = arcs[self.memory[state], here]
            stuck = np.flatnonzero(self.counts[arc] == 0)
            while len(stuck):
                gained[here[stuck]] += self.failure[state[stuck]]
                state[stuck] = self.shorter[state[stuck]]
                root = state[stuck] < 0
                arc[stuck] = arcs[np.where(root, 0, self.memory[state[stuck]]), here[stuck]]
                stuck = stuck[~root & (self.counts[arc[stuck]] == 0)]
            gained[here] += self.weight[arc]
            state = self.target[arc]
        return gained

    def scores(self) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probability by words alone and by the automaton."""
        word = self.arcs[0]
        total = lambda values: np.add.reduceat(values, self.starts)
        return {"n_tokens": np.diff(np.append(self.starts, len(word))), "n_known": total((self.counts[word] > 0).astype(np.int64)), "base_score": total(self.weight[word]), "score": total(self.walk())}


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every row's text under the model of the rows where ``trains`` holds.

    Returns id, trains, n_tokens, n_known, train_tokens, base_score (words alone)
    and score. Null texts are empty: one end token. Every row counts for itself,
    repeated or not. Without training rows every token is unknown.
    """
    number = isinstance(docs.schema[id_col].dataType, T.IntegralType)
    # Rows without an id are placed by their text, so that they don't end up in one block.
    place = F.coalesce(F.col(id_col).cast("bigint") if number else F.xxhash64(id_col), F.xxhash64(text_col))
    texts = docs.select(F.col(id_col).alias("id"), place.alias("place"), F.xxhash64(text_col, id_col).alias("spread"), F.coalesce(trains, F.lit(False)).alias("trains"), whole_text(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = size // block_bytes + 1, size // BUCKET_BYTES + 1
    ranges = min(blocks, RANGES)
    each = -(-blocks // ranges)
    cuts = texts.agg(F.percentile_approx("place", [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0] if ranges > 1 else None
    edges = np.unique(np.array(cuts or [], np.int64))

    def block_of(place: np.ndarray, spread: np.ndarray) -> np.ndarray:
        return np.searchsorted(edges, place, "right") * each + spread % each

    answers = _sent_to_buckets(texts, block_of, buckets).groupBy("bucket").applyInArrow(_answered, "block bigint, bucket bigint, added binary, n bigint, v bigint")
    with shuffles_dropped(docs.sparkSession):
        answers = stored(answers, "answers")
    n, v = (x or 0 for x in answers.agg(F.sum("n"), F.sum("v")).first())

    def block_column(place: pa.Array, spread: pa.Array) -> pa.Array:
        return pa.array(block_of(place.to_numpy(), spread.to_numpy()).astype(np.int64))

    block_column.__annotations__ = {"place": pa.Array, "spread": pa.Array, "return": pa.Array}

    def score(mine: pa.Table, added: pa.Table) -> pa.Table:
        chunks = [tokens(c) for c in hashed_words(mine.column("text").combine_chunks())]
        before = np.cumsum([0, *(c.grams.shape[1] for c in chunks)])
        found = Tokens(np.concatenate([c.grams for c in chunks], 1), np.concatenate([c.starts + at for c, at in zip(chunks, before, strict=False)]))
        hashes, arcs = np.unique(found.grams, return_inverse=True)
        own = np.bincount(arcs.ravel(), _weights(found, mine.column("trains").to_numpy()).ravel(), len(hashes)).astype(np.int64)
        start = int(np.searchsorted(hashes, _of_kind(_END, 1)))
        model = Automaton((hashes & _KIND).astype(int), _all_counts(hashes, own, added, buckets), arcs.reshape(3, -1), found.starts, start, n, v)
        result = mine.select(["id", "trains"]).append_column("train_tokens", pa.array(np.full(len(mine), n)))
        for name, values in model.scores().items():
            result = result.append_column(name, pa.array(values))
        give_back_memory()
        return result

    result = T.StructType([texts.schema["id"], *T._parse_datatype_string("trains boolean, train_tokens bigint, n_tokens bigint, n_known bigint, base_score double, score double").fields])
    placed = texts.select(F.arrow_udf(block_column, "bigint")("place", "spread").alias("block"), "id", "trains", "text")
    told = answers.filter("block IS NOT NULL").select("block", "bucket", "added")
    return placed.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(score, result)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model score of every document; a seventh of them is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    found = score_texts(table(spark, folder, "documents"), ~held_out)
    return found.select(F.col("id").alias("doc_id"), (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
