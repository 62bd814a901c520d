"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Labels say which texts are toxic; every other text may or may not be. The
classifiers minimise the non-negative positive-unlabelled risk: the loss of the
toxic texts weighted by the class prior, plus the loss of the unlabelled texts as
clean, less what toxic texts contribute to that part, which is never let below 0.

Several linear classifiers over the presence of words are trained with numpy,
each on its own part of a bounded sample, one task each. Their mean scores texts
of any length in full, so a few toxic words count in a very long text too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.llm.tables import stored, table, whole_text
from surtidor.llm.word_hashes import LETTERS_ONLY, hashed_words, shingle_sets
from surtidor.llm.worker import give_back_memory, lean

# Most texts sampled for training: this many confirmed toxic ones, and this many taken as unlabelled.
MOST_TOXIC = 6_000
MOST_UNLABELLED = 18_000
CLASSIFIERS = 4
# A word is a feature when its count among toxic texts is this many standard deviations off the unlabelled rate.
LEAST_EVIDENCE = 3.0


@dataclass
class ToxicWords:
    """A linear classifier: sorted word hashes, their weights, and the score of a text without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Score (0 to 1) of texts given as distinct word hashes and n + 1 offsets."""
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            found = np.where(self.words[at] == words, self.weights[at], 0.0)
        else:
            found = np.zeros(len(words))
        return _sigmoid(_summed(found, ends) + self.bias)


def distinct_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct word hashes of consecutive texts: first row, all hashes, n + 1 offsets."""
    for words in hashed_words(texts, LETTERS_ONLY):
        yield words.first_row, *shingle_sets(words, 1)


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def _summed(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each row's values; rows may be empty."""
    totals = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return totals[ends[1:]] - totals[ends[:-1]]


def fit(texts: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int = 250, rate: float = 0.05) -> ToxicWords:
    """Minimise the non-negative risk on one sample of texts (distinct word hashes).

    ``toxic`` marks confirmed texts; all others are unlabelled. Uses the
    logistic loss and Adam steps over the whole sample.
    """
    ends = np.cumsum([0, *map(len, texts)])
    words, flat = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts]), return_inverse=True)
    in_toxic = np.repeat(toxic, np.diff(ends))
    usual = np.bincount(flat[~in_toxic], minlength=len(words)) * (toxic.sum() / max((~toxic).sum(), 1))
    used = np.abs(np.bincount(flat[in_toxic], minlength=len(words)) - usual) > LEAST_EVIDENCE * np.sqrt(usual + 1)
    keep = used[flat]
    ends = np.concatenate([[0], np.cumsum(keep)])[ends]
    flat = (np.cumsum(used) - 1)[flat[keep]]
    rows = np.repeat(np.arange(len(texts)), np.diff(ends))
    p, u = toxic / max(toxic.sum(), 1), ~toxic / max((~toxic).sum(), 1)
    values = np.zeros(int(used.sum()) + 1)  # the last one is the bias
    first, second = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, steps + 1):
        score = _summed(values[flat], ends) + values[-1]
        toxic_part, clean_part = prior * p, u - prior * p
        slope = clean_part * _sigmoid(score)
        if clean_part @ np.logaddexp(0, score) >= 0:
            slope -= toxic_part * _sigmoid(-score)
        else:  # below zero the clean part only fits noise: step back along it
            slope = -slope
        gradient = np.append(np.bincount(flat, slope[rows], len(values) - 1) + 1e-5 * values[:-1], slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        values -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicWords(words[used], values[:-1], float(values[-1]))


def mean_of(models: list[ToxicWords]) -> ToxicWords:
    """One classifier with the mean score, before the sigmoid, of several."""
    if not models:
        return ToxicWords(np.zeros(0, np.uint64), np.zeros(0), -10.0)
    words, at = np.unique(np.concatenate([m.words for m in models]), return_inverse=True)
    weights = np.bincount(at, np.concatenate([m.weights for m in models]), len(words)) / len(models)
    return ToxicWords(words, weights, float(np.mean([m.bias for m in models])))


def train(docs: DataFrame, labels: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text") -> ToxicWords:
    """The mean of :data:`CLASSIFIERS` classifiers, each trained without one part of the sample.

    ``labels`` has columns id and toxic (boolean); ids are sampled in a fixed
    pseudo-random order up to the documented numbers. Without any toxic text the
    result scores every text low.
    """
    mixed = F.xxhash64("id")
    toxic = labels.filter("toxic").distinct().orderBy(mixed, "id").limit(MOST_TOXIC)
    unlabelled = labels.select("id", F.lit(False).alias("toxic")).distinct().orderBy(mixed, "id").limit(MOST_UNLABELLED)
    chosen = stored(toxic.unionByName(unlabelled), "sample")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, ends in distinct_words(batch.column("text")):
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*batch.select(["part", "toxic"]).slice(row, len(ends) - 1).columns, lists], ["part", "toxic", "words"])

    def one(group: pd.DataFrame) -> pd.DataFrame:
        model = fit([words.view(np.uint64) for words in group["words"]], group["toxic"].to_numpy(bool), prior)
        return pd.DataFrame({"words": [model.words.tobytes()], "weights": [model.weights.tobytes()], "bias": [model.bias]})

    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).join(F.broadcast(chosen), "id")
    parts = texts.select(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(CLASSIFIERS)).alias("part"), "toxic", "text")
    sample = parts.mapInArrow(lean(featured), "part bigint, toxic boolean, words array<bigint>")
    others = F.explode(F.array(*[F.lit(k) for k in range(1, CLASSIFIERS)]))
    shared = sample.withColumn("other", others).withColumn("part", (F.col("part") + F.col("other")) % CLASSIFIERS)
    fitted = shared.groupBy("part").applyInPandas(one, "words binary, weights binary, bias double").collect()
    return mean_of([ToxicWords(np.frombuffer(m.words, np.uint64), np.frombuffer(m.weights), m.bias) for m in fitted])


def toxicity(text: Column, model: ToxicWords) -> Column:
    """Score from 0 to 1 of a whole text; null counts as the empty text."""

    def score(texts: pa.Array) -> pa.Array:
        scores = [model.score(words, ends) for _, words, ends in distinct_words(texts)]
        give_back_memory()
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text)


def fold(id_col: str, folds: int) -> Column:
    """Fixed fold of an id, by the CRC-32 of its text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def fitted_on(spark: SparkSession, docs: DataFrame, folder: str, folds: int | None) -> ToxicWords:
    """A classifier trained from the folder's labels, without those of fold 0 if ``folds`` is given."""
    labels = table(spark, folder, "labels")
    if folds:
        labels = labels.filter(fold("doc_id", folds) != 0)
    known = labels.filter("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return train(docs, known, prior)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels stays unseen to measure it on."""
    docs = table(spark, folder, "documents")
    model = fitted_on(spark, docs, folder, folds=5)
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
