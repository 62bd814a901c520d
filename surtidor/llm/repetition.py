"""Periodic runs of words: stretches in which a text repeats itself over and over.

A run is a maximal stretch with a smallest period. Every run that repeats often
enough holds a Lyndon word of one period's length (the least rotation of what is
repeated) that is the longest one starting at its place, in the plain order of words
or in the reverse one. The first phase of Baier's suffix sorting groups suffixes by
just these longest Lyndon words, so its groups give one candidate period per place
and order; the longest common extensions of two neighbouring periods to both sides
then give the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.llm.word_hashes import AS_WRITTEN, Words, hashed_words, mix

RUN = "struct<start: bigint, length: bigint, period: bigint>"
_PLACE = np.uint64(0xD1342543DE82EF95)


def longest_lyndon_words(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at each place of a sequence of ranks from 0 on.

    Groups of places that begin with the same Lyndon word are taken from the greatest
    to the least. Each place passes its word on to the nearest earlier place of a
    lesser group, whose own word grows by it; that place moves up into a new group.
    """
    n, groups = len(ranks), max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    group, length = list(ranks), [1] * groups
    below, above = list(range(-1, groups - 1)), list(range(1, groups + 1))
    done, back = bytearray(n + 1), list(range(-1, n - 1))
    now = groups - 1
    while now >= 0:
        grown: dict[tuple[int, int], list[int]] = {}
        last, times = -1, 0
        for place in members[now]:
            if group[place] != now:
                continue
            done[place] = 1
            lesser = place - 1
            while done[lesser]:  # ends before the first place, as done[-1] stays 0
                lesser = back[lesser]
            step = place
            while step != lesser and back[step] != lesser:
                back[step], step = lesser, back[step]
            if lesser == last:
                times += 1
                continue
            if last >= 0:
                grown.setdefault((group[last], times), []).append(last)
            last, times = lesser, 1
        if last >= 0:
            grown.setdefault((group[last], times), []).append(last)
        # Of one group's places, those followed by more copies are greater: they are put in place first.
        for old, times in sorted(grown, reverse=True):
            new, over = len(length), above[old]
            length.append(length[old] + times * length[now])
            members.append(grown[old, times])
            below.append(old)
            above.append(over)
            below[over], above[old] = new, new
            for place in members[new]:
                group[place] = new
        now = below[now]
    return [length[g] for g in group]


class Extensions:
    """Longest common extensions between places of a sequence, from hashes of its prefixes."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        self.powers = np.ones(self.n + 1, np.uint64)
        self.powers[1:] = _PLACE
        self.powers = np.multiply.accumulate(self.powers)
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.powers[:-1], dtype=np.uint64)])

    def _equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (self.prefix[a + size] - self.prefix[a]) * self.powers[b - a] == self.prefix[b + size] - self.prefix[b]

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and from ``b`` (greater) on."""
        return self._search(self.n - b, lambda size: self._equal(a, b, size))

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words just before ``a`` and before ``b`` (greater)."""
        return self._search(a, lambda size: self._equal(a - size, b - size, size))

    @staticmethod
    def _search(most: np.ndarray, equal) -> np.ndarray:
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = equal(middle)
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def runs_of(codes: np.ndarray, shortest: int, periods: int) -> set[tuple[int, int, int]]:
    """Runs (start, length, smallest period) of at least ``shortest`` words and ``periods`` (2 or more) periods."""
    ranks = np.unique(codes, return_inverse=True)[1]
    reach, found = Extensions(codes), set()
    for order in (ranks, ranks.max(initial=0) - ranks):
        period = np.array(longest_lyndon_words(order.tolist()), np.int64)
        start = np.flatnonzero(np.arange(len(codes)) + period < len(codes))
        period = period[start]
        before, after = reach.backwards(start, start + period), reach.forwards(start, start + period)
        length = before + period + after
        good = length >= np.maximum(shortest, periods * period)
        found.update(zip((start - before)[good].tolist(), length[good].tolist(), period[good].tolist(), strict=True))
    return found


def stretches(words: Words, shortest: int, periods: int) -> Iterator[tuple[int, int, int]]:
    """Parts of documents (row, first word, end) that hold every run of at least that length.

    In a run, each sequence of ``size`` words comes again one period later. Only where an unbroken
    row of sequences comes again near enough for its length can there be a run.
    """
    size = min(max(shortest, periods * q) - q for q in range(1, shortest + 1))
    n, row = len(words.hashes) - size + 1, np.repeat(np.arange(len(words.start) - 1), np.diff(words.start))
    if n <= 0:
        return
    sequence = mix(row[:n].astype(np.uint64))
    for k in range(size):
        sequence += words.hashes[k : k + n] * AS_WRITTEN[k]
    order = np.argsort(sequence, kind="stable")
    again = np.full(n, len(words.hashes))
    same = sequence[order[1:]] == sequence[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    inside, most = again < len(words.hashes), 0
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])))
        starts, ends = edges[::2], edges[1::2]
        most = (ends - starts + size - 1) // (periods - 1)  # longest period that fits the row of sequences
        near = inside.copy()
        near[inside] = again[inside] <= np.repeat(most, ends - starts)
        if near.sum() == inside.sum():
            break
        inside = near
    # A run goes on for a period and a sequence after the last one that comes again; one more word shows its end.
    for start, end, period in zip(starts.tolist(), ends.tolist(), most.tolist(), strict=True):
        own = int(row[start])
        yield own, start - int(words.start[own]), min(end + period + size, int(words.start[own + 1])) - int(words.start[own])


def is_run(words: list[bytes], start: int, length: int, period: int) -> bool:
    """Whether the words repeat with that period and no neighbouring word carries on with it."""
    end = start + length
    repeats = words[start : end - period] == words[start + period : end]
    return repeats and (start == 0 or words[start - 1] != words[start - 1 + period]) and (end == len(words) or words[end] != words[end - period])


def periodic_runs(docs: DataFrame, shortest: int = 6, periods: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every text and the text with each run cut down to its first period: id, runs, collapsed.

    Words are what white space separates, numbered from 0; runs are ordered by start, then period.
    The collapsed text joins the words that stay by one space. Null counts as the empty text, which
    has no runs. Rows that repeat an id are documents of their own, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text"), {}
            for words in hashed_words(texts, codes=AS_WRITTEN):
                for row, start, end in stretches(words, shortest, periods):
                    codes = words.hashes[words.start[row] + start : words.start[row] + end]
                    found.setdefault(words.first_row + row, set()).update((start + s, n, q) for s, n, q in runs_of(codes, shortest, periods))
            runs, collapsed = [], []
            for i, text in enumerate(texts):
                words = (text.as_py() or "").encode().split()
                # The words themselves confirm what hashes found, and drop runs that the end of a stretch cut short.
                own = sorted((r for r in found.get(i, ()) if is_run(words, *r)), key=lambda r: (r[0], r[2]))
                if own:
                    stays = np.ones(len(words), bool)
                    for start, length, period in own:
                        stays[start + period : start + length] = False
                    words = [words[k] for k in np.flatnonzero(stays)]
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own])
                collapsed.append(b" ".join(words).decode())
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(runs, kind), pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, runs array<{RUN}>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One line per document of :func:`periodic_runs`: its strongest run, and digests of all runs and of the collapsed text.

    The strongest run repeats most often (length by period); the earliest, then shortest period wins a tie.
    """
    stronger = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    strongest = F.aggregate("runs", F.lit(None).cast(RUN), stronger)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", strongest).select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("bigint").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
